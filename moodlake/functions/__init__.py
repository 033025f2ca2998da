"""Column → Column functions: JVM-side expressions usable in batch and stream plans."""
