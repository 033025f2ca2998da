"""Reports and jobs over the landed tables, each runnable as ``name(spark, data_dir)``."""
