"""moodlake: camera, face-analysis and radio-audio ingestion on Apache Spark.

Landed image, JSON and audio objects become bronze and silver tables; reports
answer questions about mood, ingestion progress and capture-to-load latency.
Everything is expressed with DataFrame, SQL and Structured Streaming APIs so
Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
