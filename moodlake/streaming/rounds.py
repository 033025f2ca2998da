"""Ingestion progress kept current by a stream: files per polling round and their running total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators.landing import distinct_uploads
from moodlake.plans.landing_reports import ROUND_SECONDS, files_per_round, round_totals
from moodlake.sinks.tables import write_batch_once
from moodlake.streaming.runner import run_to_completion


def ingest_rounds_stream(uploads: DataFrame, table_path: str, checkpoint: str, round_seconds: int = ROUND_SECONDS) -> None:
    """Add each micro-batch's new files to the counts of their rounds.

    Streaming state knows every upload already counted, so a file listed again
    in a later batch or after a restart counts once. The table receives one
    small row for each round a batch touches, under the batch's id: a batch that
    is repeated replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(files_per_round(batch, round_seconds), table_path, batch_id)

    run_to_completion(distinct_uploads(uploads), checkpoint, foreach_batch=write)


def read_round_totals(spark: SparkSession, table_path: str, round_seconds: int = ROUND_SECONDS) -> DataFrame:
    """Files and running total of every round so far; files that landed late count in their own round."""
    counts = spark.read.schema("round long, files long, batch_id long").parquet(table_path)
    return round_totals(counts.groupBy("round").agg(F.sum("files").alias("files")), round_seconds)
