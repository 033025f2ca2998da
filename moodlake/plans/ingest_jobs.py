"""Runnable ingestion jobs over the landed tables, each in a fresh folder of its own.

Each job reads its source as a stream (the table's Parquet files are
followed like a landing folder), runs to completion with a checkpoint, and
returns the table it wrote. The folder is a new one under the checkpoint
root the session names (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from moodlake.functions.paths import KEY_JSON, key_for
from moodlake.functions.timefns import utc_date
from moodlake.operators.faces import flatten_faces
from moodlake.plans.face_reports import FLAT_FACE_SQL, face_json_chunks
from moodlake.schemas import FLAT_FACE_COLUMNS, JSON_OBJECT, NESTED_FACES
from moodlake.session import new_run_dir
from moodlake.sinks.objects import write_object_set
from moodlake.sinks.tables import overwrite_partitions, read_upserted, upsert_by_key
from moodlake.sources.tables import read_table, stream_parquet, stream_table
from moodlake.streaming.jobs import (ResettableStream, archive_stream, bronze_stream, face_dedup_stream, flatten_stream,
                                     label_stream, latest_windows, mood_sessions_stream, mood_windows_stream, read_sessions,
                                     run_flatten)
from moodlake.streaming.rounds import ingest_rounds_stream, read_round_totals

FACES = "face_detections"


# --------------------------------------------------------------------------- archive


def raw_frame_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every landed frame version, bytes included, as an incremental stream."""
    run = new_run_dir(spark, "raw_frame_archive")
    archive_stream(stream_table(spark, data_dir, "frame_uploads"), f"{run}/archive", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/archive")


RAW_FRAME_ARCHIVE_SQL = """
SELECT DISTINCT path, modificationTime AT TIME ZONE 'UTC' AS modificationTime, length, content FROM frame_uploads
"""


def landing_queue_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive landed frames, leaving sources in place (removal is opt-in).

    Over a live landing folder the same job runs on
    ``sources.files.binary_stream_scan(..., clean_source='delete' or 'archive')``:
    Spark's file source then removes or moves a file only after the
    micro-batch that read it has committed.
    """
    run = new_run_dir(spark, "landing_queue_consume")
    archive_stream(stream_table(spark, data_dir, "frame_uploads"), f"{run}/archive", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/archive")


def live_ingest_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frame files per polling round and their running total, kept current by a stream."""
    run = new_run_dir(spark, "live_ingest_rounds")
    ingest_rounds_stream(stream_table(spark, data_dir, "frame_uploads"), f"{run}/rounds", f"{run}/_checkpoint")
    return read_round_totals(spark, f"{run}/rounds")


# --------------------------------------------------------------------------- flatten


def face_flatten_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the nested face table into the flat face table with load times."""
    run = new_run_dir(spark, "face_flatten_stream")
    job = ResettableStream(run, f"face_flatten_stream_{run.rsplit('/', 1)[1]}")
    run_flatten(job, stream_table(spark, data_dir, FACES, NESTED_FACES))
    return spark.read.parquet(job.table())


FLAT_FACE_ROWS_SQL = f"SELECT {FLAT_FACE_SQL} FROM face_detections"


def flatten_reset_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the flatten job (table and progress together) and reprocess all retained input.

    The job first runs as usual, then is reset and run again. Readers see the
    first run's rows until all new ones are there; then the old table is dropped.
    """
    run = new_run_dir(spark, "flatten_reset_replay")
    job = ResettableStream(run, f"flatten_reset_replay_{run.rsplit('/', 1)[1]}")
    run_flatten(job, stream_table(spark, data_dir, FACES, NESTED_FACES))
    job.reset(spark, lambda table, progress: flatten_stream(
        stream_table(spark, data_dir, FACES, NESTED_FACES), table, progress, job.name))
    return spark.read.parquet(job.table())


def face_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each faceId once from the stream of nested face rows, across batches and restarts."""
    run = new_run_dir(spark, "face_stream_dedup")
    face_dedup_stream(stream_table(spark, data_dir, FACES, NESTED_FACES), f"{run}/faces", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/faces")


FACE_STREAM_DEDUP_SQL = """
SELECT DISTINCT faceId, snapshot_timestamp AT TIME ZONE 'UTC' AS snapshot_timestamp,
       api_response_timestamp AT TIME ZONE 'UTC' AS api_response_timestamp
FROM face_detections
"""


def mood_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute happy and sad counts by capture time, kept current by a stream."""
    run = new_run_dir(spark, "mood_tumbling_windows")
    mood_windows_stream(stream_table(spark, data_dir, FACES, NESTED_FACES), f"{run}/windows", f"{run}/_checkpoint")
    return latest_windows(spark, f"{run}/windows")


MOOD_TUMBLING_WINDOWS_SQL = """
WITH r AS (SELECT time_bucket(INTERVAL 10 MINUTE, snapshot_timestamp AT TIME ZONE 'UTC') AS window_start,
                  coalesce(faceAttributes.emotion.happiness = greatest(faceAttributes.emotion.happiness,
                                                                       faceAttributes.emotion.sadness), false) AS happy
           FROM face_detections WHERE snapshot_timestamp IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS faces,
       count(*) FILTER (WHERE happy) AS happy, count(*) FILTER (WHERE NOT happy) AS sad
FROM r GROUP BY window_start
"""


def mood_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions separated by quiet gaps of more than five minutes, kept by a stream.

    The face table is read as a stream; each micro-batch adds its new faces to
    per-second counts and recomputes only the sessions its capture seconds can
    reach, so a late row rejoins (or joins together) its sessions.
    """
    run = new_run_dir(spark, "mood_sessions")
    mood_sessions_stream(stream_table(spark, data_dir, FACES, NESTED_FACES), f"{run}/captures", f"{run}/sessions",
                         f"{run}/_checkpoint")
    return read_sessions(spark, f"{run}/sessions")


# --------------------------------------------------------------------------- bronze and labels


def run_bronze_into(spark: SparkSession, data_dir: str, run: str) -> None:
    """Run the bronze stream from ``face_json_uploads`` into ``<run>/bronze`` and ``<run>/quarantine``."""
    bronze_stream(stream_table(spark, data_dir, "face_json_uploads", JSON_OBJECT), f"{run}/bronze",
                  f"{run}/_checkpoint/bronze", f"{run}/quarantine", f"{run}/_checkpoint/quarantine")


def mood_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed face-response files into the bronze emotions table."""
    run = new_run_dir(spark, "mood_bronze_stream")
    run_bronze_into(spark, data_dir, run)
    return spark.read.parquet(f"{run}/bronze")


def mood_label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bronze faces happy or sad as a stream over the bronze table."""
    run = new_run_dir(spark, "mood_label_stream")
    run_bronze_into(spark, data_dir, run)
    bronze = spark.read.parquet(f"{run}/bronze")
    label_stream(stream_parquet(spark, f"{run}/bronze", bronze.schema), f"{run}/labelled",
                 f"{run}/_checkpoint/labelled")
    return spark.read.parquet(f"{run}/labelled")


# --------------------------------------------------------------------------- flat face tables


def face_flat_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge nested face rows into a new flat face table keyed by faceId (one row per face).

    The table is partitioned by capture date, so batches of recent faces
    rewrite only recent dates; merging the same rows again leaves the table
    unchanged (see :func:`moodlake.sinks.tables.upsert_by_key`).
    """
    run = new_run_dir(spark, "face_flat_upsert")
    flat = flatten_faces(read_table(spark, data_dir, FACES)).select(*FLAT_FACE_COLUMNS)
    upsert_by_key(spark, flat, f"{run}/faces_flat", "faceId", "api_response_timestamp",
                  partition=utc_date(F.col("snapshot_timestamp")), partition_col="capture_date")
    return read_upserted(spark, f"{run}/faces_flat", "capture_date").select(*FLAT_FACE_COLUMNS)


FACE_FLAT_UPSERT_SQL = f"""
SELECT DISTINCT ON (faceId) {FLAT_FACE_SQL} FROM face_detections ORDER BY faceId, api_response_timestamp DESC
"""


def write_flat_by_capture_date(faces: DataFrame, table_path: str) -> None:
    """Write flat face rows partitioned by UTC capture date; only the dates present are replaced."""
    flat = flatten_faces(faces).select(*FLAT_FACE_COLUMNS).withColumn(
        "capture_date", utc_date(F.col("snapshot_timestamp")))
    overwrite_partitions(flat, table_path, ["capture_date"])


def read_flat_by_capture_date(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The date-partitioned flat table; filtering on capture_date reads only those folders."""
    full = StructType(list(schema.fields) + [StructField("capture_date", DateType())])
    return spark.read.schema(full).parquet(table_path)


def face_flat_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat face table partitioned by capture date and read it back."""
    run = new_run_dir(spark, "face_flat_partitioned_write")
    faces = read_table(spark, data_dir, FACES)
    write_flat_by_capture_date(faces, f"{run}/faces_flat")
    schema = flatten_faces(faces).select(*FLAT_FACE_COLUMNS).schema
    return read_flat_by_capture_date(spark, f"{run}/faces_flat", schema)


FACE_FLAT_PARTITIONED_WRITE_SQL = f"""
SELECT {FLAT_FACE_SQL}, CAST(snapshot_timestamp AT TIME ZONE 'UTC' AS DATE) AS capture_date FROM face_detections
"""


# --------------------------------------------------------------------------- face JSON objects


def face_json_object_write_job(faces: DataFrame, target_root: str, report_path: str) -> None:
    """Write ``face_api_json/<epoch>.json`` per capture second: all objects or none, each appended to in ordered parts."""
    parts = face_json_chunks(faces).select(key_for(F.col("capture_key"), KEY_JSON).alias("object_name"), "part", "faces",
                                           F.encode("text", "UTF-8").alias("json"))
    write_object_set(parts, target_root, "object_name", "json", ["object_name", "faces"], report_path,
                     part_col="part", join=(b"[", b",", b"]"))


def face_json_object_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each capture's faces as one JSON object into a fresh folder; returns what was written."""
    run = new_run_dir(spark, "face_json_object_write")
    face_json_object_write_job(read_table(spark, data_dir, FACES), f"{run}/objects", f"{run}/report")
    return spark.read.parquet(f"{run}/report")


FACE_JSON_OBJECT_WRITE_SQL = """
SELECT 'face_api_json/' || CAST(floor(epoch_us(snapshot_timestamp) / 1000000) AS BIGINT) || '.json' AS object_name,
       count(DISTINCT faceId) AS faces
FROM face_detections WHERE snapshot_timestamp IS NOT NULL GROUP BY 1
"""
