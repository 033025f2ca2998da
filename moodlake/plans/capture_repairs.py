"""Repairs of captured data: the raw archive after a replay, and the times of cameras with a bad clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions.paths import ARCHIVE_ROOT, FRAME_LANDING_ROOT, name_snapshot_time, object_key
from moodlake.functions.timefns import utc_date
from moodlake.session import new_run_dir
from moodlake.sources.tables import read_table

# --------------------------------------------------------------------------- archive


def repaired_archive(archive: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every version of a frame that was archived or landed, once, under the archive's root.

    A version is an object key with its modification time, length and bytes.
    ``origin`` tells whether the archive already held it. Repairing the result again changes nothing.
    """
    def versions(table: DataFrame, root: str, archived: bool) -> DataFrame:
        path = F.col("path")
        return table.select(F.coalesce(object_key(path, root), path).alias("key"), "modificationTime", "length", "content",
                            F.sha2("content", 256).alias("digest"), F.lit(archived).alias("archived"))

    both = versions(archive, ARCHIVE_ROOT, True).unionByName(versions(uploads, FRAME_LANDING_ROOT, False))
    return (both.groupBy("key", "modificationTime", "length", "digest").agg(F.first("content").alias("content"), F.max("archived").alias("archived"))
            .select(F.concat(F.lit(ARCHIVE_ROOT), "key").alias("path"), "modificationTime", "length", "content",
                    F.when(F.col("archived"), "archived").otherwise("added").alias("origin")))


def archive_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw frame archive without repeated rows and with every landed upload, written as a new table beside the old one."""
    table = f"{new_run_dir(spark, 'archive_repair')}/archive"
    repaired_archive(read_table(spark, data_dir, "archived_frames"), read_table(spark, data_dir, "frame_uploads")).write.parquet(table)
    return spark.read.parquet(table)


ARCHIVE_REPAIR_SQL = f"""
WITH a AS (SELECT CASE WHEN starts_with(path, '{ARCHIVE_ROOT}') THEN substr(path, {len(ARCHIVE_ROOT) + 1}) ELSE path END AS k,
                  modificationTime, length, content, 1 AS archived FROM archived_frames),
u AS (SELECT CASE WHEN starts_with(path, '{FRAME_LANDING_ROOT}') THEN substr(path, {len(FRAME_LANDING_ROOT) + 1}) ELSE path END AS k,
             modificationTime, length, content, 0 AS archived FROM frame_uploads)
SELECT '{ARCHIVE_ROOT}' || k AS path, modificationTime AT TIME ZONE 'UTC' AS modificationTime, length, content,
       CASE max(archived) WHEN 1 THEN 'archived' ELSE 'added' END AS origin
FROM (SELECT * FROM a UNION ALL SELECT * FROM u) b GROUP BY k, modificationTime, length, content
"""


# --------------------------------------------------------------------------- clocks


def repaired_clocks(uploads: DataFrame, faces: DataFrame, most_days: int = 5) -> DataFrame:
    """Frames and faces with a capture time to count them by.

    A capture second whose frames and faces arrived on more than ``most_days``
    different UTC days comes from a clock that stands still. Its rows, and those
    without a capture second, take the second of their arrival instead. Identical rows count once.
    """
    frames = uploads.select("path", "modificationTime", "length", F.sha2("content", 256).alias("digest")).distinct().select(
        F.lit("frame").alias("source"), F.col("path").alias("id"), name_snapshot_time(F.col("path")).alias("recorded_at"),
        F.col("modificationTime").alias("arrived_at"))
    seen = faces.distinct().select(F.lit("face").alias("source"), F.col("faceId").alias("id"),
                                   F.col("snapshot_timestamp").alias("recorded_at"), F.col("api_response_timestamp").alias("arrived_at"))
    rows = frames.unionByName(seen)
    stuck = (rows.where("recorded_at is not null").groupBy("recorded_at").agg(F.countDistinct(utc_date(F.col("arrived_at"))).alias("days"))
             .where(F.col("days") > most_days).select("recorded_at", F.lit(True).alias("stuck")))
    repaired = F.col("recorded_at").isNull() | F.coalesce("stuck", F.lit(False))
    return rows.join(stuck, "recorded_at", "left").select(
        "source", "id", "recorded_at", "arrived_at", repaired.alias("repaired"),
        F.when(repaired, F.date_trunc("second", "arrived_at")).otherwise(F.col("recorded_at")).alias("captured_at"))


def capture_clock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """A usable capture time for every landed frame and detected face."""
    return repaired_clocks(read_table(spark, data_dir, "frame_uploads"), read_table(spark, data_dir, "face_detections"))


CAPTURE_CLOCK_REPAIR_SQL = """
WITH n AS (SELECT DISTINCT path, modificationTime, length, content FROM frame_uploads),
e AS (SELECT path, modificationTime, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS stem FROM n),
r AS (SELECT 'frame' AS source, path AS id,
             CASE WHEN regexp_full_match(stem, '[0-9]{1,13}') AND CAST(stem AS BIGINT) <= 253402300799
                  THEN to_timestamp(CAST(stem AS BIGINT)) AT TIME ZONE 'UTC' END AS recorded_at,
             modificationTime AT TIME ZONE 'UTC' AS arrived_at FROM e
      UNION ALL
      SELECT 'face', faceId, snapshot_timestamp AT TIME ZONE 'UTC', api_response_timestamp AT TIME ZONE 'UTC'
      FROM (SELECT DISTINCT * FROM face_detections) f),
s AS (SELECT recorded_at FROM r WHERE recorded_at IS NOT NULL GROUP BY recorded_at HAVING count(DISTINCT CAST(arrived_at AS DATE)) > 5)
SELECT source, id, recorded_at, arrived_at, repaired,
       CASE WHEN repaired THEN date_trunc('second', arrived_at) ELSE recorded_at END AS captured_at
FROM (SELECT *, recorded_at IS NULL OR recorded_at IN (SELECT recorded_at FROM s) AS repaired FROM r) x
"""
