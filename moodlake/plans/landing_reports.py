"""Reports and jobs over the camera-frame landing zone and the raw archive.

Landed objects are ``frame_uploads`` rows (one per upload); the raw archive
is ``archived_frames``. Object keys are paths with their storage root
removed, so the same object compares equal in both places. Content bytes are
never shuffled for deduplication: a SHA-256 digest stands in for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from moodlake.functions.paths import (ARCHIVE_ROOT, FRAME_LANDING_ROOT, KEY_IMAGE, key_for, name_epoch,
                                      normalized_path, object_key)
from moodlake.functions.timefns import epoch_seconds_to_timestamp, utc_date, utc_hour, whole_seconds
from moodlake.operators.faces import distinct_faces
from moodlake.operators.landing import (archived_keys, content_digest, distinct_uploads, jpeg_status,
                                        seconds_after_epoch)
from moodlake.operators.windows import running_totals
from moodlake.session import new_run_dir, ship_package
from moodlake.sinks.objects import write_object_set
from moodlake.sources.tables import read_table

UPLOADS = "frame_uploads"
ARCHIVE = "archived_frames"

# DuckDB fragments: object key under each root and the capture epoch of a name.
_LANDED_KEY_SQL = (f"CASE WHEN starts_with(path, '{FRAME_LANDING_ROOT}') "
                   f"THEN substr(path, {len(FRAME_LANDING_ROOT) + 1}) END")
_ARCHIVED_KEY_SQL = f"CASE WHEN starts_with(path, '{ARCHIVE_ROOT}') THEN substr(path, {len(ARCHIVE_ROOT) + 1}) END"
_STEM_SQL = "split_part(regexp_extract(path, '[^/]*$'), '.', 1)"
_EPOCH_SQL = f"CASE WHEN regexp_full_match({_STEM_SQL}, '[0-9]{{1,13}}') THEN CAST({_STEM_SQL} AS BIGINT) END"


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOADS)


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE)


def _landed_key(path: Column) -> Column:
    return object_key(path, FRAME_LANDING_ROOT)


# --------------------------------------------------------------------------- listing


def landing_listing_report(uploads: DataFrame) -> DataFrame:
    """One row per path: latest upload's time and size, and how many versions it had.

    A version is a distinct (modificationTime, content); the distinct count is
    planned as two aggregations, so a path rewritten very often (a stuck
    camera clock) is still combined map-side.
    """
    return (uploads.groupBy("path")
            .agg(F.max(F.struct("modificationTime", "length")).alias("latest"),
                 F.count_distinct("modificationTime", content_digest(F.col("content"))).alias("versions"))
            .select("path", F.col("latest.modificationTime").alias("modificationTime"),
                    F.col("latest.length").alias("length"), "versions"))


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame landing zone as it stands: latest version, size and version count per object."""
    return landing_listing_report(_uploads(spark, data_dir))


LANDING_LISTING_SQL = """
WITH r AS (SELECT path, modificationTime, length,
                  row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC, length DESC) AS rn
           FROM frame_uploads),
v AS (SELECT path, count(*) AS versions FROM (SELECT DISTINCT path, modificationTime, content FROM frame_uploads) d
      GROUP BY path)
SELECT r.path, r.modificationTime AT TIME ZONE 'UTC' AS modificationTime, r.length, v.versions
FROM r JOIN v USING (path) WHERE rn = 1
"""


def object_name_epoch_report(uploads: DataFrame) -> DataFrame:
    """Capture second read from each distinct landed object name; null when the name has none."""
    paths = uploads.select("path").distinct()
    return paths.select("path", _landed_key(F.col("path")).alias("object_key"),
                        epoch_seconds_to_timestamp(name_epoch(F.col("path"))).alias("snapshot_timestamp"))


def object_name_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture time of each landed frame from its object name."""
    return object_name_epoch_report(_uploads(spark, data_dir))


OBJECT_NAME_EPOCH_SQL = f"""
WITH p AS (SELECT DISTINCT path FROM frame_uploads), e AS (SELECT path, {_EPOCH_SQL} AS e FROM p)
SELECT path, {_LANDED_KEY_SQL} AS object_key,
       CASE WHEN e <= 253402300799 THEN to_timestamp(e) AT TIME ZONE 'UTC' END AS snapshot_timestamp
FROM e
"""


def capture_key_collisions_report(uploads: DataFrame) -> DataFrame:
    """Object keys written more than once with different time or bytes."""
    versions = (uploads.select(_landed_key(F.col("path")).alias("object_key"), "modificationTime",
                               content_digest(F.col("content")).alias("digest"))
                .where(F.col("object_key").isNotNull()).distinct())
    return (versions.groupBy("object_key")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("modificationTime").alias("first_upload"),
                 F.max("modificationTime").alias("last_upload"))
            .where(F.col("versions") >= 2))


def capture_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame keys where a later upload overwrote an earlier capture."""
    return capture_key_collisions_report(_uploads(spark, data_dir))


CAPTURE_KEY_COLLISIONS_SQL = f"""
WITH v AS (SELECT DISTINCT {_LANDED_KEY_SQL} AS object_key, modificationTime, content FROM frame_uploads)
SELECT object_key, count(*) AS versions, min(modificationTime) AT TIME ZONE 'UTC' AS first_upload,
       max(modificationTime) AT TIME ZONE 'UTC' AS last_upload
FROM v WHERE object_key IS NOT NULL GROUP BY object_key HAVING count(*) >= 2
"""


def frame_file_validation_report(uploads: DataFrame) -> DataFrame:
    """Status of each distinct upload ('empty', 'length_mismatch', 'not_jpeg', 'ok') and whether its name has an epoch."""
    rows = distinct_uploads(uploads, jpeg_status(F.col("content"), F.col("length")).alias("status"),
                            name_epoch(F.col("path")).isNotNull().alias("has_epoch"))
    return rows.select("path", "modificationTime", "length", "status", "has_epoch")


def frame_quarantine(validation: DataFrame) -> DataFrame:
    """Uploads that must not go further: not 'ok', or no capture second in the name."""
    return validation.where((F.col("status") != "ok") | ~F.col("has_epoch"))


def frame_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed frames; bad files are written to a quarantine table under the run folder."""
    report = frame_file_validation_report(_uploads(spark, data_dir))
    run = new_run_dir(spark, "frame_file_validation")
    report.write.mode("overwrite").parquet(f"{run}/validation")
    validated = spark.read.parquet(f"{run}/validation")
    frame_quarantine(validated).write.mode("overwrite").parquet(f"{run}/quarantine")
    return validated


FRAME_FILE_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT path, modificationTime, length, content FROM frame_uploads)
SELECT path, modificationTime AT TIME ZONE 'UTC' AS modificationTime, length,
       CASE WHEN octet_length(content) = 0 THEN 'empty'
            WHEN length <> octet_length(content) THEN 'length_mismatch'
            WHEN NOT (hex(content) LIKE 'FFD8FF%' AND hex(content) LIKE '%FFD9') THEN 'not_jpeg'
            ELSE 'ok' END AS status,
       ({_EPOCH_SQL}) IS NOT NULL AS has_epoch
FROM d
"""


# --------------------------------------------------------------------------- archive


def already_ingested(landed: DataFrame, archived: DataFrame, landed_root: str = FRAME_LANDING_ROOT,
                     archived_root: str = ARCHIVE_ROOT, match: str = "exact", normalize: bool = False) -> DataFrame:
    """Distinct landed object keys the archive already holds; deletes nothing.

    ``match='exact'`` compares keys (path after its root) exactly;
    ``match='contains'`` keeps the substring rule on the archived path's
    fourth segment (see :func:`source_cleanup_contains_df`). ``normalize``
    first brings paths from different Spark sources to one spelling.
    """
    path = normalized_path(F.col("path")) if normalize else F.col("path")
    keys = (landed.select(object_key(path, landed_root).alias("object_key"))
            .where(F.col("object_key").isNotNull()).distinct())
    if match == "exact":
        held = (archived.select(object_key(path, archived_root).alias("object_key"))
                .where(F.col("object_key").isNotNull()).distinct())
        return held_keys(keys, held)
    if match == "contains":
        return held_keys(keys, _substring_candidates(keys, archived.select(path.alias("path"))))
    raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")


def source_cleanup_report_df(uploads: DataFrame, archive: DataFrame) -> DataFrame:
    """Distinct landed keys that the archive already holds (exact, case-sensitive); deletes nothing."""
    return already_ingested(uploads, archive)


def held_keys(keys: DataFrame, other: DataFrame) -> DataFrame:
    """Keys of ``keys`` also in ``other``; both already distinct on ``object_key``.

    Written as an inner join of two distinct key sets rather than a semi
    join, which the optimizer would push below the deduplication and so
    shuffle every raw row (a hot key's included) instead of one per key.
    """
    return keys.join(other.select("object_key"), "object_key")


def missing_keys(keys: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``keys`` whose ``object_key`` is not in ``other`` (distinct on it), kept above any aggregation."""
    marked = other.select("object_key", F.lit(True).alias("_held"))
    return keys.join(marked, "object_key", "left").where(F.col("_held").isNull()).drop("_held")


def source_cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames already archived: cleanup candidates (the row count is their number)."""
    return source_cleanup_report_df(_uploads(spark, data_dir), _archive(spark, data_dir))


SOURCE_CLEANUP_REPORT_SQL = f"""
SELECT DISTINCT {_LANDED_KEY_SQL} AS object_key FROM frame_uploads
WHERE {_LANDED_KEY_SQL} IN (SELECT {_ARCHIVED_KEY_SQL} FROM archived_frames)
"""


def _substring_candidates(keys: DataFrame, archived: DataFrame) -> DataFrame:
    """Distinct substrings of archived names (fourth '/'-segment) with the lengths ``keys`` have."""
    names = (archived.select(F.get(F.split(F.col("path"), "/"), 3).alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    lengths = sorted(r[0] for r in keys.select(F.length("object_key")).distinct().collect())
    if not lengths:
        return keys.where(F.lit(False))
    lens = F.array(*[F.lit(n) for n in lengths])
    pieces = F.flatten(F.transform(lens, lambda n: F.filter(
        F.transform(F.sequence(F.lit(0), F.greatest(F.length("name") - 1, F.lit(0))),
                    lambda i: F.substring(F.col("name"), i + 1, n)),
        lambda s: F.length(s) == n)))
    return names.select(F.explode(pieces).alias("object_key")).distinct()


def source_cleanup_contains_df(uploads: DataFrame, archive: DataFrame) -> DataFrame:
    """Landed names occurring as a substring of an archived path's fourth '/'-segment.

    The substring test is turned into an equi-join: every archived name is cut
    into its substrings of exactly the lengths landed names have, and landed
    names are joined against those. Work grows with name length times the
    number of distinct landed-name lengths (object keys are short; the list
    of lengths, at most the longest key's length, is the only thing the
    driver collects), and no pair of rows is ever formed.
    """
    return already_ingested(uploads, archive, match="contains")


def source_cleanup_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanup candidates by the substring rule on the archived path's fourth segment."""
    return source_cleanup_contains_df(_uploads(spark, data_dir), _archive(spark, data_dir))


SOURCE_CLEANUP_CONTAINS_SQL = f"""
WITH l AS (SELECT DISTINCT {_LANDED_KEY_SQL} AS object_key FROM frame_uploads),
a AS (SELECT DISTINCT split_part(path, '/', 4) AS name FROM archived_frames
      WHERE len(string_split(path, '/')) >= 4)
SELECT object_key FROM l WHERE object_key IS NOT NULL
  AND EXISTS (SELECT 1 FROM a WHERE contains(a.name, l.object_key))
"""


def landing_backlog_age_report(uploads: DataFrame, archive: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Landed keys the archive does not hold yet, with how long they have waited.

    ``as_of`` defaults to the latest landing time.
    """
    if as_of is None:
        as_of = uploads.select(F.max("modificationTime")).scalar()
    landed = (uploads.select(_landed_key(F.col("path")).alias("object_key"), "modificationTime")
              .where(F.col("object_key").isNotNull())
              .groupBy("object_key").agg(F.min("modificationTime").alias("first_landed")))
    waiting = missing_keys(landed, archived_keys(archive))
    return waiting.select("object_key", "first_landed",
                          whole_seconds(F.col("first_landed"), as_of).alias("age_seconds"))


def landing_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames not yet archived and their waiting time."""
    return landing_backlog_age_report(_uploads(spark, data_dir), _archive(spark, data_dir))


LANDING_BACKLOG_AGE_SQL = f"""
WITH l AS (SELECT {_LANDED_KEY_SQL} AS object_key, min(modificationTime) AS first_landed FROM frame_uploads
           GROUP BY 1),
a AS (SELECT DISTINCT {_ARCHIVED_KEY_SQL} AS object_key FROM archived_frames),
m AS (SELECT max(modificationTime) AS as_of FROM frame_uploads)
SELECT object_key, first_landed AT TIME ZONE 'UTC' AS first_landed,
       date_sub('second', first_landed, as_of) AS age_seconds
FROM l, m WHERE object_key IS NOT NULL AND object_key NOT IN (SELECT object_key FROM a WHERE object_key IS NOT NULL)
"""


def archive_coverage_by_hour_report(uploads: DataFrame, archive: DataFrame) -> DataFrame:
    """Per landing hour: distinct uploads, how many the archive holds, and the share."""
    ups = (uploads.select(_landed_key(F.col("path")).alias("object_key"), "modificationTime")
           .where(F.col("object_key").isNotNull()).distinct())
    arch = (archive.select(object_key(F.col("path"), ARCHIVE_ROOT).alias("object_key"), "modificationTime")
            .where(F.col("object_key").isNotNull()).distinct().withColumn("archived", F.lit(True)))
    joined = ups.join(arch, ["object_key", "modificationTime"], "left")
    return (joined.groupBy(utc_hour(F.col("modificationTime")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("uploads"), F.count("archived").alias("archived_uploads"))
            .withColumn("coverage", F.col("archived_uploads") / F.col("uploads")))


def archive_coverage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each landing hour the raw archive already holds."""
    return archive_coverage_by_hour_report(_uploads(spark, data_dir), _archive(spark, data_dir))


ARCHIVE_COVERAGE_BY_HOUR_SQL = f"""
WITH u AS (SELECT DISTINCT {_LANDED_KEY_SQL} AS object_key, modificationTime FROM frame_uploads),
a AS (SELECT DISTINCT {_ARCHIVED_KEY_SQL} AS object_key, modificationTime FROM archived_frames),
j AS (SELECT u.modificationTime, a.object_key IS NOT NULL AS archived FROM u
      LEFT JOIN a ON u.object_key = a.object_key AND u.modificationTime = a.modificationTime
      WHERE u.object_key IS NOT NULL)
SELECT date_trunc('hour', modificationTime AT TIME ZONE 'UTC') AS hour, count(*) AS uploads,
       count(*) FILTER (WHERE archived) AS archived_uploads,
       count(*) FILTER (WHERE archived) / count(*) AS coverage
FROM j GROUP BY 1
"""


# --------------------------------------------------------------------------- progress and delays


ROUND_SECONDS = 60


def files_per_round(files: DataFrame, round_seconds: int = ROUND_SECONDS) -> DataFrame:
    """Number of files in each polling round that holds any, by landing time."""
    number = F.floor(F.unix_micros("modificationTime") / F.lit(round_seconds * 1_000_000)).cast("long")
    return files.select(number.alias("round")).groupBy("round").agg(F.count(F.lit(1)).alias("files"))


def round_totals(rounds: DataFrame, round_seconds: int = ROUND_SECONDS) -> DataFrame:
    """Start, position and running total of files for each row of ``rounds`` (``round``, ``files``)."""
    rounds = rounds.withColumn("_day", F.floor(F.col("round") * round_seconds / 86400).cast("long"))
    out = running_totals(rounds, "round", "_day", ["files"], seq_name="round_seq")
    return out.select("round", F.timestamp_seconds(F.col("round") * round_seconds).alias("round_start"),
                      "round_seq", "files", "total_files")


def ingest_rounds_progress_report(uploads: DataFrame, round_seconds: int = ROUND_SECONDS) -> DataFrame:
    """Files per polling round (by landing time) and the running total; idle rounds give no row."""
    return round_totals(files_per_round(distinct_uploads(uploads), round_seconds), round_seconds)


def ingest_rounds_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frame files per one-minute polling round and the running total."""
    return ingest_rounds_progress_report(_uploads(spark, data_dir))


INGEST_ROUNDS_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT path, modificationTime, length, content FROM frame_uploads),
r AS (SELECT CAST(floor(epoch_us(modificationTime) / 60000000) AS BIGINT) AS round, count(*) AS files
      FROM d GROUP BY 1)
SELECT round, to_timestamp(round * 60) AT TIME ZONE 'UTC' AS round_start,
       row_number() OVER (ORDER BY round) AS round_seq, files,
       CAST(sum(files) OVER (ORDER BY round ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_files
FROM r
"""


def upload_delay_by_convention_report(uploads: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Capture-to-landing delay per naming convention (the key's folder), late uploads counted."""
    rows = distinct_uploads(uploads, _landed_key(F.col("path")).alias("object_key"),
                            name_epoch(F.col("path")).alias("epoch"))
    rows = rows.where(F.col("epoch").isNotNull())
    key = F.col("object_key")
    convention = F.when(F.instr(key, "/") > 0, F.regexp_extract(key, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))
    delay = seconds_after_epoch(F.col("epoch"), F.col("modificationTime"))
    d = rows.select(convention.alias("convention"), delay.alias("delay"))
    return (d.groupBy("convention")
            .agg(F.count(F.lit(1)).alias("uploads"), F.min("delay").alias("min_delay"),
                 F.max("delay").alias("max_delay"), F.avg("delay").alias("mean_delay"),
                 F.count_if((F.col("delay") > late_seconds) | (F.col("delay") < 0)).alias("late_uploads")))


def upload_delay_by_convention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long frames take from capture to landing, per naming convention."""
    return upload_delay_by_convention_report(_uploads(spark, data_dir))


UPLOAD_DELAY_BY_CONVENTION_SQL = f"""
WITH d AS (SELECT DISTINCT path, modificationTime, length, content FROM frame_uploads),
e AS (SELECT {_LANDED_KEY_SQL} AS k, {_EPOCH_SQL} AS e, modificationTime FROM d),
x AS (SELECT CASE WHEN strpos(k, '/') > 0 THEN regexp_extract(k, '^(.*)/[^/]*$', 1) ELSE '' END AS convention,
             CAST(trunc((epoch_us(modificationTime) - CAST(e AS HUGEINT) * 1000000) / 1000000.0) AS BIGINT) AS delay
      FROM e WHERE e IS NOT NULL)
SELECT convention, count(*) AS uploads, min(delay) AS min_delay, max(delay) AS max_delay, avg(delay) AS mean_delay,
       count(*) FILTER (WHERE delay > 3600 OR delay < 0) AS late_uploads
FROM x GROUP BY convention
"""


def producer_clock_drift_report(uploads: DataFrame, stale_seconds: int = 86400) -> DataFrame:
    """Per naming convention and UTC landing day: delay statistics and clock-fault counts.

    ``ahead_uploads`` land before the capture second their name states (camera
    clock ahead); ``stale_uploads`` land more than ``stale_seconds`` after it
    (a stuck clock repeats an old second). Distinct uploads with a capture second only.
    """
    rows = distinct_uploads(uploads, _landed_key(F.col("path")).alias("object_key"),
                            name_epoch(F.col("path")).alias("epoch"))
    rows = rows.where(F.col("epoch").isNotNull())
    key = F.col("object_key")
    convention = F.when(F.instr(key, "/") > 0, F.regexp_extract(key, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))
    delay = seconds_after_epoch(F.col("epoch"), F.col("modificationTime"))
    d = rows.select(convention.alias("convention"), utc_date(F.col("modificationTime")).alias("day"),
                    delay.alias("delay"))
    return (d.groupBy("convention", "day")
            .agg(F.count(F.lit(1)).alias("uploads"), F.min("delay").alias("min_delay"),
                 F.max("delay").alias("max_delay"), F.avg("delay").alias("mean_delay"),
                 F.count_if(F.col("delay") < 0).alias("ahead_uploads"),
                 F.count_if(F.col("delay") > stale_seconds).alias("stale_uploads")))


def producer_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily capture-to-landing delay per naming convention, with clock-ahead and stale-clock counts."""
    return producer_clock_drift_report(_uploads(spark, data_dir))


PRODUCER_CLOCK_DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT path, modificationTime, length, content FROM frame_uploads),
e AS (SELECT {_LANDED_KEY_SQL} AS k, {_EPOCH_SQL} AS e, modificationTime FROM d),
x AS (SELECT CASE WHEN strpos(k, '/') > 0 THEN regexp_extract(k, '^(.*)/[^/]*$', 1) ELSE '' END AS convention,
             CAST(modificationTime AT TIME ZONE 'UTC' AS DATE) AS day,
             CAST(trunc((epoch_us(modificationTime) - CAST(e AS HUGEINT) * 1000000) / 1000000.0) AS BIGINT) AS delay
      FROM e WHERE e IS NOT NULL)
SELECT convention, day, count(*) AS uploads, min(delay) AS min_delay, max(delay) AS max_delay,
       avg(delay) AS mean_delay, count(*) FILTER (WHERE delay < 0) AS ahead_uploads,
       count(*) FILTER (WHERE delay > 86400) AS stale_uploads
FROM x GROUP BY convention, day
"""


# --------------------------------------------------------------------------- faces per frame


def frames_with_detected_faces_report(uploads: DataFrame, faces: DataFrame, min_faces: int = 1) -> DataFrame:
    """Distinct frame paths whose capture second has at least ``min_faces`` distinct faces.

    Both sides are reduced before the join (paths deduplicated, faces counted
    per second), so a capture second shared by many uploads does not skew it.
    """
    frames = (uploads.select("path").distinct()
              .select("path", epoch_seconds_to_timestamp(name_epoch(F.col("path"))).alias("snapshot_timestamp"))
              .where(F.col("snapshot_timestamp").isNotNull()))
    counts = (distinct_faces(faces.where(F.col("snapshot_timestamp").isNotNull()), "snapshot_timestamp")
              .groupBy("snapshot_timestamp").agg(F.count(F.lit(1)).alias("faces"))
              .where(F.col("faces") >= min_faces))
    return frames.join(counts, "snapshot_timestamp").select("path", "snapshot_timestamp", "faces")


def frames_with_detected_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames whose capture second has a detected face, with the face count."""
    return frames_with_detected_faces_report(_uploads(spark, data_dir),
                                             read_table(spark, data_dir, "face_detections"))


FRAMES_WITH_DETECTED_FACES_SQL = f"""
WITH p AS (SELECT DISTINCT path FROM frame_uploads),
e AS (SELECT path, {_EPOCH_SQL} AS e FROM p),
c AS (SELECT snapshot_timestamp, count(DISTINCT faceId) AS faces FROM face_detections
      WHERE snapshot_timestamp IS NOT NULL GROUP BY 1)
SELECT e.path, c.snapshot_timestamp AT TIME ZONE 'UTC' AS snapshot_timestamp, c.faces
FROM e JOIN c ON e.e <= 253402300799 AND to_timestamp(e.e) = c.snapshot_timestamp
WHERE c.faces >= 1
"""


def capture_pipeline_latency_report(uploads: DataFrame, faces: DataFrame) -> DataFrame:
    """Per capture hour, where latency accrues: capture → first frame landing → first face answer.

    A capture second counts when it has both a landed frame (named by that
    second) and face rows. Both sides are reduced to one row per capture
    second before the join, so a hot second does not skew it.
    """
    landed = (uploads.select(epoch_seconds_to_timestamp(name_epoch(F.col("path"))).alias("snapshot_timestamp"),
                             "modificationTime")
              .where(F.col("snapshot_timestamp").isNotNull())
              .groupBy("snapshot_timestamp").agg(F.min("modificationTime").alias("first_landed")))
    answered = (faces.where(F.col("snapshot_timestamp").isNotNull())
                .groupBy("snapshot_timestamp").agg(F.min("api_response_timestamp").alias("first_answer")))
    both = landed.join(answered, "snapshot_timestamp")
    land = whole_seconds(F.col("snapshot_timestamp"), F.col("first_landed"))
    answer = whole_seconds(F.col("first_landed"), F.col("first_answer"))
    return (both.select(utc_hour(F.col("snapshot_timestamp")).alias("hour"), land.alias("land"),
                        answer.alias("answer"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("captures"), F.avg("land").alias("mean_landing_delay"),
                 F.max("land").alias("max_landing_delay"), F.avg("answer").alias("mean_answer_delay"),
                 F.max("answer").alias("max_answer_delay")))


def capture_pipeline_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture-to-landing and landing-to-answer delays per capture hour."""
    return capture_pipeline_latency_report(_uploads(spark, data_dir), read_table(spark, data_dir, "face_detections"))


CAPTURE_PIPELINE_LATENCY_SQL = f"""
WITH l AS (SELECT to_timestamp(e) AS s, min(modificationTime) AS first_landed
           FROM (SELECT {_EPOCH_SQL} AS e, modificationTime FROM frame_uploads) x
           WHERE e IS NOT NULL AND e <= 253402300799 GROUP BY 1),
a AS (SELECT snapshot_timestamp AS s, min(api_response_timestamp) AS first_answer FROM face_detections
      WHERE snapshot_timestamp IS NOT NULL GROUP BY 1),
b AS (SELECT date_trunc('hour', l.s AT TIME ZONE 'UTC') AS hour, date_sub('second', l.s, first_landed) AS land,
             date_sub('second', first_landed, first_answer) AS answer
      FROM l JOIN a ON l.s = a.s)
SELECT hour, count(*) AS captures, avg(land) AS mean_landing_delay, max(land) AS max_landing_delay,
       avg(answer) AS mean_answer_delay, max(answer) AS max_answer_delay
FROM b GROUP BY hour
"""


# --------------------------------------------------------------------------- objects


def frame_object_winners(uploads: DataFrame, layout: str = KEY_IMAGE) -> DataFrame:
    """Per capture second the upload to store: latest time, then largest size, then smallest path.

    ``min_by`` over an ordering struct aggregates map-side, so a second with
    many uploads never gathers its rows in one task.
    """
    rows = uploads.select("path", "modificationTime", "length", "content", name_epoch(F.col("path")).alias("epoch"))
    rows = rows.where(F.col("epoch").isNotNull())
    order = F.struct((-F.unix_micros("modificationTime")).alias("t"), (-F.col("length")).alias("l"),
                     F.col("path").alias("p"))
    win = F.min_by(F.struct("modificationTime", "length", "content"), order)
    return (rows.groupBy("epoch").agg(win.alias("w"))
            .select(key_for(F.col("epoch"), layout).alias("object_name"),
                    F.col("w.modificationTime").alias("modificationTime"), F.col("w.length").alias("length"),
                    F.col("w.content").alias("content"), "epoch"))


def frame_object_write_job(uploads: DataFrame, target_root: str, report_path: str) -> None:
    """Store each capture second's winning frame as ``picam_jpg/<epoch>.jpg`` under ``target_root``: all frames or none."""
    write_object_set(frame_object_winners(uploads), target_root, "object_name", "content",
                     ["object_name", "modificationTime", "length"], report_path)


def frame_object_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one image object per capture second into a fresh folder; returns what was written."""
    run = new_run_dir(spark, "frame_object_write")
    frame_object_write_job(_uploads(spark, data_dir), f"{run}/objects", f"{run}/report")
    return spark.read.parquet(f"{run}/report")


FRAME_OBJECT_WRITE_SQL = f"""
WITH d AS (SELECT DISTINCT path, modificationTime, length, content FROM frame_uploads),
e AS (SELECT *, {_EPOCH_SQL} AS e FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY modificationTime DESC, length DESC, path ASC) AS rn
      FROM e WHERE e IS NOT NULL)
SELECT 'picam_jpg/' || e || '.jpg' AS object_name, modificationTime AT TIME ZONE 'UTC' AS modificationTime, length
FROM r WHERE rn = 1
"""


# --------------------------------------------------------------------------- pixels


# Integer BT.601 weights for the B, G and R bytes of a pixel, in thousandths.
_BGR_WEIGHTS = np.array([114, 587, 299], dtype=np.int64)


def _grey(content: bytes | None) -> np.ndarray:
    """Grey bytes of stand-in BGR pixels: (299 R + 587 G + 114 B + 500) div 1000 per whole triple."""
    raw = np.frombuffer(content or b"", dtype=np.uint8)
    n = raw.size // 3
    return ((raw[: n * 3].reshape(n, 3).astype(np.int64) @ _BGR_WEIGHTS + 500) // 1000).astype(np.uint8)


def grey_pixels(content: Column) -> Column:
    """One grey byte per BGR triple of a binary column (Arrow-batched numpy); null stays null."""
    ship_package(SparkSession.getActiveSession())

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda c: None if c is None else _grey(bytes(c)).tobytes())

    return F.pandas_udf(run, BinaryType())(content)


def _grey_batches(batches):
    """Arrow batches of stand-in BGR bytes → grey bytes, pixel count and mean (numpy per row)."""
    for batch in batches:
        contents = batch.column(batch.schema.get_field_index("content")).to_pylist()
        greys, pixels, means = [], [], []
        for content in contents:
            grey = _grey(content)
            greys.append(grey.tobytes())
            pixels.append(int(grey.size))
            means.append(float(grey.mean()) if grey.size else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("path")),
             batch.column(batch.schema.get_field_index("modificationTime")),
             batch.column(batch.schema.get_field_index("length")),
             batch.column(batch.schema.get_field_index("_digest")),
             pa.array(pixels, pa.int64()), pa.array(greys, pa.binary()), pa.array(means, pa.float64())],
            names=["path", "modificationTime", "length", "_digest", "pixels", "grey", "mean_grey"])


GREY_SCHEMA = StructType([
    StructField("path", StringType()), StructField("modificationTime", TimestampType()),
    StructField("length", LongType()), StructField("_digest", StringType()),
    StructField("pixels", LongType()), StructField("grey", BinaryType()), StructField("mean_grey", DoubleType()),
])


def _grey_image_batches(batches):
    """Arrow batches of decoded images (Spark image rows, BGR or BGRA bytes) → one grey channel."""
    for batch in batches:
        images = batch.column(batch.schema.get_field_index("image")).to_pylist()
        greys = []
        for img in images:
            if img is None or img["width"] is None or img["width"] < 0 or img["nChannels"] not in (3, 4):
                greys.append(None)
                continue
            px = np.frombuffer(img["data"], dtype=np.uint8).reshape(-1, img["nChannels"])[:, :3].astype(np.int64)
            greys.append({"origin": img["origin"], "height": img["height"], "width": img["width"],
                          "nChannels": 1, "mode": 0,
                          "data": ((px @ _BGR_WEIGHTS + 500) // 1000).astype(np.uint8).tobytes()})
        yield pa.RecordBatch.from_arrays([pa.array(greys, type=_IMAGE_ARROW)], names=["grey"])


_IMAGE_ARROW = pa.struct([("origin", pa.string()), ("height", pa.int32()), ("width", pa.int32()),
                          ("nChannels", pa.int32()), ("mode", pa.int32()), ("data", pa.binary())])


def read_images(spark: SparkSession, directory: str, drop_invalid: bool = False) -> DataFrame:
    """Decode image files (JPEG, PNG, BMP) with Spark's image source; undecodable files give a null image or are dropped."""
    return spark.read.format("image").option("dropInvalid", str(drop_invalid).lower()).load(directory)


def grayscale_images(images: DataFrame) -> DataFrame:
    """Decoded Spark image rows → a one-channel image (mode CV_8UC1), integer BT.601 weights.

    An undecodable file (width -1) or an image that is not BGR/BGRA gives null.
    """
    from pyspark.sql.types import IntegerType
    ship_package(images.sparkSession)
    image_type = StructType([StructField("origin", StringType()), StructField("height", IntegerType()),
                             StructField("width", IntegerType()), StructField("nChannels", IntegerType()),
                             StructField("mode", IntegerType()), StructField("data", BinaryType())])
    return images.select("image").mapInArrow(_grey_image_batches, StructType([StructField("grey", image_type)]))


def grayscale_frames_report(uploads: DataFrame) -> DataFrame:
    """One grey channel per distinct upload: (299 R + 587 G + 114 B + 500) div 1000 per BGR triple.

    Conversion runs in Arrow batches with numpy; duplicates are dropped after
    it on a digest, so only the third-size grey bytes cross the shuffle.
    """
    keyed = uploads.select("path", "modificationTime", "length", "content",
                           content_digest(F.col("content")).alias("_digest"))
    ship_package(uploads.sparkSession)
    grey = keyed.mapInArrow(_grey_batches, GREY_SCHEMA)
    return (grey.dropDuplicates(["path", "modificationTime", "length", "_digest"])
            .select("path", "modificationTime", "pixels", "grey", "mean_grey"))


def grayscale_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed frame converted to one grey channel."""
    return grayscale_frames_report(_uploads(spark, data_dir))


# --------------------------------------------------------------------------- archive health


def archive_replay_duplicates_report(archive: DataFrame) -> DataFrame:
    """Archived frame versions stored more than once, per object key.

    A replay after lost stream progress appends the same rows again; each
    identical (path, time, length, bytes) group with two or more rows is one
    output row. Bytes are compared through their digest.
    """
    rows = archive.select(object_key(F.col("path"), ARCHIVE_ROOT).alias("object_key"), "path", "modificationTime",
                          "length", content_digest(F.col("content")).alias("digest"))
    return (rows.groupBy("path", "modificationTime", "length", "digest")
            .agg(F.first("object_key").alias("object_key"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("object_key", "modificationTime", "length", "copies"))


def archive_replay_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows written twice by a replay, to watch that archiving stays exactly-once."""
    return archive_replay_duplicates_report(_archive(spark, data_dir))


ARCHIVE_REPLAY_DUPLICATES_SQL = f"""
SELECT {_ARCHIVED_KEY_SQL} AS object_key, modificationTime AT TIME ZONE 'UTC' AS modificationTime, length,
       count(*) AS copies
FROM archived_frames GROUP BY path, modificationTime, length, content HAVING count(*) >= 2
"""
