"""Radio audio landing: folder inventory, gaps, lateness, validation, duplicates and bronze/transcript streams.

Radio segments land as ``<root>/<station>/yyyy/MM/dd/HH/<file>``; the four
folders name the UTC hour the segment started. All reports read the path
once, JVM-side, and aggregate map-side, so the one station carrying a third
of all files does not pile up on one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.enrich.models import transcribe_audio
from moodlake.functions.paths import AUDIO_ROOT, audio_folder, audio_partitions
from moodlake.functions.timefns import utc_date, whole_seconds
from moodlake.operators.landing import audio_status, content_digest
from moodlake.session import new_run_dir
from moodlake.sources.tables import read_table, stream_table
from moodlake.streaming.runner import run_to_completion

AUDIO = "audio_files"

# DuckDB fragments: station and folder hour of a path under the radio root.
_AUDIO_MATCH_SQL = (f"regexp_matches(path, '^{AUDIO_ROOT.replace('.', '[.]')}/[^/]+/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/"
                    "[0-9]{2}/[^/]+$')")
_AUDIO_PARTS_SQL = f"string_split(substr(path, {len(AUDIO_ROOT) + 2}), '/')"
_AUDIO_FOLDERS_SQL = f"""
SELECT path, modificationTime, length, p[1] AS station,
       try_strptime(p[2] || '-' || p[3] || '-' || p[4] || ' ' || p[5], '%Y-%m-%d %H') AS folder_hour
FROM (SELECT *, {_AUDIO_PARTS_SQL} AS p FROM audio_files WHERE {_AUDIO_MATCH_SQL}) a
"""
_VALID_AUDIO_SQL = f"SELECT * FROM ({_AUDIO_FOLDERS_SQL}) f WHERE folder_hour IS NOT NULL"


def _audio(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AUDIO)


def with_folder(audio: DataFrame, root: str = AUDIO_ROOT) -> DataFrame:
    """Add ``station`` and ``folder_hour``; rows whose path does not fit the layout are dropped."""
    f = audio_folder(F.col("path"), root)
    return audio.withColumn("station", f["station"]).withColumn("folder_hour", f["folder_hour"]).where(f["ok"])


# --------------------------------------------------------------------------- inventory


def audio_hour_inventory_report(audio: DataFrame, late_after_seconds: int = 7200) -> DataFrame:
    """Files, bytes, empty files and late files per station and folder hour."""
    a = with_folder(audio)
    deadline = F.col("folder_hour") + F.expr(f"INTERVAL {3600 + late_after_seconds} SECONDS")
    return (a.groupBy("station", "folder_hour")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("total_bytes"),
                 F.count_if(F.col("length") == 0).alias("empty_files"),
                 F.count_if(F.col("modificationTime") >= deadline).alias("late_files")))


def audio_hour_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed radio files and bytes per station and hour, to monitor completeness."""
    return audio_hour_inventory_report(_audio(spark, data_dir))


AUDIO_HOUR_INVENTORY_SQL = f"""
SELECT station, folder_hour, count(*) AS files, CAST(sum(length) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE length = 0) AS empty_files,
       count(*) FILTER (WHERE modificationTime AT TIME ZONE 'UTC' >= folder_hour + INTERVAL 3 HOUR) AS late_files
FROM ({_VALID_AUDIO_SQL}) v GROUP BY 1, 2
"""


def audio_hour_gaps_report(audio: DataFrame) -> DataFrame:
    """Hours without any file of a station, between that station's first and last delivered hour.

    Each station's range is expanded with ``sequence`` (one row per hour of
    its span) and anti-joined with the hours it delivered.
    """
    hours = with_folder(audio).select("station", "folder_hour").distinct()
    spans = hours.groupBy("station").agg(F.min("folder_hour").alias("lo"), F.max("folder_hour").alias("hi"))
    every = spans.select("station", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("folder_hour"))
    return (every.join(hours, ["station", "folder_hour"], "left_anti")
            .select("station", F.col("folder_hour").alias("missing_hour")))


def audio_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a radio station delivered nothing."""
    return audio_hour_gaps_report(_audio(spark, data_dir))


AUDIO_HOUR_GAPS_SQL = f"""
WITH h AS (SELECT DISTINCT station, folder_hour FROM ({_VALID_AUDIO_SQL}) v),
s AS (SELECT station, min(folder_hour) AS lo, max(folder_hour) AS hi FROM h GROUP BY station),
e AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS missing_hour FROM s)
SELECT station, missing_hour FROM e
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.station = e.station AND h.folder_hour = e.missing_hour)
"""


def audio_daily_completeness_report(audio: DataFrame, late_after_seconds: int = 7200) -> DataFrame:
    """Per station and UTC day: hour folders delivered and missing, files, bytes, empty and late files.

    Missing hours are those of the day inside the station's first-to-last
    delivered hour with no file; built from the hourly inventory and gaps,
    so each source row is read once and aggregated map-side.
    """
    inventory = audio_hour_inventory_report(audio, late_after_seconds)
    delivered = (inventory.groupBy("station", utc_date(F.col("folder_hour")).alias("day"))
                 .agg(F.count(F.lit(1)).alias("delivered_hours"), F.sum("files").alias("files"),
                      F.sum("total_bytes").alias("total_bytes"), F.sum("empty_files").alias("empty_files"),
                      F.sum("late_files").alias("late_files")))
    missing = (audio_hour_gaps_report(audio)
               .groupBy("station", utc_date(F.col("missing_hour")).alias("day"))
               .agg(F.count(F.lit(1)).alias("missing_hours")))
    return (delivered.join(missing, ["station", "day"], "full")
            .select("station", "day", F.coalesce("delivered_hours", F.lit(0)).alias("delivered_hours"),
                    F.coalesce("missing_hours", F.lit(0)).alias("missing_hours"),
                    F.coalesce("files", F.lit(0)).alias("files"),
                    F.coalesce("total_bytes", F.lit(0)).alias("total_bytes"),
                    F.coalesce("empty_files", F.lit(0)).alias("empty_files"),
                    F.coalesce("late_files", F.lit(0)).alias("late_files")))


def audio_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery completeness of each radio station, to alert on outages."""
    return audio_daily_completeness_report(_audio(spark, data_dir))


AUDIO_DAILY_COMPLETENESS_SQL = f"""
WITH v AS ({_VALID_AUDIO_SQL}),
h AS (SELECT station, folder_hour, count(*) AS files, sum(length) AS total_bytes,
             count(*) FILTER (WHERE length = 0) AS empty_files,
             count(*) FILTER (WHERE modificationTime AT TIME ZONE 'UTC' >= folder_hour + INTERVAL 3 HOUR) AS late_files
      FROM v GROUP BY 1, 2),
s AS (SELECT station, min(folder_hour) AS lo, max(folder_hour) AS hi FROM h GROUP BY station),
e AS (SELECT station, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM s),
m AS (SELECT e.station, CAST(e.hour AS DATE) AS day, count(*) AS missing_hours FROM e
      WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.station = e.station AND h.folder_hour = e.hour) GROUP BY 1, 2),
d AS (SELECT station, CAST(folder_hour AS DATE) AS day, count(*) AS delivered_hours, sum(files) AS files,
             sum(total_bytes) AS total_bytes, sum(empty_files) AS empty_files, sum(late_files) AS late_files
      FROM h GROUP BY 1, 2)
SELECT coalesce(d.station, m.station) AS station, coalesce(d.day, m.day) AS day,
       coalesce(delivered_hours, 0) AS delivered_hours, coalesce(missing_hours, 0) AS missing_hours,
       CAST(coalesce(files, 0) AS BIGINT) AS files, CAST(coalesce(total_bytes, 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(empty_files, 0) AS BIGINT) AS empty_files, CAST(coalesce(late_files, 0) AS BIGINT) AS late_files
FROM d FULL JOIN m ON d.station = m.station AND d.day = m.day
"""


def audio_path_partitions_report(audio: DataFrame) -> DataFrame:
    """Host, station, folder date, hour of day and file name of every radio path (nulls when it does not fit)."""
    p = audio_partitions(F.col("path"))
    return audio.select("path", p["host"].alias("host"), p["station"].alias("station"),
                        p["folder_date"].alias("folder_date"), p["hour_of_day"].alias("folder_hour_of_day"),
                        p["file_name"].alias("file_name"))


def audio_path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radio file paths split into partition columns."""
    return audio_path_partitions_report(_audio(spark, data_dir))


AUDIO_PATH_PARTITIONS_SQL = """
WITH m AS (SELECT path, regexp_matches(path, '^[^/:]+://[^/]+/[^/]+/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+$') AS ok,
                  string_split(path, '/') AS p FROM audio_files),
d AS (SELECT *, CASE WHEN ok THEN try_strptime(p[6] || '-' || p[7] || '-' || p[8], '%Y-%m-%d') END AS dt,
             CASE WHEN ok THEN CAST(p[9] AS INTEGER) END AS hr FROM m),
v AS (SELECT *, dt IS NOT NULL AND hr BETWEEN 0 AND 23 AS valid FROM d)
SELECT path, CASE WHEN valid THEN p[4] END AS host, CASE WHEN valid THEN p[5] END AS station,
       CASE WHEN valid THEN CAST(dt AS DATE) END AS folder_date, CASE WHEN valid THEN hr END AS folder_hour_of_day,
       CASE WHEN valid THEN p[10] END AS file_name
FROM v
"""


def audio_late_arrivals_report(audio: DataFrame, threshold_seconds: int = 7200) -> DataFrame:
    """Files that landed at least ``threshold_seconds`` after the end of their folder hour."""
    a = with_folder(audio)
    delay = whole_seconds(F.col("folder_hour") + F.expr("INTERVAL 1 HOUR"), F.col("modificationTime"))
    return (a.select("path", "station", "folder_hour", "modificationTime", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") >= threshold_seconds))


def audio_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radio files that landed two hours or more after their folder hour ended."""
    return audio_late_arrivals_report(_audio(spark, data_dir))


AUDIO_LATE_ARRIVALS_SQL = f"""
WITH v AS ({_VALID_AUDIO_SQL}),
d AS (SELECT path, station, folder_hour, modificationTime,
             date_sub('second', folder_hour + INTERVAL 1 HOUR, modificationTime AT TIME ZONE 'UTC') AS delay_seconds
      FROM v)
SELECT path, station, folder_hour, modificationTime AT TIME ZONE 'UTC' AS modificationTime, delay_seconds
FROM d WHERE delay_seconds >= 7200
"""


# --------------------------------------------------------------------------- validation and duplicates


def audio_file_validation_report(audio: DataFrame) -> DataFrame:
    """Status of each radio file: 'empty', 'length_mismatch', 'audio' or 'not_audio'."""
    return audio.select("path", "length", audio_status(F.col("content"), F.col("length")).alias("status"))


def transcription_input(audio: DataFrame) -> DataFrame:
    """Only files that look like audio go on to the speech model."""
    return audio.where(audio_status(F.col("content"), F.col("length")) == "audio")


def audio_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate radio files; non-audio files are written apart from the transcription input."""
    run = new_run_dir(spark, "audio_file_validation")
    audio = _audio(spark, data_dir)
    report = audio_file_validation_report(audio)
    report.write.mode("overwrite").parquet(f"{run}/status")
    status = spark.read.parquet(f"{run}/status")
    status.where(F.col("status") != "audio").write.mode("overwrite").parquet(f"{run}/set_aside")
    return status


AUDIO_FILE_VALIDATION_SQL = """
SELECT path, length,
       CASE WHEN octet_length(content) = 0 THEN 'empty'
            WHEN length <> octet_length(content) THEN 'length_mismatch'
            WHEN hex(content) LIKE '494433%' THEN 'audio'
            WHEN octet_length(content) >= 2 AND hex(content) LIKE 'FF%'
                 AND substr(hex(content), 3, 1) IN ('E', 'F') THEN 'audio'
            ELSE 'not_audio' END AS status
FROM audio_files
"""


def duplicate_audio_content_report(audio: DataFrame, salt_buckets: int = 16) -> DataFrame:
    """Non-empty files whose bytes equal another file's, with the group's first path and size.

    Groups are found on a digest with map-side aggregation. Joining the
    groups back is salted: one repeated error page may be a large share of
    all files, so its rows are spread over ``salt_buckets`` tasks.
    """
    files = (audio.where(F.octet_length("content") > 0)
             .select("path", content_digest(F.col("content")).alias("digest")))
    groups = (files.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"))
              .where(F.col("copies") >= 2))
    salted_groups = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    salted_files = files.withColumn("salt", F.pmod(F.xxhash64("path"), F.lit(salt_buckets)).cast("int"))
    return salted_files.join(salted_groups, ["digest", "salt"]).select("path", "first_path", "copies")


def duplicate_audio_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radio files with byte-identical copies."""
    return duplicate_audio_content_report(_audio(spark, data_dir))


DUPLICATE_AUDIO_CONTENT_SQL = """
WITH f AS (SELECT path, content FROM audio_files WHERE octet_length(content) > 0),
g AS (SELECT path, min(path) OVER (PARTITION BY content) AS first_path, count(*) OVER (PARTITION BY content) AS copies
      FROM f)
SELECT path, first_path, copies FROM g WHERE copies >= 2
"""


# --------------------------------------------------------------------------- bronze and transcripts


def folder_filter(station: str | None = None, folder_hour: str | None = None, root: str = AUDIO_ROOT) -> Column | None:
    """A path-prefix filter for one station (and optionally one 'yyyy/MM/dd/HH' hour folder).

    As a prefix test it is pushed down to the scan; on a live landing zone the
    same prefix is the folder the file source lists.
    """
    if station is None:
        return None
    prefix = f"{root}/{station}/"
    if folder_hour is not None:
        prefix += folder_hour.strip("/") + "/"
    return F.col("path").startswith(prefix)


def radio_folder(station: str | None = None, folder_hour: str | None = None, root: str = AUDIO_ROOT) -> str:
    """The landing folder to list for one station (and optionally one 'yyyy/MM/dd/HH' hour).

    Pass it to :func:`moodlake.sources.files.binary_stream_scan` so the file
    source lists and reads only the chosen folders.
    """
    path = root
    if station is not None:
        path += f"/{station}"
        if folder_hour is not None:
            path += "/" + folder_hour.strip("/")
    return path


def lineage(audio: DataFrame) -> DataFrame:
    """Source path, source modification time, bronze load time (per micro-batch) and content."""
    return audio.select(F.col("path").alias("source_file"), F.col("modificationTime").alias("src_data_create_time"),
                        F.current_timestamp().alias("bronze_create_time"), "content")


def radio_bronze_stream(audio_stream: DataFrame, table_path: str, checkpoint: str,
                        station: str | None = None, folder_hour: str | None = None) -> None:
    """Land radio files of the chosen folders into the bronze table (no transcription), incrementally."""
    cond = folder_filter(station, folder_hour)
    src = audio_stream if cond is None else audio_stream.where(cond)
    run_to_completion(lineage(src), checkpoint, path=table_path)


def radio_hour_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed radio file in the bronze table with lineage columns."""
    run = new_run_dir(spark, "radio_hour_bronze")
    radio_bronze_stream(stream_table(spark, data_dir, AUDIO), f"{run}/bronze", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/bronze")


RADIO_HOUR_BRONZE_SQL = """
SELECT path AS source_file, modificationTime AT TIME ZONE 'UTC' AS src_data_create_time, content FROM audio_files
"""


def radio_transcription_stream(audio_stream: DataFrame, backend: Callable[[], Callable], table_path: str,
                               checkpoint: str, station: str | None = None, folder_hour: str | None = None,
                               language: str = "en") -> None:
    """Transcribe newly landed radio files and append them to the transcript table.

    The call happens inside the streaming plan and the Parquet file sink
    commits each micro-batch once, so a replayed batch adds no duplicate rows.
    Empty files get a null transcript without a call.
    """
    cond = folder_filter(station, folder_hour)
    src = audio_stream if cond is None else audio_stream.where(cond)
    rows = lineage(src).withColumn("transcription", transcribe_audio(F.col("content"), backend, language))
    run_to_completion(rows, checkpoint, path=table_path)


def transcode_audio_report(audio: DataFrame, codec: Callable[[], Callable[[bytes], bytes]]) -> DataFrame:
    """Re-encode every file that looks like audio (for example MP3 → WAV) ahead of transcription."""
    from moodlake.enrich.media import transcode_media
    src = transcription_input(audio)
    wav = transcode_media(F.col("content"), codec)
    return src.select("path", "length", wav.alias("wav")).select(
        "path", "length", "wav", F.octet_length("wav").cast("long").alias("wav_length"))


def transcript_coverage_report(transcripts: DataFrame) -> DataFrame:
    """Per station and folder hour of the transcript table: files, transcribed, rejected and empty.

    ``rejected`` counts non-empty files left without a transcript (the speech
    model refused the request); ``empty`` files get no call at all.
    """
    f = audio_folder(F.col("source_file"))
    rows = transcripts.select(f["station"].alias("station"), f["folder_hour"].alias("folder_hour"),
                              F.octet_length("content").alias("n"), "transcription").where(f["ok"])
    return (rows.groupBy("station", "folder_hour")
            .agg(F.count(F.lit(1)).alias("files"), F.count("transcription").alias("transcribed"),
                 F.count_if((F.col("n") > 0) & F.col("transcription").isNull()).alias("rejected"),
                 F.count_if(F.col("n") == 0).alias("empty")))


def hour_transcripts_report(transcripts: DataFrame) -> DataFrame:
    """One running text per station and folder hour of the transcript table, segments in order of their file names.

    Empty segments and segments without a transcript add no text but are listed.
    """
    f = audio_folder(F.col("source_file"))
    rows = transcripts.select(f["station"].alias("station"), f["folder_hour"].alias("folder_hour"),
                              F.struct(f["file_name"].alias("name"), "transcription").alias("s")).where(f["ok"])
    hours = rows.groupBy("station", "folder_hour").agg(F.sort_array(F.collect_list("s")).alias("s"))
    texts = F.filter("s.transcription", lambda t: t != "")
    return hours.select("station", "folder_hour", F.col("s.name").alias("file_names"),
                        F.when(F.size(texts) > 0, F.array_join(texts, " ")).alias("transcript"))
