"""Incremental jobs: archive, flatten, deduplicate, window and enrich arriving rows.

Every job takes a streaming DataFrame (from a landing folder or a table) and
writes with a checkpoint, so a restart reads only unseen input and a
replayed micro-batch is committed once. Parquet file sinks are the default;
their commit log makes each micro-batch's files visible exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake.enrich.models import generate_story
from moodlake.functions.faces import is_happy
from moodlake.functions.timefns import utc_date, utc_hour
from moodlake.operators.faces import flatten_faces, mood_leaves, with_mood
from moodlake.operators.responses import bronze_rows, response_files
from moodlake.plans.face_reports import sessions_from_captures
from moodlake.plans.response_reports import label_bronze, story_messages
from moodlake.schemas import FLAT_FACE_COLUMNS
from moodlake.session import materialize
from moodlake.sinks.tables import overwrite_partitions, write_batch_once
from moodlake.storage import has_data_files, list_names, makedirs, remove_tree
from moodlake.streaming.runner import current_generation, next_generation, run_to_completion


# --------------------------------------------------------------------------- archive


def distinct_files_stream(files: DataFrame, payload: str = "content", watermark: str | None = None) -> DataFrame:
    """Drop repeated listings of one file version across micro-batches and restarts.

    State holds only the key (path, modification time, length, digest of the
    payload), never the bytes. With ``watermark`` (for example '7 days') state
    older than that is released; without it every key is kept, which is exact.
    """
    keyed = files.withColumn("_digest", F.sha2(F.col(payload), 256))
    keys = ["path", "modificationTime", "length", "_digest"]
    if watermark:
        keyed = keyed.withWatermark("modificationTime", watermark)
        return keyed.dropDuplicatesWithinWatermark(keys).drop("_digest")
    return keyed.dropDuplicates(keys).drop("_digest")


def archive_stream(files: DataFrame, table_path: str, checkpoint: str,
                   watermark: str | None = None) -> StreamingQuery:
    """Append every new file version, bytes included, to the raw archive table once.

    Each micro-batch reports its file count and bytes as the observed metric
    ``archived`` in the query progress, the live form of files per polling round.
    """
    rows = distinct_files_stream(files, "content", watermark).select("path", "modificationTime", "length", "content")
    rows = rows.observe("archived", F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    return run_to_completion(rows, checkpoint, path=table_path)


def enrich_batches(stream: DataFrame, fn: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str) -> None:
    """Apply ``fn`` to each micro-batch and append the result, idempotently per batch.

    Each batch is written under its batch id with dynamic partition
    overwrite, so a replayed batch replaces its own rows instead of adding
    them again. Readers drop the ``batch_id`` column. Use it for final
    tables; an intermediate table another stream follows should be written by
    a file sink instead, since a replay rewrites files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(fn(batch), table_path, batch_id)

    run_to_completion(stream, checkpoint, foreach_batch=write)


# --------------------------------------------------------------------------- flatten


def flatten_stream(nested: DataFrame, table_path: str, checkpoint: str, query_name: str | None = None) -> None:
    """Append nested face rows to the flat 23-column table, stamped with their micro-batch time."""
    rows = flatten_faces(nested).select(*FLAT_FACE_COLUMNS, F.current_timestamp().alias("load_time"))
    run_to_completion(rows, checkpoint, path=table_path, query_name=query_name)


@dataclass
class ResettableStream:
    """A streaming job's output table and progress under one root of its own.

    Both live in a generation ``<root>/gen-<n>``; the marker ``<root>/current/gen-<n>``
    with the highest number tells which one is read. A reset fills a new
    generation and then sets its marker, a single step, so readers see the old
    rows or the new ones. The old generation, table and progress together, is
    removed if this object made it; one from an earlier run is left to its owner.
    Other jobs' roots are never touched.
    """

    root: str
    name: str
    made: set[str] = field(default_factory=set, init=False)

    def __post_init__(self) -> None:
        if not list_names(self.root):
            self.made.add(self._current())

    def _current(self) -> str:
        return current_generation(f"{self.root}/current").replace("/current/", "/")

    def table(self) -> str:
        return f"{self._current()}/table"

    def progress(self) -> str:
        return f"{self._current()}/progress"

    def reset(self, spark: SparkSession, replay: Callable[[str, str], None] | None = None) -> None:
        """Start over with an empty table, or with what ``replay(table, progress)`` has written by the time it returns."""
        for q in spark.streams.active:
            if q.name == self.name:
                q.stop()
        old, new = self._current(), next_generation(self.root)
        self.made.add(new)
        makedirs(f"{new}/table")
        makedirs(f"{new}/progress")
        if replay:
            replay(f"{new}/table", f"{new}/progress")
        makedirs(new.replace(self.root, f"{self.root}/current", 1))
        if old in self.made:
            remove_tree(old)


def run_flatten(job: ResettableStream, nested: DataFrame) -> None:
    """Run the flatten job on the current generation of its table and progress."""
    flatten_stream(nested, job.table(), job.progress(), query_name=job.name)


# --------------------------------------------------------------------------- dedup and windows


def face_dedup_stream(nested: DataFrame, table_path: str, checkpoint: str, watermark: str | None = None) -> None:
    """Emit each faceId once across micro-batches and restarts (state keyed by faceId).

    With ``watermark`` on the response time, ids older than it are released
    from state; without it the state keeps every id, which is exact.
    """
    src = nested
    if watermark:
        src = src.withWatermark("api_response_timestamp", watermark).dropDuplicatesWithinWatermark(["faceId"])
    else:
        src = src.dropDuplicates(["faceId"])
    rows = src.select("faceId", "snapshot_timestamp", "api_response_timestamp")
    run_to_completion(rows, checkpoint, path=table_path)


def mood_window_counts(nested: DataFrame, minutes: int = 10) -> DataFrame:
    """Faces, happy and sad faces per tumbling capture-time window (every row counts)."""
    h = F.col("faceAttributes.emotion.happiness")
    s = F.col("faceAttributes.emotion.sadness")
    rows = (nested.where(F.col("snapshot_timestamp").isNotNull())
            .select(F.window("snapshot_timestamp", f"{minutes} minutes").alias("w"), is_happy(h, s).alias("happy")))
    return (rows.groupBy("w")
            .agg(F.count(F.lit(1)).alias("faces"), F.count_if("happy").alias("happy"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "faces", "happy",
                    (F.col("faces") - F.col("happy")).alias("sad")))


def mood_windows_stream(nested: DataFrame, table_path: str, checkpoint: str, minutes: int = 10) -> None:
    """Keep ten-minute happy/sad counts current as face rows arrive, late rows included.

    The aggregation runs in update mode without a watermark, so no late row
    is dropped; its state is one small row per window (bounded by the time
    span, not the data). Each micro-batch's changed windows are written to
    the table under their batch id (rewritten as a whole on replay);
    :func:`latest_windows` reads the newest version of each window.
    """
    counts = mood_window_counts(nested, minutes)

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), table_path, ["batch_id"])

    run_to_completion(counts, checkpoint, output_mode="update", foreach_batch=write)


def latest_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """The current counts of every window written by :func:`mood_windows_stream`."""
    log = spark.read.parquet(table_path)
    latest = F.max_by(F.struct("window_end", "faces", "happy", "sad"), "batch_id").alias("v")
    return (log.groupBy("window_start").agg(latest)
            .select("window_start", "v.window_end", "v.faces", "v.happy", "v.sad"))


def compact_windows(spark: SparkSession, table_path: str) -> None:
    """Rewrite the window table with only the newest version of each window (run while its stream is stopped).

    The compacted rows get batch id -1, which no micro-batch has: later
    batches supersede them, and a replayed batch cannot overwrite them.
    """
    current = materialize(latest_windows(spark, table_path).withColumn("batch_id", F.lit(-1)))
    current.write.mode("overwrite").partitionBy("batch_id").parquet(table_path)


def _day_runs(days: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """First and last time of each run of consecutive days, from (day, first time, last time) of each day."""
    runs: list[tuple[int, int, int]] = []
    for day, first, last in sorted(days):
        if runs and day == runs[-1][0] + 1:
            first = runs.pop()[1]
        runs.append((day, first, last))
    return [(first, last) for _, first, last in runs]


def mood_sessions_stream(nested: DataFrame, captures_path: str, sessions_path: str, checkpoint: str,
                         gap_seconds: int = 300, dedup_watermark: str | None = None) -> None:
    """Keep activity sessions current as face rows arrive, late rows included.

    New faceIds (deduplicated across batches by streaming state) are counted
    per capture second and appended to a per-second table partitioned by day
    (each batch under its batch id, so a replay rewrites its own counts).
    Each run of consecutive days in a batch is a span of its own, so a camera
    whose clock is stuck in the past does not touch the time between. Only
    sessions within ``gap_seconds`` of a span can change; spans are widened to
    whole sessions, recomputed from their per-second counts, and the sessions
    table (partitioned by the UTC day of the session start) is rewritten for
    the affected days only. Read it with :func:`read_sessions`.
    """
    gap_us = gap_seconds * 1_000_000
    day_us = 86_400_000_000

    faces = nested.where(F.col("snapshot_timestamp").isNotNull())
    if dedup_watermark:
        faces = faces.withWatermark("api_response_timestamp", dedup_watermark).dropDuplicatesWithinWatermark(
            ["faceId"])
    else:
        faces = faces.dropDuplicates(["faceId"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = (with_mood(batch.select("snapshot_timestamp", *mood_leaves())).groupBy("snapshot_timestamp")
                  .agg(F.count(F.lit(1)).alias("faces"), F.count_if("happy").alias("happy"))
                  .withColumn("day", utc_date(F.col("snapshot_timestamp"))))
        counts = materialize(counts)
        t = F.unix_micros("snapshot_timestamp")
        spans = _day_runs(counts.groupBy(F.unix_date("day")).agg(F.min(t), F.max(t)).collect())
        if not spans:
            return
        overwrite_partitions(counts.withColumn("batch_id", F.lit(batch_id)), captures_path, ["day", "batch_id"])
        old = spark.read.parquet(sessions_path).where("captures > 0") if has_data_files(sessions_path) else None
        start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
        if old is not None:
            near = [(end >= lo - gap_us) & (start <= hi + gap_us) for lo, hi in spans]
            reach = old.where(reduce(or_, near)).agg(*[f for n in near for f in (F.min(F.when(n, start)), F.max(F.when(n, end)))])
            edges = reach.first()
            spans = [(lo, hi) if edges[2 * i] is None else (min(lo, edges[2 * i]), max(hi, edges[2 * i + 1]))
                     for i, (lo, hi) in enumerate(spans)]

        def in_days(day):
            return reduce(or_, [day.between(lo // day_us, hi // day_us) for lo, hi in spans])

        def in_spans(time):
            return reduce(or_, [time.between(lo, hi) for lo, hi in spans])

        touched = (spark.read.parquet(captures_path).where(in_days(F.unix_date("day")) & in_spans(t))
                   .groupBy("snapshot_timestamp").agg(F.sum("faces").alias("faces"), F.sum("happy").alias("happy")))
        fresh = sessions_from_captures(touched, gap_seconds).withColumn("start_day", utc_date(F.col("session_start")))
        if old is not None:
            days = old.where(in_days(F.unix_date("start_day")))
            # A day whose only session joined one of the day before gets a row without captures, which replaces it.
            replaced = days.where(in_spans(start)).select("start_day", F.lit(0).cast("long").alias("captures")).distinct()
            fresh = materialize(fresh.unionByName(days.where(~in_spans(start)))
                                .unionByName(replaced, allowMissingColumns=True))
        overwrite_partitions(fresh, sessions_path, ["start_day"])

    run_to_completion(faces, checkpoint, foreach_batch=write)


def read_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """Current sessions written by :func:`mood_sessions_stream`."""
    return spark.read.parquet(sessions_path).where("captures > 0").drop("start_day")


# --------------------------------------------------------------------------- bronze, labels, stories


def bronze_stream(uploads: DataFrame, table_path: str, checkpoint: str, quarantine_path: str,
                  quarantine_checkpoint: str, watermark: str | None = None) -> None:
    """Stream landed response files into bronze rows; unreadable files go to a quarantine table.

    The face schema is declared, so it is fixed before the stream starts.
    Repeated listings of one file count once. Two queries share the source:
    one appends bronze rows, the other the files that are not a JSON array.
    """
    files = distinct_files_stream(uploads, "value", watermark)
    parsed = response_files(files, dedupe=False)
    run_to_completion(bronze_rows(parsed), checkpoint, path=table_path)
    bad = parsed.where(F.col("reason").isNotNull()).select("path", "modificationTime", "length", "reason")
    run_to_completion(bad, quarantine_checkpoint, path=quarantine_path)


def label_stream(bronze: DataFrame, table_path: str, checkpoint: str) -> None:
    """Follow the bronze table and append each row with its happy/sad label."""
    run_to_completion(label_bronze(bronze), checkpoint, path=table_path)


def story_stream(labelled: DataFrame, backend: Callable[[], Callable], table_path: str, checkpoint: str,
                 topic: str | None = None, adaptive: bool = True, story_col: str = "transcription") -> None:
    """Ask the text model for one story per labelled face and append it to the silver table.

    One call per row inside the streaming plan; the file sink commits each
    micro-batch once, so a replay adds no duplicate rows (calls themselves
    are at least once, as task retries repeat them).
    """
    kwargs = {} if topic is None else {"topic": topic}
    msgs = story_messages(F.col("leading_emotion"), adaptive=adaptive, **kwargs)
    rows = labelled.withColumn(story_col, generate_story(msgs, backend))
    run_to_completion(rows, checkpoint, path=table_path)


def story_reply_health(stories: DataFrame, story_col: str = "transcription") -> DataFrame:
    """Per leading emotion and load hour of the silver stories: stories, replies, rejections and reply length.

    ``rejected`` counts rows the text model refused as invalid (no reply).
    """
    text = F.col(story_col)
    return (stories.groupBy("leading_emotion", utc_hour(F.col("load_time")).alias("load_hour"))
            .agg(F.count(F.lit(1)).alias("stories"), F.count(text).alias("replies"),
                 F.count_if(text.isNull()).alias("rejected"),
                 F.avg(F.length(text)).alias("mean_reply_chars"), F.max(F.length(text)).alias("max_reply_chars")))


def stories_newest_first(stories: DataFrame) -> DataFrame:
    """All stories, newest load time first; stories of one load by ``faceId``, so that a large load sorts in many tasks."""
    return stories.orderBy(F.col("load_time").desc(), "faceId")
