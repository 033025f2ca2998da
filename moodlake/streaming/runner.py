"""Starting, bounding and resetting streaming queries."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodlake.storage import list_names


def start_stream(df: DataFrame, checkpoint: str, path: str | None = None, table: str | None = None,
                 fmt: str = "parquet", output_mode: str = "append", available_now: bool = True,
                 processing_time: str | None = None, foreach_batch=None,
                 partition_by: list[str] | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start ``df`` as a streaming query with its progress kept in ``checkpoint``.

    ``available_now`` processes everything present and stops (a bounded run
    that a scheduler repeats); otherwise ``processing_time`` sets a trigger
    for a continuously running query. A restart with the same checkpoint
    reads only unseen input.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table:
        return writer.toTable(table)
    return writer.start(path)


def run_to_completion(df: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Run a bounded (available-now) stream and wait for it; raises if the query failed.

    Returns the finished query, whose ``recentProgress`` holds per-batch metrics.
    """
    query = start_stream(df, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def next_generation(progress_root: str) -> str:
    """A fresh folder ``<progress_root>/gen-<n>`` after the ones already there."""
    existing = [int(m.group(1)) for n in list_names(progress_root) if (m := re.fullmatch(r"gen-(\d+)", n))]
    return f"{progress_root.rstrip('/')}/gen-{max(existing, default=-1) + 1}"


def current_generation(progress_root: str) -> str:
    """The newest such folder, or the first one when none exists yet."""
    existing = [int(m.group(1)) for n in list_names(progress_root) if (m := re.fullmatch(r"gen-(\d+)", n))]
    return f"{progress_root.rstrip('/')}/gen-{max(existing, default=0)}"
