"""Merge the small Parquet files that frequent appends leave, while readers and appends go on.

Writers keep appending ordinary Parquet files to the table's folder. Merged
files lie in ``<table>.merges/files/<merge>``, and one text file
``<table>.merges/log/<merge>`` names what a merge has replaced. That text file
appears in a single step, after the merged files are complete: readers see the
old files or the new ones, rows appended meanwhile stay, and a merge that is
broken off is never seen. Read such a table with :func:`read_merged`, and run
one merge at a time.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlake.functions.timefns import utc_date
from moodlake.storage import exists, list_names, remove_tree, write_bytes

#: No merged file is larger, and at most one file of a day is smaller than half of it.
FILE_BYTES = 128 * 1024 * 1024
#: Writing is repeated at most so often when merged files turn out larger or smaller than reckoned.
ATTEMPTS = 3


class DataFile(NamedTuple):
    path: str
    bytes: int


def _listed(spark: SparkSession, folder: str) -> list[DataFile]:
    """The Parquet files below ``folder``; Spark lists them in parallel and opens none."""
    if not exists(folder):
        return []
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(folder).select("path", "length"))
    return [DataFile(*row) for row in files.collect()]


def _merges(table: str) -> list[str]:
    """Finished merges; files still being written and checksums have other names."""
    return sorted(name for name in list_names(f"{table}.merges/log") if re.fullmatch("[0-9a-f]{32}", name))


def _replaced(spark: SparkSession, table: str, merges: list[str]) -> set[str]:
    logs = [f"{table}.merges/log/{m}" for m in merges]
    return {row[0] for row in spark.read.text(logs).where("value <> ''").collect()} if logs else set()


def data_files(spark: SparkSession, table: str) -> list[DataFile]:
    """The files that hold the table's rows now. The list is one entry a file, as in Spark's own file index."""
    while True:
        merges = _merges(table)
        files = _listed(spark, table)
        for merge in merges:
            files += _listed(spark, f"{table}.merges/files/{merge}")
        # A merge finished in between may have moved rows from files not yet listed to files already passed.
        if merges == _merges(table):
            gone = _replaced(spark, table, merges)
            return [f for f in files if f.path not in gone]


def replaced_files(spark: SparkSession, table: str) -> list[str]:
    """Files whose rows a merge has taken over: their owner can remove them once no query reads them any more."""
    merges = _merges(table)
    gone = _replaced(spark, table, merges)
    left = _listed(spark, table) + [f for m in merges for f in _listed(spark, f"{table}.merges/files/{m}")]
    return sorted(f.path for f in left if f.path in gone)


def read_merged(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Current rows of a table whose files are merged by :func:`merge_small_files`."""
    return _rows(spark, [f.path for f in data_files(spark, table)], schema)


def _rows(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def files_by_day(spark: SparkSession, files: list[DataFile], schema: StructType, time_col: str) -> dict:
    """The files that hold rows of each UTC day of ``time_col``, found from that column alone."""
    if not files:
        return {}
    known = {f.path: f for f in files}
    rows = _rows(spark, list(known), schema).select(utc_date(F.col(time_col)), "_metadata.file_path").distinct()
    days = defaultdict(list)
    for day, path in rows.collect():
        days[day].append(known[_as_listed(path)])
    return dict(days)


def _as_listed(path: str) -> str:
    """The listing's spelling of a scan's file path, which is escaped as in a web address and may say ``file:///``."""
    path = unquote(path)
    return "file:/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def _folder_name(day) -> str:
    """How Spark names the folder of a day."""
    return "__HIVE_DEFAULT_PARTITION__" if day is None else str(day)


def _slices(total: int, limit: int) -> int:
    return 1 if total <= limit else math.ceil(total / (0.9 * limit))


def _well_sized(sizes: list[int], limit: int) -> bool:
    if sum(sizes) <= limit:
        return len(sizes) <= 1
    return max(sizes, default=0) <= limit and sum(s < limit / 2 for s in sizes) <= 1


def _to_merge(files: list[DataFile], limit: int) -> list[DataFile]:
    """What to rewrite of a day: nothing if its sizes are right, else its small and oversized files."""
    if _well_sized([f.bytes for f in files], limit):
        return []
    if sum(f.bytes for f in files) <= limit:
        return files
    return [f for f in files if not limit / 2 <= f.bytes <= limit]


def merge_small_files(spark: SparkSession, table: str, schema: StructType, time_col: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of each UTC day of ``time_col`` into few; returns the number of files replaced.

    A day's data is one file up to ``file_bytes``; beyond that no file is larger
    and at most one is under half of it. A file with rows of several days is
    replaced by files of one day each. Days whose files have the right sizes are
    left alone, so merging again rewrites nothing. Every row is kept as often
    as it occurs.
    """
    days = files_by_day(spark, data_files(spark, table), schema, time_col)
    holds = defaultdict(int)
    for files in days.values():
        for f in files:
            holds[f] += 1
    old = {f for files in days.values() for f in _to_merge(files, file_bytes)} | {f for f, n in holds.items() if n > 1}
    if not old:
        return 0
    merge = uuid.uuid4().hex
    slices = {day: _slices(sum(f.bytes // holds[f] for f in files if f in old), file_bytes)
              for day, files in days.items() if old.intersection(files)}
    folder = f"{table}.merges/files/{merge}"
    todo = slices
    for attempt in range(1, ATTEMPTS + 1):
        _write_slices(spark, [f.path for f in old if any(f in days[day] for day in todo)], schema, time_col, todo, folder)
        sizes = defaultdict(list)
        for f in _listed(spark, folder):
            sizes[f.path.split("/_day=")[1].split("/")[0]].append(f.bytes)
        written = {day: sizes[_folder_name(day)] for day in todo}
        # Merged rows rarely take the space of their old files; a day cut into too many or too few is written again.
        again = {day: _slices(sum(found), file_bytes) for day, found in written.items() if not _well_sized(found, file_bytes)}
        todo = {day: n if n != todo[day] else n + 1 for day, n in again.items()}
        if not todo or attempt == ATTEMPTS:
            break
        for day in todo:
            remove_tree(f"{folder}/_day={_folder_name(day)}")
    write_bytes(f"{table}.merges/log/{merge}", "\n".join(sorted(f.path for f in old)).encode())
    return len(old)


def _write_slices(spark: SparkSession, paths: list[str], schema: StructType, time_col: str, slices: dict, folder: str) -> None:
    """Write the rows of ``paths`` as one file for each day and slice; a row's slice depends on its place only."""
    counts = spark.createDataFrame(list(slices.items()), "_day date, _slices int")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = _rows(spark, paths, schema).select("*", utc_date(F.col(time_col)).alias("_day"), place.alias("_place"))
    # One small row a day, so broadcasting it is safe; days compare as equal when both are null.
    rows = rows.join(F.broadcast(counts.withColumnRenamed("_day", "_of")), F.col("_day").eqNullSafe(F.col("_of")))
    rows = rows.withColumn("_slice", F.pmod("_place", "_slices")).drop("_of", "_place", "_slices")
    rows.repartition("_day", "_slice").write.mode("append").partitionBy("_day", "_slice").parquet(folder)
