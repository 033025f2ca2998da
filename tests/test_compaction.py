"""Merging small files: same rows, bounded sizes, appends and broken runs on the way."""

import os

import pytest
from pyspark.sql import functions as F

from moodlake.schemas import NESTED_FACES
from moodlake.sinks import compaction
from moodlake.sources.tables import read_table

TIME = "api_response_timestamp"


@pytest.fixture
def table(spark, data_root, tmp_path):
    """The face table as 24 appends of mixed days, in a folder whose name needs escaping."""
    path = str(tmp_path / "face table+1")
    faces = read_table(spark, os.path.join(data_root, "sf0.001"), "face_detections")
    faces.repartition(24).write.parquet(path)
    return path, faces


def _same(a, b):
    count = [F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")]
    return a.select(count).exceptAll(b.select(count)).isEmpty() and a.count() == b.count()


def test_merge_keeps_rows_and_appends(spark, table, monkeypatch):
    path, faces = table
    extra = faces.limit(5)
    write = compaction._write_slices

    def append_meanwhile(*args):
        write(*args)
        extra.coalesce(1).write.mode("append").parquet(path)

    monkeypatch.setattr(compaction, "_write_slices", append_meanwhile)
    assert compaction.merge_small_files(spark, path, NESTED_FACES, TIME) == 24
    monkeypatch.setattr(compaction, "_write_slices", write)
    assert _same(compaction.read_merged(spark, path, NESTED_FACES), faces.unionAll(extra))

    assert compaction.merge_small_files(spark, path, NESTED_FACES, TIME) > 0
    assert compaction.merge_small_files(spark, path, NESTED_FACES, TIME) == 0
    files = compaction.data_files(spark, path)
    assert len(files) == faces.select(F.to_date(TIME)).distinct().count()
    for old in compaction.replaced_files(spark, path):
        os.remove(old.removeprefix("file:"))
    assert not compaction.replaced_files(spark, path)
    assert _same(compaction.read_merged(spark, path, NESTED_FACES), faces.unionAll(extra))


def test_broken_merge_is_not_seen(spark, table, monkeypatch):
    path, faces = table

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(compaction, "write_bytes", stop)
    with pytest.raises(KeyboardInterrupt):
        compaction.merge_small_files(spark, path, NESTED_FACES, TIME)
    assert len(compaction.data_files(spark, path)) == 24
    assert _same(compaction.read_merged(spark, path, NESTED_FACES), faces)


def test_large_days_are_cut_into_even_files(spark, tmp_path):
    path, limit = str(tmp_path / "t"), 60_000
    rows = spark.range(40_000).select(F.when(F.col("id") < 39_000, F.lit("2026-03-01")).when(F.col("id") < 39_990, F.lit("2026-03-02"))
                                      .cast("timestamp").alias("t"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.repartition(30).write.parquet(path)
    compaction.merge_small_files(spark, path, rows.schema, "t", limit)
    days = compaction.files_by_day(spark, compaction.data_files(spark, path), rows.schema, "t")
    assert len(days) == 3 and None in days
    for files in days.values():
        sizes = [f.bytes for f in files]
        assert max(sizes) <= limit and sum(s < limit / 2 for s in sizes) <= 1
    assert _same(compaction.read_merged(spark, path, rows.schema), rows)
    assert compaction.merge_small_files(spark, path, rows.schema, "t", limit) == 0


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    assert compaction.merge_small_files(spark, path, NESTED_FACES, TIME) == 0
    assert compaction.read_merged(spark, path, NESTED_FACES).isEmpty()
