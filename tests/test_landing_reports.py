import os

import duckdb
import pytest
from support import check_against_sql, data_dir, duckdb_rows

from moodlake.plans import landing_reports as lr

CASES = [
    (lr.landing_listing, lr.LANDING_LISTING_SQL),
    (lr.object_name_epoch, lr.OBJECT_NAME_EPOCH_SQL),
    (lr.capture_key_collisions, lr.CAPTURE_KEY_COLLISIONS_SQL),
    (lr.frame_file_validation, lr.FRAME_FILE_VALIDATION_SQL),
    (lr.source_cleanup_report, lr.SOURCE_CLEANUP_REPORT_SQL),
    (lr.source_cleanup_contains, lr.SOURCE_CLEANUP_CONTAINS_SQL),
    (lr.landing_backlog_age, lr.LANDING_BACKLOG_AGE_SQL),
    (lr.archive_coverage_by_hour, lr.ARCHIVE_COVERAGE_BY_HOUR_SQL),
    (lr.ingest_rounds_progress, lr.INGEST_ROUNDS_PROGRESS_SQL),
    (lr.upload_delay_by_convention, lr.UPLOAD_DELAY_BY_CONVENTION_SQL),
    (lr.frames_with_detected_faces, lr.FRAMES_WITH_DETECTED_FACES_SQL),
    (lr.frame_object_write, lr.FRAME_OBJECT_WRITE_SQL),
    (lr.archive_replay_duplicates, lr.ARCHIVE_REPLAY_DUPLICATES_SQL),
    (lr.capture_pipeline_latency, lr.CAPTURE_PIPELINE_LATENCY_SQL),
    (lr.producer_clock_drift, lr.PRODUCER_CLOCK_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_stated_sql(spark, folder, query, sql):
    d = data_dir(folder)
    check_against_sql(query(spark, d), sql, d)


def test_object_names_examples(spark):
    from pyspark.sql import functions as F
    from moodlake.functions.paths import name_epoch
    rows = [("1700000000",), ("a/1700000000.jpg",), ("a/x1.jpg",), ("a/1700000000 (1).jpg",),
            ("a/.jpg.tmp",), ("a/12345678901234.jpg",), ("a/123\n",)]
    df = spark.createDataFrame(rows, "path string")
    got = [r[0] for r in df.select(name_epoch(F.col("path"))).collect()]
    assert got == [1700000000, 1700000000, None, None, None, None, None]


def test_grayscale_matches_brute_force(spark):
    d = data_dir("sf0.01")
    got = {(r.path, r.modificationTime, r.grey): (r.pixels, r.mean_grey)
           for r in lr.grayscale_frames(spark, d).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT path, modificationTime, length, content "
                       f"FROM read_parquet('{d}/frame_uploads.parquet')").fetchall()
    assert len(got) == len(rows)
    for path, _, _, content in rows[:300]:
        n = len(content) // 3
        grey = bytes((299 * content[3 * i + 2] + 587 * content[3 * i + 1] + 114 * content[3 * i] + 500) // 1000
                     for i in range(n))
        match = [v for k, v in got.items() if k[0] == path and k[2] == grey]
        assert match, path
        pixels, mean = match[0]
        assert pixels == n
        assert (mean is None) if n == 0 else abs(mean - sum(grey) / n) < 1e-9


def test_frame_objects_hold_winner_bytes(spark, tmp_path):
    d = data_dir("sf0.01")
    uploads = spark.read.parquet(f"{d}/frame_uploads.parquet")
    target = str(tmp_path / "objects")
    lr.frame_object_write_job(uploads, target, str(tmp_path / "report"))
    lr.frame_object_write_job(uploads, target, str(tmp_path / "report2"))
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    files = []
    for root, _, names in os.walk(target):
        files += [os.path.join(root, n) for n in names]
    assert len(files) == len(report)
    assert not [f for f in files if os.path.basename(f).startswith(".")]
    _, expected = duckdb_rows(lr.FRAME_OBJECT_WRITE_SQL.replace(
        "SELECT 'picam_jpg/' || e || '.jpg' AS object_name,",
        "SELECT 'picam_jpg/' || e || '.jpg' AS object_name, content,"), d)
    for name, content, *_ in expected[:100]:
        with open(os.path.join(target, name), "rb") as fh:
            assert fh.read() == content
