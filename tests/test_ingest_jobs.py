import os

import pytest
from pyspark.sql import functions as F
from support import check_against_sql, data_dir
from moodlake.plans import ingest_jobs as ij
from moodlake.plans.face_reports import MOOD_SESSIONS_SQL
from moodlake.schemas import NESTED_FACES
from moodlake.streaming.jobs import ResettableStream, run_flatten


def _write_part(spark, src, folder, n):
    src.write.mode("overwrite").parquet(os.path.join(folder, f"part{n}"))


def test_flatten_restart_reads_only_new_rows_and_reset_replays(spark, tmp_path):
    faces = spark.read.parquet(f"{data_dir('sf0.01')}/face_detections.parquet")
    landing = str(tmp_path / "landing")
    first, second = faces.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{landing}/a")
    job = ResettableStream(str(tmp_path / "job"), "flatten_test")
    src = lambda: spark.readStream.schema(NESTED_FACES).option("recursiveFileLookup", "true").parquet(landing)
    run_flatten(job, src())
    n1 = spark.read.parquet(job.table()).count()
    run_flatten(job, src())
    assert spark.read.parquet(job.table()).count() == n1 == first.count()
    second.write.parquet(f"{landing}/b")
    run_flatten(job, src())
    assert spark.read.parquet(job.table()).count() == faces.count()
    old_table = job.table()
    job.reset(spark)
    assert job.table() != old_table and os.listdir(job.table()) == []
    run_flatten(job, src())
    assert spark.read.parquet(job.table()).count() == faces.count()


def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    from moodlake.sinks.tables import read_upserted, upsert_by_key
    from moodlake.operators.faces import flatten_faces
    from moodlake.schemas import FLAT_FACE_COLUMNS
    faces = spark.read.parquet(f"{data_dir('odd')}/face_detections.parquet")
    flat = flatten_faces(faces).select(*FLAT_FACE_COLUMNS)
    a, b = flat.randomSplit([0.5, 0.5], seed=3)
    p1, p2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    for batch in (a, b, a):
        upsert_by_key(spark, batch, p1, "faceId", "api_response_timestamp")
    for batch in (b, a):
        upsert_by_key(spark, batch, p2, "faceId", "api_response_timestamp")
    r1 = sorted(map(tuple, read_upserted(spark, p1).select(*FLAT_FACE_COLUMNS).collect()), key=repr)
    r2 = sorted(map(tuple, read_upserted(spark, p2).select(*FLAT_FACE_COLUMNS).collect()), key=repr)
    assert r1 == r2
    assert len(r1) == faces.select("faceId").distinct().count()


def test_partitioned_write_replaces_one_date(spark, tmp_path):
    faces = spark.read.parquet(f"{data_dir('sf0.01')}/face_detections.parquet")
    path = str(tmp_path / "flat")
    ij.write_flat_by_capture_date(faces, path)
    day = faces.where(F.col("snapshot_timestamp").isNotNull()).select(F.to_date("snapshot_timestamp")).first()[0]
    one_day = faces.where(F.to_date("snapshot_timestamp") == F.lit(day)).limit(3)
    ij.write_flat_by_capture_date(one_day, path)
    after = spark.read.parquet(path)
    assert after.where(F.col("capture_date") == F.lit(day)).count() == 3
    others = faces.where(F.col("snapshot_timestamp").isNull() | (F.to_date("snapshot_timestamp") != F.lit(day)))
    assert after.where(F.col("capture_date").isNull() | (F.col("capture_date") != F.lit(day))).count() == others.count()


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batches_add_no_rows(spark, tmp_path):
    from moodlake.streaming.jobs import flatten_stream, mood_windows_stream
    from moodlake.sources.tables import stream_table
    d = data_dir("sf0.01")
    flat, ck = str(tmp_path / "flat"), str(tmp_path / "ck")
    flatten_stream(stream_table(spark, d, "face_detections", NESTED_FACES), flat, ck)
    n = spark.read.parquet(flat).count()
    _forget_last_commit(ck)
    flatten_stream(stream_table(spark, d, "face_detections", NESTED_FACES), flat, ck)
    assert spark.read.parquet(flat).count() == n
    win, ck2 = str(tmp_path / "win"), str(tmp_path / "ck2")
    mood_windows_stream(stream_table(spark, d, "face_detections", NESTED_FACES), win, ck2)
    before = sorted(map(tuple, ij.latest_windows(spark, win).collect()))
    _forget_last_commit(ck2)
    mood_windows_stream(stream_table(spark, d, "face_detections", NESTED_FACES), win, ck2)
    assert sorted(map(tuple, ij.latest_windows(spark, win).collect())) == before


def test_reset_leaves_other_jobs_alone(spark, tmp_path):
    from moodlake.sources.tables import stream_table
    d = data_dir("sf0.001")
    a = ResettableStream(str(tmp_path / "a"), "flatten_a")
    b = ResettableStream(str(tmp_path / "b"), "flatten_b")
    for job in (a, b):
        run_flatten(job, stream_table(spark, d, "face_detections", NESTED_FACES))
    b_table, b_progress = b.table(), b.progress()
    n = spark.read.parquet(b_table).count()
    a.reset(spark)
    assert (b.table(), b.progress()) == (b_table, b_progress)
    assert spark.read.parquet(b.table()).count() == n
    assert a.table() != b_table and os.listdir(a.table()) == []


def test_window_compaction_keeps_current_counts(spark, tmp_path):
    from moodlake.sources.tables import stream_table
    from moodlake.streaming.jobs import compact_windows, mood_windows_stream
    d = data_dir("sf0.01")
    faces = spark.read.parquet(f"{d}/face_detections.parquet")
    landing = str(tmp_path / "landing")
    a, b = faces.randomSplit([0.5, 0.5], seed=11)
    a.write.parquet(f"{landing}/a")
    src = lambda: spark.readStream.schema(NESTED_FACES).option("recursiveFileLookup", "true").parquet(landing)
    win, ck = str(tmp_path / "win"), str(tmp_path / "ck")
    mood_windows_stream(src(), win, ck)
    b.write.parquet(f"{landing}/b")
    mood_windows_stream(src(), win, ck)
    before = sorted(map(tuple, ij.latest_windows(spark, win).collect()))
    rows_before = spark.read.parquet(win).count()
    compact_windows(spark, win)
    assert sorted(map(tuple, ij.latest_windows(spark, win).collect())) == before
    assert spark.read.parquet(win).count() == len(before) <= rows_before
    # A batch replayed after the compaction leaves the other windows in place.
    _forget_last_commit(ck)
    mood_windows_stream(src(), win, ck)
    assert sorted(map(tuple, ij.latest_windows(spark, win).collect())) == before
    check_against_sql(ij.latest_windows(spark, win), ij.MOOD_TUMBLING_WINDOWS_SQL, d)


def test_upsert_by_capture_date_merges_moved_keys(spark, tmp_path):
    import datetime as dt
    from moodlake.functions.timefns import utc_date
    from moodlake.sinks.tables import read_upserted, upsert_by_key
    day1, day2 = dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 3, 10)
    schema = "faceId string, snapshot_timestamp timestamp, api_response_timestamp timestamp, smile double"
    # Made-up flat rows: key k1 is answered again with a later capture date.
    first = spark.createDataFrame([("k1", day1, day1, 0.1), ("k2", day1, day1, 0.2), ("k3", None, day1, 0.3)], schema)
    second = spark.createDataFrame([("k1", day2, day2, 0.9), ("k4", day2, day2, 0.4), ("k3", None, day2, 0.5)],
                                   schema)
    path = str(tmp_path / "t")
    date = utc_date(F.col("snapshot_timestamp"))
    for batch in (first, second, second):
        upsert_by_key(spark, batch, path, "faceId", "api_response_timestamp", partition=date,
                      partition_col="capture_date")
    rows = {r.faceId: r.smile for r in read_upserted(spark, path, "capture_date").collect()}
    assert rows == {"k1": 0.9, "k2": 0.2, "k3": 0.5, "k4": 0.4}
    assert spark.read.parquet(path).count() == 4


def test_face_dedup_survives_restart(spark, tmp_path):
    from moodlake.streaming.jobs import face_dedup_stream
    faces = spark.read.parquet(f"{data_dir('odd')}/face_detections.parquet")
    landing = str(tmp_path / "landing")
    faces.limit(500).write.parquet(f"{landing}/a")
    src = lambda: spark.readStream.schema(NESTED_FACES).option("recursiveFileLookup", "true").parquet(landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    face_dedup_stream(src(), out, ck)
    faces.write.parquet(f"{landing}/b")
    face_dedup_stream(src(), out, ck)
    rows = spark.read.parquet(out)
    assert rows.count() == rows.select("faceId").distinct().count() == faces.select("faceId").distinct().count()


def test_reset_shows_old_or_new_rows_and_drops_the_old_table(spark, tmp_path):
    root = str(tmp_path / "job")
    job = ResettableStream(root, "replayed")
    spark.range(3).write.parquet(job.table())
    old, seen = job.table(), []

    def replay(table, progress):
        spark.range(5).write.mode("append").parquet(table)
        seen.append(spark.read.parquet(job.table()).count())

    job.reset(spark, replay)
    assert seen == [3] and spark.read.parquet(job.table()).count() == 5
    assert not os.path.exists(old) and os.path.exists(job.progress())
    later = ResettableStream(root, "replayed")
    kept = later.table()
    later.reset(spark)
    assert os.path.exists(kept) and os.listdir(later.table()) == []
