import datetime as dt

from pyspark.sql import functions as F

from moodlake.functions.faces import age_band, leading_emotion
from moodlake.functions.paths import audio_folder, key_for, name_snapshot_time
from moodlake.functions.timefns import utc_date, utc_hour, whole_seconds
from moodlake.plans.landing_reports import source_cleanup_contains_df, source_cleanup_report_df


def test_leading_emotion_truth_table(spark):
    nan = float("nan")
    rows = [(0.0, 0.0), (0.1, 0.2), (0.1, None), (None, 0.1), (None, None), (nan, 1.0)]
    df = spark.createDataFrame(rows, "h double, s double")
    got = [r[0] for r in df.select(leading_emotion(F.col("h"), F.col("s"))).collect()]
    assert got == ["happy", "sad", "happy", "sad", "sad", "happy"]


def test_name_snapshot_time(spark):
    df = spark.createDataFrame([("1700000000",), ("a/1700000000.jpg",), ("a/x1.jpg",)], "p string")
    got = [r[0] for r in df.select(name_snapshot_time(F.col("p"))).collect()]
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20), dt.datetime(2023, 11, 14, 22, 13, 20), None]


def test_whole_seconds_truncate_toward_zero(spark):
    a, b = dt.datetime(2026, 1, 1, 0, 0, 0, 900000), dt.datetime(2026, 1, 1, 0, 0, 2, 100000)
    df = spark.createDataFrame([(a, b), (b, a)], "x timestamp, y timestamp")
    assert [r[0] for r in df.select(whole_seconds(F.col("x"), F.col("y"))).collect()] == [1, -1]


def test_utc_floor_and_date_ignore_session_zone(spark):
    ts = dt.datetime(2026, 3, 2, 23, 45, 10)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        r = df.select(F.unix_seconds(utc_hour(F.col("t"))).alias("h"), utc_date(F.col("t")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.h == int(dt.datetime(2026, 3, 2, 23, 0, tzinfo=dt.timezone.utc).timestamp())
    assert r.d == dt.date(2026, 3, 2)


def test_age_bands(spark):
    df = spark.createDataFrame([(17.9,), (18.0,), (64.99,), (65.0,), (None,), (-1.0,)], "a double")
    assert [r[0] for r in df.select(age_band(F.col("a"))).collect()] == ["0-17", "18-24", "55-64", "65+", None, None]


def test_key_layouts(spark):
    df = spark.createDataFrame([(1700000000,)], "e long")
    r = df.select(key_for(F.col("e"), "picam_jpg/{epoch}.jpg"), key_for(F.col("e"), "{epoch}")).first()
    assert tuple(r) == ("picam_jpg/1700000000.jpg", "1700000000")


def test_audio_folder_hour(spark):
    root = "s://x/radio"
    df = spark.createDataFrame([(f"{root}/st/2026/03/02/07/a.mp3",), (f"{root}/st/2026/3/02/07/a.mp3",)], "p string")
    cols = audio_folder(F.col("p"), root)
    got = df.select(cols["station"], cols["folder_hour"]).collect()
    assert tuple(got[0]) == ("st", dt.datetime(2026, 3, 2, 7))
    assert tuple(got[1]) == (None, None)


def test_cleanup_exact_versus_substring(spark):
    # Made-up landing and archive paths: landed '17' and archived '170'.
    uploads = spark.createDataFrame([("wasbs://frames@camlanding01.blob.example.net/17",)], "path string")
    archive = spark.createDataFrame([("dbfs:/mnt/camlanding/170",)], "path string")
    assert source_cleanup_report_df(uploads, archive).count() == 0
    assert [r.object_key for r in source_cleanup_contains_df(uploads, archive).collect()] == ["17"]


def test_path_spellings_agree(spark):
    from moodlake.functions.paths import normalized_path
    df = spark.createDataFrame([("file:/a b/x.jpg",), ("file:/a%20b/x.jpg",), ("file:///a%20b/x.jpg",),
                                ("wasbs://c@h/k 1.jpg",), ("file:/a+b%2B.jpg",)], "p string")
    got = [r[0] for r in df.select(normalized_path(F.col("p"))).collect()]
    assert got[:3] == ["file:/a b/x.jpg"] * 3 and got[3] == "wasbs://c@h/k 1.jpg"
    assert got[4] == "file:/a+b+.jpg"
