import pytest
from support import check_against_sql, data_dir

from moodlake.plans import face_reports as fr

CASES = [
    (fr.latest_faces_latency, fr.LATEST_FACES_LATENCY_SQL, True),
    (fr.response_latency_hourly, fr.RESPONSE_LATENCY_HOURLY_SQL, False),
    (fr.late_face_rows, fr.LATE_FACE_ROWS_SQL, False),
    (fr.leading_emotion_labels, fr.LEADING_EMOTION_LABELS_SQL, False),
    (fr.hourly_mood_share, fr.HOURLY_MOOD_SHARE_SQL, False),
    (fr.emotion_hourly_means, fr.EMOTION_HOURLY_MEANS_SQL, False),
    (fr.dominant_emotion_by_face, fr.DOMINANT_EMOTION_SQL, False),
    (fr.emotion_histogram, fr.EMOTION_HISTOGRAM_SQL, False),
    (fr.smile_happiness_correlation, fr.SMILE_HAPPINESS_CORRELATION_SQL, False),
    (fr.mood_per_capture, fr.MOOD_PER_CAPTURE_SQL, False),
    (fr.mood_transitions, fr.MOOD_TRANSITIONS_SQL, False),
    (fr.mood_sessions_batch, fr.MOOD_SESSIONS_SQL, False),
    (fr.busiest_captures, fr.BUSIEST_CAPTURES_SQL, True),
    (fr.demographic_breakdown, fr.DEMOGRAPHIC_BREAKDOWN_SQL, False),
    (fr.mood_by_demographic, fr.MOOD_BY_DEMOGRAPHIC_SQL, False),
    (fr.face_attribute_columns, fr.FACE_ATTRIBUTE_COLUMNS_SQL, False),
    (fr.capture_object_keys, fr.CAPTURE_OBJECT_KEYS_SQL, False),
    (fr.face_reprocess_dedup, fr.FACE_REPROCESS_DEDUP_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_stated_sql(spark, folder, query, sql, ordered):
    d = data_dir(folder)
    check_against_sql(query(spark, d), sql, d, ordered=ordered)


def test_sessions_stream_late_rows_rejoin(spark, tmp_path):
    from pyspark.sql import functions as F
    from moodlake.schemas import NESTED_FACES
    from moodlake.streaming.jobs import mood_sessions_stream, read_sessions
    d = data_dir("sf0.01")
    faces = spark.read.parquet(f"{d}/face_detections.parquet")
    landing = str(tmp_path / "landing")
    cut = faces.select(F.percentile_approx("api_response_timestamp", 0.5)).first()[0]
    faces.where(F.col("api_response_timestamp") > F.lit(cut)).write.parquet(f"{landing}/a")
    src = lambda: spark.readStream.schema(NESTED_FACES).option("recursiveFileLookup", "true").parquet(landing)
    args = (str(tmp_path / "caps"), str(tmp_path / "sessions"), str(tmp_path / "ck"))
    mood_sessions_stream(src(), *args)
    faces.where(F.col("api_response_timestamp") <= F.lit(cut)).write.parquet(f"{landing}/b")
    mood_sessions_stream(src(), *args)
    check_against_sql(read_sessions(spark, args[1]), fr.MOOD_SESSIONS_SQL, d)
    # A third batch of rows already seen changes nothing.
    faces.write.parquet(f"{landing}/c")
    mood_sessions_stream(src(), *args)
    check_against_sql(read_sessions(spark, args[1]), fr.MOOD_SESSIONS_SQL, d)


def test_sessions_stream_absorbs_the_only_session_of_a_day(spark, tmp_path):
    import datetime as dt
    from moodlake.plans.face_reports import mood_sessions_report
    from moodlake.schemas import NESTED_FACES
    from moodlake.streaming.jobs import mood_sessions_stream, read_sessions
    landing = str(tmp_path / "landing")
    # Made-up captures: one after midnight, then a late one before it and one of a camera with a stuck clock.
    midnight = dt.datetime(2026, 3, 3)
    batches = [[midnight + dt.timedelta(seconds=60)], [midnight - dt.timedelta(seconds=60), dt.datetime(2020, 1, 1)],
               [midnight + dt.timedelta(days=4), dt.datetime(2020, 1, 1)]]
    args = (str(tmp_path / "caps"), str(tmp_path / "sessions"), str(tmp_path / "ck"))
    for n, times in enumerate(batches):
        rows = [(f"face-{n}-{i}", None, None, t, t) for i, t in enumerate(times)]
        spark.createDataFrame(rows, NESTED_FACES).write.parquet(f"{landing}/{n}")
        faces = spark.read.schema(NESTED_FACES).option("recursiveFileLookup", "true").parquet(landing)
        mood_sessions_stream(spark.readStream.schema(NESTED_FACES).option("recursiveFileLookup", "true").parquet(landing), *args)
        expected = mood_sessions_report(faces)
        assert sorted(read_sessions(spark, args[1]).select(expected.columns).collect()) == sorted(expected.collect())
    assert read_sessions(spark, args[1]).count() == 3
