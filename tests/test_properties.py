import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir

from moodlake.functions.faces import leading_emotion
from moodlake.functions.jsontext import parse_faces
from moodlake.functions.paths import name_epoch
from moodlake.plans import face_reports as fr

scores = st.one_of(st.none(), st.floats(min_value=0, max_value=1), st.just(float("nan")))


def _label(h, s):
    """The mood rule stated plainly: happy when happiness equals the greater non-null score."""
    if h is None:
        return "sad"
    if s is None or math.isnan(h):
        return "happy"
    if math.isnan(s):
        return "sad"
    return "happy" if h >= s else "sad"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(scores, scores), min_size=1, max_size=40))
def test_leading_emotion_matches_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "h double, s double")
    got = [r[0] for r in df.select(leading_emotion(F.col("h"), F.col("s"))).collect()]
    assert got == [_label(h, s) for h, s in pairs]


def _epoch(path):
    stem = path.rsplit("/", 1)[-1].split(".", 1)[0]
    return int(stem) if re.fullmatch(r"[0-9]{1,13}", stem, re.ASCII) else None


names = st.text(alphabet="0123456789./ ab_(1)٣\n", max_size=20)


@settings(max_examples=30, deadline=None)
@given(st.lists(names, min_size=1, max_size=40))
def test_name_epoch_matches_rule(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(name_epoch(F.col("p"))).collect()]
    assert got == [_epoch(p) for p in paths]


def test_faces_to_json_round_trips_through_parsing(spark):
    d = data_dir("odd")
    docs = fr.faces_to_json(spark, d)
    parsed = (docs.select("capture_key", F.explode(parse_faces(F.decode("json", "UTF-8"))).alias("f"))
              .select("capture_key", "f.faceId", "f.faceRectangle", "f.faceAttributes", "f.capturetime"))
    faces = (spark.read.parquet(f"{d}/face_detections.parquet").where(F.col("snapshot_timestamp").isNotNull())
             .dropDuplicates(["faceId"]))
    want = sorted((r.faceId, json.dumps(r.faceRectangle.asDict(recursive=True) if r.faceRectangle else None),
                   json.dumps(r.faceAttributes.asDict(recursive=True) if r.faceAttributes else None))
                  for r in faces.collect())
    rows = parsed.collect()
    got = sorted((r.faceId, json.dumps(r.faceRectangle.asDict(recursive=True) if r.faceRectangle else None),
                  json.dumps(r.faceAttributes.asDict(recursive=True) if r.faceAttributes else None))
                 for r in rows)
    assert got == want
    assert all(r.capturetime == str(r.capture_key) for r in rows)


def test_partitioning_changes_no_result(spark, tmp_path):
    d = data_dir("odd")
    faces = spark.read.parquet(f"{d}/face_detections.parquet")
    one = [tuple(r) for r in fr.mood_per_capture_report(faces.repartition(1)).collect()]
    many = [tuple(r) for r in fr.mood_per_capture_report(faces.repartition(13, "faceId")).collect()]
    assert_same_rows(one, many)
