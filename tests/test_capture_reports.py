import datetime as dt
import json
from collections import defaultdict

import pytest
from support import assert_same_rows, check_against_sql, data_dir

from moodlake.operators.responses import response_files
from moodlake.plans import capture_reports as cr
from moodlake.plans.audio_reports import hour_transcripts_report


def _array(text):
    """The parsed value of ``text`` when it is a JSON array, else None."""
    try:
        value = json.loads(text.removeprefix("﻿").strip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, list) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_match_a_walk_over_each_capture(spark, folder):
    import re
    rows = spark.read.parquet(f"{data_dir(folder)}/capture_objects.parquet").distinct().collect()
    captures = defaultdict(list)
    for r in rows:
        name = re.fullmatch(re.escape(cr.CAPTURE_ROOT) + r"(?:face_api_json/([0-9]{1,13})\.json|picam_jpg/([0-9]{1,13})\.jpg)", r.path or "")
        if name:
            captures[name[1] or name[2]].append((r.modificationTime, name[2] is not None, r.length, bytes(r.content)))
    expected = []
    for key, uploads in captures.items():
        waiting = None
        for time, is_image, _, content in sorted(uploads):
            if is_image:
                expected.append((key, *(waiting or (None,)), time, *((waiting_faces, "paired") if waiting else (None, "image_only"))))
                waiting = None
                continue
            if waiting:
                expected.append((key, waiting[0], None, waiting_faces, "response_only"))
            faces = _array(content.decode("utf-8", "replace"))
            waiting, waiting_faces = (time,), None if faces is None else len(faces)
        if waiting:
            expected.append((key, waiting[0], None, waiting_faces, "response_only"))
    assert_same_rows(cr.capture_image_response_pairs(spark, data_dir(folder)).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_erasure_counts_match_the_written_tables(spark, folder):
    check_against_sql(cr.capture_period_erasure(spark, data_dir(folder)), cr.CAPTURE_PERIOD_ERASURE_SQL, data_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unified_faces_hold_every_id_once(spark, folder):
    d = data_dir(folder)
    got = {r.faceId: r for r in cr.unified_faces(spark, d).collect()}
    polled = {r.faceId for r in spark.read.parquet(f"{d}/face_detections.parquet").select("faceId").collect()} - {None}
    first = {}
    for r in spark.read.parquet(f"{d}/face_json_uploads.parquet").where("value is not null").collect():
        for i, face in enumerate(_array(r.value) or []):
            if isinstance(face, dict) and face.get("faceId") is not None and face["faceId"] not in polled:
                rank = (r.modificationTime, r.path.encode(), r.value.encode(), i)
                first[face["faceId"]] = min(first.get(face["faceId"], (rank, face)), (rank, face), key=lambda x: x[0])
    assert {k for k, r in got.items() if r.source == "polled"} == polled
    assert {k for k, r in got.items() if r.source == "landed"} == set(first)
    for key, (_, face) in first.items():
        assert got[key].age == (face.get("faceAttributes") or {}).get("age")


def test_full_attributes_are_null_when_of_another_kind(spark):
    # Made-up responses: all groups, one with fields of other kinds, and an element that is no face.
    full = {"faceId": "a", "faceAttributes": {"headPose": {"pitch": 1, "roll": -2.5, "yaw": 0.5},
                                              "hair": {"bald": 0.1, "invisible": False, "hairColor": []},
                                              "blur": {"blurLevel": "low", "value": 0.2}}}
    other = {"faceId": 7, "faceAttributes": {"headPose": "up", "hair": {"bald": "much", "hairColor": [{"color": "red", "confidence": 1}]},
                                             "blur": {"blurLevel": 3, "value": 0.3}}}
    text = json.dumps([full, other, 5])
    files = spark.createDataFrame([("p", None, len(text), text)], "path string, modificationTime timestamp, length long, value string")
    a, b, c = cr.full_attributes_report(response_files(files)).collect()
    assert (a.faceId, a.pitch, a.roll, a.bald, a.hair_invisible, a.hair_colors, a.blur_level) == ("a", 1.0, -2.5, 0.1, False, [], "low")
    assert (b.faceId, b.pitch, b.bald, b.blur_level, b.blur) == (None, None, None, None, 0.3)
    assert [tuple(x) for x in b.hair_colors] == [("red", 1.0)]
    assert set(c[1:]) == {None}


class Refusing:
    """Test double for a face service that fetches images: one face, none for texts, and a refusal for names with a space."""

    def __call__(self):
        from moodlake.enrich.policy import InvalidRequest

        def client(url, attributes):
            assert url.endswith("?made-up-token")
            if "%20" in url:
                raise InvalidRequest("no such image")
            return "[]" if ".txt" in url else '[{"faceId": "x"}]'
        return client


def test_analysis_by_address_escapes_names_and_keeps_the_token_out(spark, tmp_path):
    names = ["1700000000", "a/1700000001 (1).jpg", "é~*+.txt", "1700000000"]
    uploads = spark.createDataFrame([(cr.FRAME_LANDING_ROOT + n,) for n in names], "path string")
    rows = {r.object_key: r for r in cr.analyse_frame_urls(uploads, Refusing(), "made-up-token", str(tmp_path / "faces")).collect()}
    assert {k: r.faces for k, r in rows.items()} == {names[0]: 1, names[1]: None, names[2]: 0}
    assert rows[names[1]].image_url == cr.FRAME_URL_BASE + "a/1700000001%20%281%29.jpg"
    assert rows[names[2]].image_url == cr.FRAME_URL_BASE + "%C3%A9~%2A%2B.txt"
    assert spark.read.parquet(str(tmp_path / "faces")).count() == 1


def test_hour_transcripts_join_segments_by_name(spark):
    from moodlake.functions.paths import AUDIO_ROOT
    # Made-up transcripts, landed out of order.
    rows = [(f"{AUDIO_ROOT}/news/2026/03/02/07/{n}", t) for n, t in [("b.mp3", "two"), ("a.mp3", "one "), ("c.mp3", ""), ("d.mp3", None)]]
    rows += [(f"{AUDIO_ROOT}/jazz/2026/03/02/07/a.mp3", None), ("elsewhere/a.mp3", "x")]
    got = {r.station: r for r in hour_transcripts_report(spark.createDataFrame(rows, "source_file string, transcription string")).collect()}
    assert got["news"].file_names == ["a.mp3", "b.mp3", "c.mp3", "d.mp3"] and got["news"].transcript == "one  two"
    assert got["jazz"].transcript is None and len(got) == 2


def test_attributes_of_another_kind_within_lists_and_numbers(spark):
    text = ('[{"faceId": "a", "faceAttributes": {"headPose": {"pitch": "NaN", "roll": 2}, '
            '"hair": {"hairColor": [{"color": 5, "confidence": 0.5}, {"color": "red", "confidence": 1}]}}}, "{}"]')
    files = spark.createDataFrame([("p", dt.datetime(2026, 3, 5), 1, text)], "path string, modificationTime timestamp, length long, value string")
    first, second = cr.full_attributes_report(response_files(files)).collect()
    assert first.pitch is None and first.roll == 2.0 and [tuple(c) for c in first.hair_colors] == [(None, 0.5), ("red", 1.0)]
    assert second.faceId is None and second.hair_colors is None
