"""Jobs that publish all their objects or none, and objects built from many rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from moodlake.plans import face_reports
from moodlake.plans.ingest_jobs import face_json_object_write_job
from moodlake.sources.tables import read_table


def _stored(root):
    """Published objects below ``root`` by name."""
    out = {}
    for folder, dirs, names in os.walk(root):
        dirs[:] = [d for d in dirs if not d.startswith(".")]
        out |= {os.path.relpath(f"{folder}/{n}", root): open(f"{folder}/{n}", "rb").read()
                for n in names if not n.startswith(".")}
    return out


def _frames(spark, text, n=40):
    return spark.range(n).repartition(8).select(F.format_string("a/%d.jpg", "id").alias("name"), "id",
                                                F.encode(F.format_string(text + "%d", "id"), "UTF-8").alias("content"))


def test_face_objects_equal_joined_texts(spark, data_root, tmp_path, monkeypatch):
    faces = read_table(spark, os.path.join(data_root, "sf0.001"), "face_detections")
    face_json_object_write_job(faces, str(tmp_path / "root"), str(tmp_path / "report"))
    stored = _stored(str(tmp_path / "root"))
    expected = {f"face_api_json/{r.capture_key}.json": bytes(r.json) for r in face_reports.faces_to_json_report(faces).collect()}
    assert stored == expected


def test_chunks_have_bounded_size(monkeypatch):
    import pyarrow as pa
    from pyspark import TaskContext

    monkeypatch.setattr(face_reports, "_CHUNK_CHARS", 10)
    monkeypatch.setattr(TaskContext, "get", classmethod(lambda cls: type("Task", (), {"partitionId": lambda self: 2})()))
    batch = pa.RecordBatch.from_pydict({"capture_key": [1] * 7 + [2], "doc": ["12345"] * 8})
    rows = [r for b in face_reports._json_chunks([batch]) for r in b.to_pylist()]
    assert [(r["capture_key"], r["faces"]) for r in rows] == [(1, 2), (1, 2), (1, 2), (1, 1), (2, 1)]
    assert [r["part"] - (2 << 32) for r in rows] == [0, 1, 2, 3, 4]
