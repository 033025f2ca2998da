import json
import os

import duckdb
from pyspark.sql import functions as F
from support import data_dir

from moodlake.functions.paths import name_epoch
from moodlake.plans.camera_jobs import (face_boxes_per_frame, face_polling_ingest_stream, frame_landing_job,
                                        grey_landing_job)
from moodlake.schemas import BINARY_FILE
from moodlake.sources.tables import stream_table


class TwoBoxes:
    """Test double for a local detector: two boxes when the grey image has an even first byte, else none."""

    def __call__(self):
        def detect(grey, scale_factor, min_neighbors, min_size):
            assert (scale_factor, min_neighbors, min_size) == (1.2, 5, (30, 30))
            return [(0, 0, 30, 30), (40, 40, 31, 31)] if grey[:1] and grey[0] % 2 == 0 else []
        return detect


class FacePerByte:
    """Test double for a face service: one face per image, none when the image has an odd length."""

    def __call__(self):
        def client(image, attributes):
            if len(image) % 2:
                return "[]"
            return json.dumps([{"faceId": f"id-{len(image)}", "faceRectangle": {"top": 1, "left": 2, "width": 3,
                                                                                "height": 4},
                                "faceAttributes": {"age": 20.0, "headPose": {"yaw": 1.5}, "emotion": {"happiness": 0.5, "sadness": 0.2}}}])
        return client


def test_face_boxes_per_frame(spark):
    uploads = spark.read.parquet(f"{data_dir('sf0.01')}/frame_uploads.parquet")
    rows = face_boxes_per_frame(uploads, TwoBoxes()).collect()
    assert rows and all(r.faces in (0, 2) and r.faces == len(r.boxes) for r in rows)


def test_frame_landing_writes_stamped_json_and_winning_image(spark, tmp_path):
    d = data_dir("sf0.01")
    uploads = spark.read.parquet(f"{d}/frame_uploads.parquet")
    target = str(tmp_path / "objects")
    frame_landing_job(uploads, TwoBoxes(), FacePerByte(), target, str(tmp_path / "report"))
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    jsons = [r.object_name for r in report if r.kind == "json"]
    images = [r.object_name for r in report if r.kind == "image"]
    assert jsons and len(jsons) == len(images)
    winners = {}
    con = duckdb.connect()
    for path, mtime, length, content in con.execute(
            f"SELECT path, modificationTime, length, content FROM read_parquet('{d}/frame_uploads.parquet')").fetchall():
        stem = path.rsplit("/", 1)[1].split(".", 1)[0]
        if stem.isdigit() and len(stem) <= 13 and stem.isascii():
            key = (mtime, length, [-ord(c) for c in path])
            if stem not in winners or key > winners[stem][0]:
                winners[stem] = (key, content)
    for name in jsons:
        epoch = name.split("/")[1].split(".")[0]
        with open(os.path.join(target, name), encoding="utf-8") as fh:
            faces = json.load(fh)
        assert faces and all(f["capturetime"] == int(epoch) for f in faces)
        assert all(f["faceAttributes"]["headPose"] == {"yaw": 1.5} for f in faces)
        with open(os.path.join(target, f"picam_jpg/{epoch}.jpg"), "rb") as fh:
            image = fh.read()
        assert image == winners[epoch][1] and len(image) % 2 == 0


def test_polling_ingest_skips_names_without_epoch(spark, tmp_path):
    d = data_dir("sf0.01")
    out = str(tmp_path / "faces")
    bad = str(tmp_path / "quarantine")
    face_polling_ingest_stream(stream_table(spark, d, "frame_uploads", BINARY_FILE), FacePerByte(), out,
                               str(tmp_path / "ck"), bad)
    faces = spark.read.parquet(out).drop("batch_id")
    assert spark.read.parquet(bad).where(name_epoch(F.col("path")).isNull() & F.col("content").isNotNull()).count() > 0
    assert faces.count() > 0 and faces.where(F.col("snapshot_timestamp").isNull()).count() == 0
    assert set(faces.columns) == {"faceId", "faceRectangle", "faceAttributes", "snapshot_timestamp",
                                  "api_response_timestamp"}


class Framed:
    """Test double for an image encoder: the pixels between two marks."""

    def __call__(self):
        return lambda grey: b"<" + grey + b">"


def test_grey_landing_stores_grey_images_of_frames_with_faces(spark, tmp_path):
    uploads = spark.read.parquet(f"{data_dir('sf0.001')}/frame_uploads.parquet")
    grey_landing_job(uploads, TwoBoxes(), Framed(), str(tmp_path / "objects"), str(tmp_path / "report"))
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    assert report and all(r.faces == 2 for r in report)
    for r in report:
        data = (tmp_path / "objects" / r.object_name).read_bytes()
        assert data[:1] == b"<" and data[-1:] == b">" and data[1] % 2 == 0
