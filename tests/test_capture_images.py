"""Jobs on camera images. Scenes, names and responses are made up for the tests."""

import datetime as dt
import json

import numpy as np
import pytest

from moodlake.functions.jpeg import encode_jpeg
from moodlake.plans.capture_images import (GREY_WEIGHTS, anonymised_captures_report, decode_images, face_thumbnails_report,
                                           grey_frame_landing_job)
from moodlake.plans.capture_reports import CAPTURE_ROOT

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def scene(seed, height=40, width=56):
    y, x = np.mgrid[:height, :width]
    return np.stack([x * 3 % 256, y * 4 % 256, np.full_like(x, 20 * seed % 256)], axis=2).astype(np.uint8)


def face(name, left, top, width, height):
    return {"faceId": name, "faceRectangle": {"left": left, "top": top, "width": width, "height": height}}


@pytest.fixture(scope="module")
def objects(spark):
    rows = []

    def upload(name, data):
        rows.append((CAPTURE_ROOT + name, START + dt.timedelta(seconds=len(rows)), len(data), data))

    def capture(key, answer, image):
        if answer is not None:
            upload(f"face_api_json/{key}.json", answer if isinstance(answer, bytes) else json.dumps(answer).encode())
        upload(f"picam_jpg/{key}.jpg", image)

    capture(1, [face("a", 5, 6, 10, 12), face("b", 50, 30, 20, 20)], encode_jpeg(scene(1)))
    capture(1, [face("c", -4, -4, 10, 10), face("d", 100, 0, 5, 5)], encode_jpeg(scene(2)))
    capture(2, [], encode_jpeg(scene(3)))
    capture(3, [face("e", 0, 0, 9, 9)], encode_jpeg(scene(4))[:-40])
    capture(4, [face("f", 0, 0, 9, 9), {"faceId": "g"}], encode_jpeg(scene(5)[..., 0]))
    capture(5, None, encode_jpeg(scene(6)))
    capture(6, b"[{", encode_jpeg(scene(7)))
    capture(7, [face("h", 1, 1, 3, 3)], b"\xff\xd8 no image \xff\xd9")
    capture(8, [face("i", 1.5, 1, 3, 3)], b"")
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def decoded(spark, folder, images):
    """Red, green and blue of JPEG files, read back by Spark's image source."""
    folder.mkdir()
    for name, data in images.items():
        (folder / f"{name}.jpg").write_bytes(data)
    rows = spark.read.format("image").load(str(folder)).select("image.*").collect()
    return {r.origin.rsplit("/", 1)[1][:-4]: np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, r.nChannels)[..., ::-1] for r in rows}


def test_grey_frames(spark, objects, tmp_path):
    got = {r.object_name: r for r in grey_frame_landing_job(objects, str(tmp_path)).collect()}
    assert {k: (r.faces, r.width, r.height) for k, r in got.items()} == {
        "picam_grey_jpeg/1": (2, 56, 40), "picam_grey_jpeg/4": (2, 56, 40)}
    stored = (tmp_path / "objects" / "picam_grey_jpeg" / "1").read_bytes()
    pixels = decoded(spark, tmp_path / "check", {"one": stored})["one"]
    assert pixels.shape == (40, 56, 1) and abs(pixels.mean() - got["picam_grey_jpeg/1"].mean_grey) < 1
    assert np.abs(pixels[..., 0] - scene(2) @ GREY_WEIGHTS).mean() < 6
    bad = {r.path.rsplit("/", 1)[1] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert bad == {"3.jpg", "7.jpg", "8.jpg"}


def test_frames_without_faces_are_only_checked(spark, objects, tmp_path):
    bad = b"\xff\xd8 made up, no image either \xff\xd9"
    late = spark.createDataFrame([(CAPTURE_ROOT + "picam_jpg/9.jpg", START, len(bad), bad)], objects.schema)
    assert grey_frame_landing_job(objects.unionByName(late), str(tmp_path)).count() == 2
    assert spark.read.parquet(str(tmp_path / "grey")).count() == 3
    assert {r.path.rsplit("/", 1)[1] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()} == {
        "3.jpg", "7.jpg", "8.jpg", "9.jpg"}
    # No folder holds all of the images.
    assert all(f.is_dir() for f in (tmp_path / "files").glob("*/*"))


def test_face_thumbnails(spark, objects, tmp_path):
    got = {r.faceId: r for r in face_thumbnails_report(objects, str(tmp_path / "files")).collect()}
    assert {k: (r.capture_key, r.left, r.top, r.width, r.height) for k, r in got.items()} == {
        "a": ("1", 5, 6, 10, 12), "b": ("1", 50, 30, 6, 10), "c": ("1", 0, 0, 6, 6), "f": ("4", 0, 0, 9, 9)}
    pixels = decoded(spark, tmp_path / "check", {k: bytes(r.thumbnail) for k, r in got.items()})
    assert pixels["a"].shape == (12, 10, 3) and np.abs(pixels["a"].astype(int) - scene(1)[6:18, 5:15]).mean() < 8
    assert abs((scene(1)[6:18, 5:15] @ GREY_WEIGHTS).mean() / got["a"].mean_grey - 1) < 0.03


def test_images_are_shared_only_with_every_face_hidden(spark, objects, tmp_path):
    rows = anonymised_captures_report(objects, str(tmp_path / "files")).collect()
    assert sorted((r.capture_key, r.status, r.hidden_pixels) for r in rows if r.status == "released") == [
        ("1", "released", 36), ("1", "released", 180), ("2", "released", 0)]
    assert sorted(r.capture_key for r in rows if r.status == "withheld") == ["3", "4", "5", "6", "7", "8"]
    assert all(r.image is None and r.mean_grey is None for r in rows if r.status == "withheld")
    first = next(bytes(r.image) for r in rows if r.hidden_pixels == 180)
    pixels = decoded(spark, tmp_path / "check", {"one": first})["one"]
    assert pixels[8:16, 8:14].max() < 30 and np.abs(pixels[20:, :40].astype(int) - scene(1)[20:, :40]).mean() < 8


def test_only_images_with_faces_are_decoded_for_thumbnails(objects, tmp_path):
    face_thumbnails_report(objects, str(tmp_path / "files"))
    assert len(list((tmp_path / "files").iterdir())) == 4


def test_withheld_images_are_not_decoded(objects, tmp_path):
    anonymised_captures_report(objects, str(tmp_path / "files"))
    assert len(list((tmp_path / "files").iterdir())) == 4


def test_no_images(spark, objects, tmp_path):
    assert decode_images(objects.limit(0), str(tmp_path / "a")).count() == 0
    assert grey_frame_landing_job(objects.limit(0), str(tmp_path / "b")).count() == 0
