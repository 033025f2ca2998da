import json
import re
import os
import struct
import uuid

from pyspark.sql import functions as F
from support import data_dir

from moodlake.plans.landing_reports import grayscale_images, read_images
from moodlake.sinks.tables import append_batch, write_batch_once
from moodlake.sources.tables import stream_table, table_scan, table_stream_scan
from moodlake.streaming.jobs import archive_stream, enrich_batches
from moodlake.streaming.runner import run_to_completion

# Made-up face responses for the reader tests.
FACE = {"faceId": "f-1", "faceRectangle": {"top": 1, "left": 2, "width": 30, "height": 31},
        "faceAttributes": {"age": 30.0, "gender": "female", "smile": 0.5,
                           "emotion": {"happiness": 0.7, "sadness": 0.1}}, "capturetime": 1700000000}


def _write_json(folder, name, value):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        json.dump(value, fh)


def test_table_scans_by_path_and_name(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    append_batch(df, path)
    append_batch(df, path)
    assert table_scan(spark, path).count() == 10
    db = f"scans_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / 'db'}'")
    append_batch(df, f"{db}.t")
    assert table_scan(spark, f"{db}.t").count() == 5
    out = str(tmp_path / "copy")
    run_to_completion(table_stream_scan(spark, path), str(tmp_path / "ck"), path=out)
    assert spark.read.parquet(out).count() == 10


def test_replayed_batch_replaces_its_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(4)
    write_batch_once(df, path, 0)
    write_batch_once(df, path, 1)
    write_batch_once(df, path, 1)
    assert spark.read.parquet(path).count() == 8


def test_enrich_batches_applies_function(spark, tmp_path):
    d = data_dir("sf0.001")
    path = str(tmp_path / "t")
    enrich_batches(stream_table(spark, d, "audio_files"), lambda b: b.select("path", F.length("content").alias("n")),
                   path, str(tmp_path / "ck"))
    out = spark.read.parquet(path)
    assert out.count() == spark.read.parquet(f"{d}/audio_files.parquet").count()


def test_archive_reports_files_per_batch(spark, tmp_path):
    d = data_dir("sf0.001")
    q = archive_stream(stream_table(spark, d, "frame_uploads"), str(tmp_path / "a"), str(tmp_path / "ck"))
    metrics = [p["observedMetrics"]["archived"]["files"] for p in q.recentProgress if p.get("observedMetrics")]
    assert sum(metrics) == spark.read.parquet(str(tmp_path / "a")).count()


def _bmp(width, height, pixel):
    """A 24-bit BMP whose pixel (x, y) has the (b, g, r) colour ``pixel(x, y)``."""
    pad = (4 - width * 3 % 4) % 4
    rows = b"".join(bytes(c for x in range(width) for c in pixel(x, y)) + b"\0" * pad
                    for y in reversed(range(height)))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(rows), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(rows), 2835, 2835, 0, 0)
    return header + info + rows


def test_grayscale_of_decoded_images(spark, tmp_path):
    folder = tmp_path / "img"
    folder.mkdir()
    colour = lambda x, y: ((x * 40) % 256, (y * 70) % 256, (x * y * 13) % 256)
    (folder / "a.bmp").write_bytes(_bmp(5, 3, colour))
    # Made-up bytes that are not an image.
    (folder / "broken.bmp").write_bytes(b"not an image")
    got = grayscale_images(read_images(spark, str(folder))).collect()
    greys = [r.grey for r in got if r.grey is not None]
    assert len(got) == 2 and len(greys) == 1
    g = greys[0]
    assert (g.width, g.height, g.nChannels) == (5, 3, 1)
    expected = bytes((299 * colour(x, y)[2] + 587 * colour(x, y)[1] + 114 * colour(x, y)[0] + 500) // 1000
                     for y in range(3) for x in range(5))
    assert g.data == expected


def test_table_stream_scan_by_name(spark, tmp_path):
    db = f"follow_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / 'db'}'")
    append_batch(spark.range(3), f"{db}.t")
    out = str(tmp_path / "copy")
    run_to_completion(table_stream_scan(spark, f"{db}.t"), str(tmp_path / "ck"), path=out)
    append_batch(spark.range(3, 5), f"{db}.t")
    run_to_completion(table_stream_scan(spark, f"{db}.t"), str(tmp_path / "ck"), path=out)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3, 4]
