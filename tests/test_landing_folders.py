import os

import duckdb
from support import data_dir
from moodlake.plans.audio_reports import radio_folder


def _land(folder, rows):
    """Write (relative name, bytes) rows as files under ``folder``."""
    for name, data in rows:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


class OneFacePerFrame:
    """Test double for a face service: one face per image."""

    def __call__(self):
        def client(image, attributes):
            return '[{"faceId": "%d", "faceAttributes": {"age": 1.0}}]' % len(image)
        return client


def test_polling_ingest_removes_sources_after_commit(spark, tmp_path):
    from moodlake.plans.camera_jobs import face_polling_ingest_from_folder
    landing = str(tmp_path / "landing")
    # Made-up frames named by capture second, plus one name without a capture second.
    _land(landing, [(f"{1772400000 + i}", b"x" * (10 + i)) for i in range(4)] + [("notes.txt", b"abc")])
    out = str(tmp_path / "faces")
    face_polling_ingest_from_folder(spark, landing, OneFacePerFrame(), out, str(tmp_path / "ck"),
                                    str(tmp_path / "quarantine"), remove_sources=True, max_files_per_trigger=1)
    faces = spark.read.parquet(out)
    assert sorted(r.faceId for r in faces.collect()) == ["10", "11", "12", "13"]
    assert len(os.listdir(landing)) <= 1
    # The file that cannot be dated is removed too, so its bytes are kept aside.
    assert [bytes(r.content) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == [b"abc"]
