import pytest
from pyspark.sql import functions as F
from support import check_against_sql, data_dir

from moodlake.enrich.policy import InvalidRequest
from moodlake.plans import audio_reports as ar
from moodlake.sources.tables import stream_table

CASES = [
    (ar.audio_hour_inventory, ar.AUDIO_HOUR_INVENTORY_SQL),
    (ar.audio_hour_gaps, ar.AUDIO_HOUR_GAPS_SQL),
    (ar.audio_path_partitions, ar.AUDIO_PATH_PARTITIONS_SQL),
    (ar.audio_late_arrivals, ar.AUDIO_LATE_ARRIVALS_SQL),
    (ar.audio_file_validation, ar.AUDIO_FILE_VALIDATION_SQL),
    (ar.duplicate_audio_content, ar.DUPLICATE_AUDIO_CONTENT_SQL),
    (ar.audio_daily_completeness, ar.AUDIO_DAILY_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_stated_sql(spark, folder, query, sql):
    d = data_dir(folder)
    check_against_sql(query(spark, d), sql, d)


def test_radio_bronze_matches_listing(spark):
    d = data_dir("sf0.01")
    df = ar.radio_hour_bronze(spark, d)
    assert df.columns == ["source_file", "src_data_create_time", "bronze_create_time", "content"]
    assert df.where(F.col("bronze_create_time").isNull()).count() == 0
    check_against_sql(df, ar.RADIO_HOUR_BRONZE_SQL, d, drop=("bronze_create_time",))


def test_path_partition_examples(spark):
    # Made-up radio paths: one good, one with a bad date, one with an extra folder.
    rows = [("s://a/h/st/2026/03/02/07/x.mp3",), ("s://a/h/st/2026/02/30/07/x.mp3",),
            ("s://a/h/st/extra/2026/03/02/07/x.mp3",), ("s://a/h/st/2026/03/02/24/x.mp3",)]
    got = ar.audio_path_partitions_report(spark.createDataFrame(rows, "path string")).collect()
    assert got[0]["station"] == "st" and got[0]["folder_hour_of_day"] == 7 and got[0]["file_name"] == "x.mp3"
    assert all(r["host"] is None and r["folder_date"] is None for r in got[1:])


class CountingSpeech:
    """Test double for a speech model: rejects HTML pages, returns a short digest otherwise."""

    def __call__(self):
        def client(audio, language):
            if audio[:1] == b"<":
                raise InvalidRequest("not audio")
            return f"{language}:{len(audio)}"
        return client


def test_transcription_stream_rule_and_restart(spark, tmp_path):
    d = data_dir("sf0.01")
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    ar.radio_transcription_stream(stream_table(spark, d, "audio_files"), CountingSpeech(), table, ck)
    ar.radio_transcription_stream(stream_table(spark, d, "audio_files"), CountingSpeech(), table, ck)
    out = spark.read.parquet(table)
    src = spark.read.parquet(f"{d}/audio_files.parquet")
    assert out.count() == src.count()
    rows = out.collect()
    for r in rows:
        if len(r.content) == 0 or r.content[:1] == b"<":
            assert r.transcription is None
        else:
            assert r.transcription == f"en:{len(r.content)}"


def test_radio_folder_paths():
    assert ar.radio_folder() == ar.AUDIO_ROOT
    assert ar.radio_folder("news") == f"{ar.AUDIO_ROOT}/news"
    assert ar.radio_folder("news", "2026/03/02/07/") == f"{ar.AUDIO_ROOT}/news/2026/03/02/07"


def test_transcript_coverage_report(spark):
    import datetime as dt
    root = ar.AUDIO_ROOT
    t = dt.datetime(2026, 3, 2, 8)
    # Made-up transcript rows: one transcribed, one rejected, one empty, one outside the folder layout.
    rows = [(f"{root}/news/2026/03/02/07/a.mp3", t, t, b"ID3a", "hello"),
            (f"{root}/news/2026/03/02/07/b.mp3", t, t, b"<html>", None),
            (f"{root}/news/2026/03/02/07/c.mp3", t, t, b"", None),
            ("s://elsewhere/d.mp3", t, t, b"ID3", "x")]
    schema = ("source_file string, src_data_create_time timestamp, bronze_create_time timestamp, "
              "content binary, transcription string")
    got = [tuple(r) for r in ar.transcript_coverage_report(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("news", dt.datetime(2026, 3, 2, 7), 3, 1, 1, 1)]
