import pytest
from pyspark.sql import functions as F

from moodlake.enrich.models import detect_faces, transcribe_audio
from moodlake.enrich.policy import InvalidRequest, TransientError, call_model


class Counted:
    """Test double for a speech model counting its calls in an accumulator.

    Rejects audio starting with b'bad' and raises a hard error for b'boom'.
    """

    def __init__(self, acc):
        self.acc = acc

    def __call__(self):
        acc = self.acc

        def client(audio, language):
            acc.add(1)
            if audio.startswith(b"boom"):
                raise RuntimeError("service down")
            if audio.startswith(b"bad"):
                raise InvalidRequest("rejected")
            return audio.decode()
        return client


def test_rule_null_invalid_and_one_call_per_row(spark):
    acc = spark.sparkContext.accumulator(0)
    # Made-up audio payloads: two good, one rejected, one empty, one null.
    rows = [(b"one",), (b"two",), (b"bad!",), (b"",), (None,)]
    df = spark.createDataFrame(rows, "content binary")
    out = df.withColumn("t", transcribe_audio(F.col("content"), Counted(acc)))
    got = sorted((r.t for r in out.where(F.col("t").isNotNull() | F.col("t").isNull()).collect()),
                 key=lambda v: (v is None, v))
    assert got == ["one", "two", None, None, None]
    assert acc.value == 3


def test_other_errors_fail_the_job(spark):
    acc = spark.sparkContext.accumulator(0)
    df = spark.createDataFrame([(b"boom",)], "content binary")
    with pytest.raises(Exception):
        df.withColumn("t", transcribe_audio(F.col("content"), Counted(acc))).collect()


def test_transient_errors_are_retried():
    calls = []

    def flaky(x):
        calls.append(x)
        if len(calls) < 3:
            raise TransientError("throttled")
        return x * 2
    assert call_model(flaky, 21, retries=3, backoff=0) == 42
    assert len(calls) == 3
    with pytest.raises(TransientError):
        call_model(lambda: (_ for _ in ()).throw(TransientError("x")), retries=1, backoff=0)


class EchoStory:
    """Test double for a chat model: echoes the user message with padding."""

    def __call__(self):
        def client(messages, **settings):
            assert settings["temperature"] == 0.7 and settings["max_tokens"] == 800
            return "\n  " + messages[-1]["content"] + "  \n"
        return client


class OneFace:
    """Test double for a face service: one face per image, none for empty images."""

    def __call__(self):
        def client(image, attributes):
            return '[{"faceId": "x", "faceAttributes": {"age": 3.0}}]'
        return client


def test_detect_faces_adds_response_and_time(spark):
    df = spark.createDataFrame([("a", b"img"), ("b", b"")], "path string, content binary")
    out = {r.path: r for r in detect_faces(df, "content", OneFace()).collect()}
    assert out["a"].response.startswith("[") and out["a"].api_response_timestamp is not None
    assert out["a"].api_response_timestamp.microsecond == 0
    assert out["b"].response is None


class Reverse:
    """Test double for an audio codec: returns the bytes reversed with a header."""

    def __call__(self):
        return lambda data: b"WAV:" + data[::-1]


def test_transcode_only_audio_files(spark):
    from moodlake.plans.audio_reports import transcode_audio_report
    # Made-up files: an ID3-tagged segment, an MPEG frame, an error page and an empty file.
    rows = [("a.mp3", 6, b"ID3abc"), ("b.mp3", 3, b"\xff\xfbx"), ("c.mp3", 15, b"<html>err</html>"[:15]),
            ("d.mp3", 0, b"")]
    audio = spark.createDataFrame(rows, "path string, length long, content binary")
    got = {r.path: (r.wav, r.wav_length) for r in transcode_audio_report(audio, Reverse()).collect()}
    assert got == {"a.mp3": (b"WAV:cba3DI", 10), "b.mp3": (b"WAV:x\xfb\xff", 7)}


def test_transcode_media_keeps_nulls(spark):
    from moodlake.enrich.media import transcode_media
    df = spark.createDataFrame([(b"ab",), (None,)], "c binary")
    assert [r[0] for r in df.select(transcode_media(F.col("c"), Reverse())).collect()] == [b"WAV:ba", None]



def test_story_reply_health(spark):
    import datetime as dt
    from moodlake.streaming.jobs import story_reply_health
    t = dt.datetime(2026, 3, 2, 7, 30)
    # Made-up stories: two replies and one rejection for happy readers, one reply for sad ones.
    rows = [("happy", t, "abc"), ("happy", t, "abcde"), ("happy", t, None), ("sad", t, "xy")]
    df = spark.createDataFrame(rows, "leading_emotion string, load_time timestamp, transcription string")
    got = {r.leading_emotion: tuple(r)[1:] for r in story_reply_health(df).collect()}
    hour = dt.datetime(2026, 3, 2, 7)
    assert got == {"happy": (hour, 3, 2, 1, 4.0, 5), "sad": (hour, 1, 1, 0, 2.0, 2)}
