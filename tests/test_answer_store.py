"""Answers kept by content. The model and its inputs are made up for the tests."""

import pytest

from moodlake.enrich.answers import AnswerStore
from moodlake.enrich.policy import InvalidRequest, TransientError

FILES = [("a", b"one"), ("b", b"one"), ("b", b"one"), ("c", b"two"), ("d", b"bad"), ("e", b""), ("f", None), ("g", b"slow")]


class Model:
    """Answers with the content, rejects some and fails for others, if told to."""

    def __init__(self, broken=()):
        self.broken = broken

    def __call__(self):
        tried = set()

        def client(content, argument):
            if content in self.broken:
                raise RuntimeError("the service is down")
            if content == b"bad":
                raise InvalidRequest
            if content == b"slow" and content not in tried:
                tried.add(content)
                raise TransientError
            return f"{argument} {content.decode()}"
        return client


def test_contents_are_asked_for_once(spark, tmp_path):
    files, store = spark.createDataFrame(FILES, "path string, content binary"), AnswerStore(spark, str(tmp_path))
    store.ask(files, "m", Model(), "en")
    store.ask(files, "m", Model(broken=[c for _, c in FILES]), "en")
    got = sorted((r.answer or "", r.files, r.calls) for r in store.report(files, "m").collect())
    assert got == [("", 1, 1), ("en one", 2, 1), ("en slow", 1, 2), ("en two", 1, 1)]
    assert store.report(files, "other").count() == 0


def test_a_broken_run_keeps_its_finished_parts(spark, tmp_path):
    files = spark.createDataFrame([(str(i), b"%d" % i) for i in range(40)], "path string, content binary")
    store = AnswerStore(spark, str(tmp_path))
    broken = next(b"%d" % i for i in range(40) if spark.sql(f"SELECT pmod(xxhash64(sha2('{i}', 256)), 4) = 2").first()[0])
    with pytest.raises(Exception):
        store.ask(files, "m", Model(broken=[broken]), "en")
    kept = store.answers().count()
    assert 0 < kept < 40
    store.ask(files, "m", Model(), "en")
    assert store.answers().count() == store.report(files, "m").count() == 40
