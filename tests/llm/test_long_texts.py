"""A very long text costs about as much as the same words in many texts. Texts are made up for the tests."""

import time

from moodlake.llm.packing import pack


def test_packing_one_long_text(spark):
    words = [f"w{i % 997}" for i in range(600_000)]
    short = spark.createDataFrame([(i, " ".join(words[i * 15_000:(i + 1) * 15_000])) for i in range(40)], "doc_id long, text string")
    long = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    pack(short).count()
    took = []
    for docs in (short, long):
        start = time.perf_counter()
        rows = pack(docs).collect()
        took.append(time.perf_counter() - start)
        assert sum(r.n_tokens for r in rows) == len(words)
    assert " ".join(r.text for r in sorted(rows, key=lambda r: r.piece)) == " ".join(words)
    assert took[1] < 4 * took[0] + 2
