import os
import random

import pytest
from tokenizers import Tokenizer

from moodlake.llm.token_counts import TokenCounter, Vocabulary, count_tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_counts(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def random_texts(n):
    """Invented texts of Latin, accented and Chinese characters, spaces and line feeds."""
    rng = random.Random(5)
    pick = [lambda: rng.randrange(32, 127), lambda: rng.randrange(160, 0x600), lambda: rng.randrange(0x4E00, 0x4F00),
            lambda: 32, lambda: 10]
    return ["".join(chr(rng.choice(pick)()) for _ in range(rng.randrange(200))) for _ in range(n)]


def test_counts_equal_the_library(tokenizer_file):
    texts = random_texts(2000) + [
        None, "", " ", "\n\n  x", "don't we'll I'M", "a" * 1001, "é" * 50, "🙂🙂 ok", "\x85\xa0　a",
        "one<|endoftext|>two<|endoftext|><|endoftext|>", "<|endoftext", "\U000187f8 ࢏࢏x"]
    assert TokenCounter(Vocabulary.read(tokenizer_file)).count(texts) == library_counts(tokenizer_file, texts)


def test_long_texts_are_cut_where_no_token_crosses(tokenizer_file, monkeypatch):
    monkeypatch.setattr("moodlake.llm.token_counts.CUT_CHARS", 50)
    rng = random.Random(2)
    texts = [" ".join(random_texts(40)), "x" * 500, " " * 500 + "y", "".join(rng.choices("acgt", k=3000)), "word  \n " * 100]
    assert TokenCounter(Vocabulary.read(tokenizer_file)).count(texts) == library_counts(tokenizer_file, texts)


def test_rows_keep_their_counts(spark, tokenizer_file):
    rows = [(1, "hello world", 5), (1, "hello world", 5), (None, "naïve café", 6), (3, None, 7), (4, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, count_tokens(docs, tokenizer_file).collect()), key=str)
    tokens = dict(zip((t for _, t, _ in rows), library_counts(tokenizer_file, [t for _, t, _ in rows])))
    assert got == sorted(((i, len((t or "").encode()), tokens[t]) for i, t, _ in rows), key=str)
    assert count_tokens(docs.limit(0), tokenizer_file).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
