"""Benchmark matches against a comparison of every window with every item. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from moodlake.llm import decontamination

WORDS = "river stone lamp north paper glass cloud engine garden winter copper violin harbour meadow signal thread".split()
QUESTION = "which of the following is the best answer"


def prose(rng, n):
    return [rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n)]


def shingles(words, k):
    return Counter(tuple(words[i:i + k]) for i in range(len(words) - k + 1))


def brute_force(texts, items):
    """The best similarity of each document and item over all windows with the item's length."""
    out = {}
    for d, text in texts.items():
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for i, item in items.items():
            item = re.findall(r"[^\W_]+", (item or "").lower())
            k = min(5, len(item))
            if len(item) < 2 or len(words) < k:
                continue
            want = shingles(item, k)
            for at in range(max(1, len(words) - len(item) + 1)):
                have = shingles(words[at:at + len(item)], k)
                shared = sum((have & want).values())
                similarity = shared / (sum(have.values()) + sum(want.values()) - shared)
                if similarity >= 0.8:
                    out[d, i] = max(out.get((d, i), 0), similarity)
    return out


@pytest.mark.parametrize("broadcast", [True, False])
def test_all_similar_windows_are_found(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    rng = random.Random(11)
    items = [prose(rng, n) for n in (2, 3, 4, 5, 9, 20, 33, 60, 100)] + [["ha"] * 30, ["one"], [], (["a", "b", "c"] * 12)[:34]]
    items += [QUESTION.split() + prose(rng, 20) for _ in range(6)]
    texts = []
    for item in items:
        half = len(item) // 2
        near = [w if rng.random() > 0.015 else "changed" for w in item]
        for part in (item, item[half:] + item[:half], near, item[: len(item) * 5 // 6], item[: len(item) * 2 // 3], item[1:] + ["end"]):
            texts.append(prose(rng, rng.randrange(30)) + part + prose(rng, rng.randrange(30)))
        texts.append(item)
        texts.append(item[: len(item) * 7 // 8])
    texts += [["ha"] * n for n in (5, 26, 29, 400)] + [QUESTION.split() + prose(rng, 30) for _ in range(10)]
    texts = {i: " ".join(t) for i, t in enumerate(texts)} | {900: None, 901: "", 902: "..."}
    items = {i: " ".join(t).upper() for i, t in enumerate(items)} | {50: None}
    found = decontamination.benchmark_matches(
        spark.createDataFrame(list(texts.items()) * 2, "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    want = brute_force(texts, items)
    assert len(found) == len(want) > 60
    assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in found} == want


