"""The corpus operators against brute force, and on odd rows. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from moodlake.llm import decontamination, host_trust, license_rules, line_dedup, packing, quality_rules
from moodlake.llm import simhash_dedup, suffix_dedup, toxicity, window_dedup
from moodlake.llm.components import connected_components
from moodlake.llm.wordtext import WordText

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone lamp north paper glass cloud engine garden winter copper violin harbour meadow signal thread".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def frame(spark, texts, first=0):
    rows = [(first + i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage, other = prose(rng, 70), prose(rng, 52)
    out = [prose(rng, rng.randrange(1, 200)) for _ in range(12)]
    out += [prose(rng, 20) + " " + passage + "\n" + prose(rng, 9), passage, "x " + passage.replace(" ", "\t", 3) + " y",
            other + " " + passage + " " + other, other, "ha " * 130, "ha " * 90, "ho hum " * 70, "well ho hum " + "ho hum " * 90, "", "  \n ", None]
    out += [out[0], out[1] + " end", out[2].replace("river", "RIVER")]
    return out


def removed_by_brute_force(rows, size=50):
    """Removed word positions of each (doc_id, text)."""
    first = {}
    words = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in words:
        for a in range(len(w) - size + 1):
            key = tuple(w[a:a + size])
            first[key] = min(i, first.get(key, i))
    return {i: {a + k for a in range(len(w) - size + 1) if first[tuple(w[a:a + size])] < i for k in range(size)}
            for i, w in words}


@pytest.mark.parametrize("busy_anchor", [0, 3, 2000])  # from all passages being too common for one task to none
def test_repeated_windows_match_brute_force(spark, texts, busy_anchor):
    want = removed_by_brute_force(list(enumerate(texts)))
    assert sum(map(len, want.values())) > 300
    for row in window_dedup.drop_repeated_windows(frame(spark, texts), busy_anchor=busy_anchor).collect():
        words = (texts[row.doc_id] or "").split()
        assert (row.n_words, row.n_removed) == (len(words), len(want[row.doc_id]))
        assert row.kept_text == " ".join(w for k, w in enumerate(words) if k not in want[row.doc_id])


@pytest.mark.parametrize("busy_anchor", [0, 3, 2000])
def test_shared_passages_match_brute_force(spark, texts, busy_anchor):
    want = removed_by_brute_force(list(enumerate(texts)))
    got = {i: set() for i in want}
    for row in suffix_dedup.shared_passages(frame(spark, texts), busy_anchor=busy_anchor).collect():
        assert row.earlier_doc_id < row.doc_id and row.end - row.begin >= 50
        got[row.doc_id] |= set(range(row.begin, row.end))
    assert got == want


def simhash_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(spark, texts):
    rng = random.Random(2)
    base = prose(rng, 300).split()
    near = []
    for _ in range(25):
        copy = list(base)
        copy[rng.randrange(300)] = rng.choice(WORDS)
        near.append(" ".join(copy))
    all_texts = texts + near + ["ÉTÉ Stone", "École"]
    fps = [simhash_by_hand(t) for t in all_texts]
    root = list(range(len(fps)))
    for _ in fps:
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= 3:
                    root[i] = min(root[i], root[j])
    rows = simhash_dedup.near_duplicate_groups(frame(spark, all_texts)).collect()
    assert len(rows) == len(fps)
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in rows} == {i: (f, root[i]) for i, f in enumerate(fps)}
    kept = simhash_dedup.drop_near_duplicates(frame(spark, all_texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root))


def test_one_row_stays_of_each_near_duplicate_group(spark):
    rng = random.Random(14)
    groups = []
    for _ in range(3):
        base, own = prose(rng, 300), {}
        while len(own) < 3:  # three texts with different fingerprints, all near the first
            words = base.split()
            words[rng.randrange(300)] = rng.choice(WORDS)
            text = " ".join(words)
            if all((simhash_by_hand(text) ^ fp).bit_count() <= 3 for fp in own):
                own.setdefault(simhash_by_hand(text), text)
        groups.append(list(own.values()))
    a, b, c = groups
    rows = [(1, a[0]), (1, b[0]), (2, a[1]), (3, b[1]), (None, b[2]), (None, c[0]), (None, c[1]), (None, c[2]), (None, c[2])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in simhash_dedup.drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and {(1, a[0]), (1, b[0])} < set(kept) and {t for i, t in kept if i is None} < set(c)


def test_thresholds_cover_every_pair_within_the_distance():
    rng = np.random.default_rng(1)
    for total in (100, 10**6, 10**10):
        parts = simhash_dedup.allocate(rng.integers(1, 50, (8, 256)) ** 3, total, 3)
        assert sum(t + 1 for _, _, t in parts) == 4
        masks = simhash_dedup.masks(parts)
        for _ in range(300):
            difference = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(difference & m % 2**64 == 0 for m in masks)


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 1), (9, 8), (7, 9), (6, 6), (4, 5)] + [(i, i + 1) for i in range(20, 50)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {1: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7, 9: 7} | {i: 20 for i in range(20, 51)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_quality_counts_match_brute_force(spark, texts):
    more = texts + ["a b c a b c d a b", "one\ntwo\n\none \none\n", "#a$ %b|\t<c>", prose(random.Random(3), 60) + " é"]
    for row in quality_rules.measure(frame(spark, more)).select("row.doc_id", "*").collect():
        text = more[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_keeps_prose_and_rejects_shouting_and_symbols(spark):
    good = ("The harbour was quiet in the morning, and most of the boats were out. It is said that the old lamp on the "
            "north wall was lit for the first time in the winter of that year, when a storm had taken the bridge. ")
    second = "Nobody in the town can tell who paid for it, but the name of the smith is cut in the stone below the door."
    texts = [good + second, (good + second).upper(), " ".join(w + "$$%" for w in (good + second).split())]
    assert [r.doc_id for r in quality_rules.keep_good_documents(frame(spark, texts)).collect()] == [0]


def test_quality_rejects_long_word_lists_but_keeps_short_texts_with_a_number(spark):
    good = ("The harbour was quiet in the morning, and most of the boats were out. It is said that the old lamp on the "
            "north wall was lit for the first time in the winter of that year, when a storm had taken the bridge. ")
    texts = [good + " | ".join(prose(random.Random(12), 40).split()),
             good + "Nobody in the town can tell who paid for it, but 604423747405323158126044 is cut in the stone below."]
    listed, number = quality_rules.measure(frame(spark, texts)).orderBy("row.doc_id").collect()
    assert listed.n_words >= 100 > number.n_words and min(listed.character_distance, number.character_distance) > 0.2
    assert not listed.base_failed and (listed.kept, number.kept) == (False, True)


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(4)
    pool = [prose(rng, 4) for _ in range(9)] + ["", " "]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(0, 14))) for _ in range(40)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for a in range(len(full) - 2):
            key = tuple(lines[k].strip() for k in full[a:a + 3])
            gone |= set(full[a:a + 3]) if key in seen else set()
            seen.add(key)
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    assert sum(n for _, n in want.values()) > 10
    got = line_dedup.drop_repeated_lines(frame(spark, texts)).select("row.doc_id", "text", "n_removed").collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == want


def test_benchmark_items_are_found_exact_and_nearly(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (16, 40, 59)] + ["too short", None]
    near = items[2].split()
    near[-1] = "changed"
    texts = [prose(rng, 30) + " " + items[0].upper() + "! " + prose(rng, 30), "", items[1].replace(" ", "\n"),
             prose(rng, 80) + " " + " ".join(near), prose(rng, 300), " ".join(items[2].split()[:25]), None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(0, 0, 30), (2, 1, 0), (3, 2, 80)}
    kept = decontamination.drop_contaminated(frame(spark, texts), benchmark).collect()
    assert sorted(r.doc_id for r in kept) == [1, 4, 5, 6]


def test_benchmark_items_without_id_are_found(spark):
    rng = random.Random(15)
    items = [(None, prose(rng, 20)), (None, prose(rng, 30)), (7, prose(rng, 25))]
    texts = [prose(rng, 10) + " " + item for _, item in items] + [prose(rng, 60)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(0, None, 10), (1, None, 10), (2, 7, 10)]
    assert [r.doc_id for r in decontamination.drop_contaminated(frame(spark, texts), benchmark).collect()] == [3]


def test_bucket_lengths_waste_least():
    from itertools import combinations
    rng = np.random.default_rng(3)
    for _ in range(20):
        histogram = rng.integers(0, 5, 12) * rng.integers(0, 2, 12)
        histogram[0] = 0
        lengths = np.flatnonzero(histogram).tolist()

        def padding(chosen):
            return sum(int(histogram[n]) * (min(c for c in chosen if c >= n) - n) for n in lengths)
        got = packing.bucket_lengths(histogram, 3)
        if lengths:
            rest = min(3, len(lengths)) - 1
            assert padding(got) == min(padding((*c, lengths[-1])) for c in combinations(lengths[:-1], rest))


def test_packing_loses_no_word_and_fills_batches(spark, texts, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_ROWS", 8)
    rows = packing.pack(frame(spark, texts), max_tokens=40, buckets=3, batch_tokens=160).collect()
    back = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.n_tokens == len(r.text.split()) <= r.bucket_length
        back.setdefault(r.doc_id, []).extend(r.text.split())
    assert back == {i: t.split() for i, t in enumerate(texts) if t and t.split()}
    sizes = Counter((r.bucket_length, r.batch) for r in rows)
    for length in {r.bucket_length for r in rows}:
        own = [sizes[length, b] for b in range(len([k for k in sizes if k[0] == length]))]
        assert all(n == 160 // length for n in own[:-1]) and 0 < own[-1] <= 160 // length


def test_licences_need_their_sentences_in_order(spark):
    bsd = [license_rules.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    texts = ["Some text\nReleased under the MIT License.", "\n".join(bsd).replace("binary forms", "binary\nforms"),
             " ".join(bsd[:3]), " ".join(bsd[::-1]), "The MIT License is short.", "", None]
    got = {(r.doc_id, r.license) for r in license_rules.find_licenses(frame(spark, texts)).collect()}
    assert got == {(0, "MIT"), (1, "BSD-3-Clause"), (2, "BSD-2-Clause")}


def test_every_known_sentence_and_rule_is_found(spark):
    sentences = [(name, text) for name, texts in license_rules.SENTENCES.items() for text in texts]
    ways = [(name, way) for name, rule in license_rules.RULES.items() for way in rule]
    filler = "A first line.\n\n{}\n\nAnd a last one."
    # Each sentence stands between the sentences of a licence, since only texts with a licence are reported.
    isc = license_rules.SENTENCES["isc-grant"][0]
    texts = [filler.format(f"{isc}\n\n{text}") for _, text in sentences]
    texts += [filler.format("\n".join(license_rules.SENTENCES[k][0] for k in way)) for _, way in ways]
    texts += [filler.format("// SPDX-License-Identifier: MIT\n// code"), "SPDX-License-Identifier: none. MIT", "Use SPDX-License-Identifier:MIT",
              "SPDX-License-Identifier:MIT", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"]
    rows = license_rules.find_licenses(frame(spark, texts)).collect()
    found = {r.doc_id: r.sentences for r in rows}
    assert [name for i, (name, _) in enumerate(sentences) if name not in found[i]] == []
    licenses = {(r.doc_id, r.license) for r in rows}
    assert [way for i, (name, way) in enumerate(ways, len(sentences)) if (i, name) not in licenses] == []
    more = len(sentences) + len(ways)
    assert {(i - more, name) for i, name in licenses if i >= more} == {(0, "MIT"), (3, "MIT"), (4, "MPL-2.0")}


PAGES = "page_id long, url string, html string"


def test_url_rules_and_spread_of_trust(spark):
    pages = [(1, "http://A.Example.com/en/x?q", ""), (2, "https://www.example.com/en/", ""), (3, "http://shop.net/fr/a", ""),
             (4, "http://shop.net/de/a", ""), (5, "http://friend.org/", '<a href="http://shop.net/x">'), (6, None, None),
             (7, "no host", ""), (8, "http://news.org/a#b", ""), (9, "http://good.com/a", '<a href="http://news.org/">'),
             (10, "http://xcom/", ""), (11, "http://good.com", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in host_trust.judge_urls(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("shop.net", "/fr/a", "net/fr/", "block"), 4: ("shop.net", "/de/a", None, "block"),
        5: ("friend.org", "/", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("news.org", "/a", None, "allow"), 9: ("good.com", "/a", "com/", "allow"), 10: ("xcom", "/", None, "allow"),
        11: ("good.com", "", None, "allow")}


def test_trust_spreads_over_links_and_within_a_site_only(spark):
    bad, plain = '<a href="http://shop.net/x">', '<img src="//shop.net/x.png">'
    pages = [("http://shop.net/fr/a", ""), ("http://one.blogs.org/", bad), ("http://two.blogs.org/", ""), ("http://one.co.uk/", bad),
             ("http://two.co.uk/", ""), ("http://www.co.uk/", bad), ("http://m.co.uk/", ""), ("http://news.org/", plain),
             ("http://www.site.org/", bad), ("http://m.site.org/", ""), ("http://site.org/", "")]
    rows = host_trust.judge_urls(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], PAGES)).collect()
    assert {r.host for r in rows if r.verdict == "block"} == {
        "shop.net", "one.blogs.org", "one.co.uk", "www.co.uk", "news.org", "www.site.org", "m.site.org", "site.org"}


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(700):
        words = prose(rng, rng.randrange(5, 120)).split()
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["grumblesnout", "grumblewort", "vexling"]))  # made-up insults
        texts.append(" ".join(words))
        labels.append((i, 1, int(i % 3 == 0)))
    texts += ["", None]
    rows = toxicity.score_documents(frame(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 700]
    assert len(held) > 80
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in held]) > 0.95


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    p = toxicity.fit(["one two three", "four five"], np.array([1, 0]), epochs=0)
    words = toxicity.Words(["one two three two", "four five six"])
    rows, _ = toxicity.windows(words.ids)
    target, weight = np.array([1.0, 0.0], np.float32), np.ones(2, np.float32)

    def loss():
        odds = toxicity._forward(p, words.vectors(p) @ p["inputs"] + p["offsets"], rows).astype(float)
        return np.mean(np.log1p(np.exp(odds)) - target * odds)
    for k in p:
        p[k] = p[k].astype(np.float64)
    g = toxicity._gradients(p, words, words.vectors(p), rows, target, weight)
    for k, v in p.items():
        flat, own = v.reshape(-1), g[k].reshape(-1)
        for i in {int(np.abs(own).argmax()), int(rng.integers(len(own)))}:
            was = flat[i]
            flat[i] = was + 1e-3
            up = loss()
            flat[i] = was - 1e-3
            slope = (up - loss()) / 2e-3
            flat[i] = was
            assert slope == pytest.approx(own[i], abs=2e-3, rel=0.05), k


def test_word_hashes_depend_on_words_only():
    a, b = WordText(b" one\ttwo  three four\n"), WordText(b"zero one two three")
    assert len(a) == 4 and a.hashes(3)[0] == b.hashes(3)[1] and a.hashes(3)[1] != b.hashes(3)[0]
    assert a.without(np.array([False, True, True, False])) == b"one four" and len(WordText(b"")) == 0


ODD = "doc_id long, text string, lang string, source string, n_chars long, words int, row_hash string, id string"


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and texts, repeated rows and ids, a very long text, and columns named like the operators' own."""
    rng = random.Random(9)
    text, long = prose(rng, 120) + "\na\nb\nc", prose(rng, 60_000)
    rows = [(1, text), (1, text), (None, text), (None, None), (2, None), (3, ""), (4, long), (1, prose(rng, 60)), (5, text + " x")]
    return spark.createDataFrame([(i, t, None, None, None, 7, "h", "i") for i, t in rows], ODD)


def operators(spark, docs):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(null as int) quality", "cast(doc_id % 2 as int) toxic")
    pages = docs.selectExpr("doc_id page_id", "text url", "text html", "id host", "row_hash path")
    return {
        "lines": line_dedup.drop_repeated_lines(docs), "benchmark": decontamination.benchmark_matches(docs, benchmark),
        "urls": host_trust.judge_urls(pages), "toxicity": toxicity.score_documents(docs, labels),
        "simhash": simhash_dedup.near_duplicate_groups(docs), "licences": license_rules.find_licenses(docs),
        "windows": window_dedup.drop_repeated_windows(docs), "packing": packing.pack(docs),
        "quality": quality_rules.measure(docs), "passages": suffix_dedup.shared_passages(docs)}


def test_odd_rows(spark, odd, monkeypatch):
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    counts = {name: df.count() for name, df in operators(spark, odd).items()}
    whole = {name: 9 for name in ("lines", "urls", "toxicity", "simhash", "windows", "quality")}
    # The long text gives 30 sequences, every other text with a word one; only document 5 repeats another's passage.
    assert counts == whole | {"benchmark": 0, "licences": 0, "packing": 35, "passages": 1}


def test_empty_tables(spark, odd):
    assert {name: df.count() for name, df in operators(spark, odd.limit(0)).items() if df.count()} == {}


@pytest.mark.parametrize("rows", [0, 9])
def test_pipeline_stages_on_odd_rows(spark, odd, rows, tmp_path):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd.limit(rows)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.collect()
        if name != "packing":
            assert out.columns == odd.columns


def test_pipeline_keeps_one_of_each_and_drops_what_it_should(spark, tmp_path):
    good = ("The harbour was quiet in the morning, and most of the boats were out. It is said that the lamp on the "
            "north wall was lit for the first time in the winter of that year, when a storm had taken the bridge. ")
    tail = "Nobody in the town can tell who paid for it, but the name of the smith is cut in the stone below the door."
    item = "a seldom heard question about the weight of copper bells and the men who cast them"
    texts = [good + tail, good + tail, (good + tail).upper(), tail + " " + good + item, tail + " Then " + good]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [0, 4]
    assert hashlib.md5(min(packed, key=lambda r: r.doc_id).text.encode()) .digest() == hashlib.md5((good + tail).encode()).digest()
