"""Which passages of a corpus may be repeated elsewhere, told from content-selected anchors alone.

Operators compare passages with equal anchors in one task. Anchors that occur too
often for that are left to ``busy_spans``, which compares window hashes in two steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.llm.common import save
from moodlake.llm.wordtext import WordText, minimisers

#: Words hashed at each position to choose anchors.
ANCHOR_WORDS = 8
#: An anchor that occurs more often than this is never gathered in one task.
BUSY_ANCHOR = 2000
_GROUP_ROWS = 2000


def text_bytes(value: pa.Scalar) -> bytes:
    return value.as_buffer().to_pybytes() if value.is_valid else b""


def with_shared_anchors(documents: DataFrame, window_words: int) -> DataFrame:
    """``doc_id``, ``text`` and ``anchors`` of the documents that may share a window with another one.

    Every ``window_words``-word window has one anchor, chosen by content. Equal
    windows have equal anchors, so only windows whose anchor hash occurs under
    two different ``doc_id`` can be repeated. ``anchors`` lists those hashes,
    each with the number of times it occurs. Rows without ``doc_id`` or text are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, times = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_numpy(), batch.column("text")):
                at, grams = minimisers(WordText(text_bytes(text)), window_words, ANCHOR_WORDS)
                hashes, counts = np.unique(grams[np.unique(at)], return_counts=True)
                found.append(hashes.view(np.int64))
                times.append(counts)
                ids.append(np.full(len(hashes), doc_id))
            if ids:
                yield pa.RecordBatch.from_pydict({"doc_id": np.concatenate(ids), "anchor": np.concatenate(found),
                                                  "times": np.concatenate(times).astype(np.int32)})

    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    anchors = save(texts.mapInArrow(run, "doc_id long, anchor long, times int"), "anchors")
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                            F.sum("times").alias("n")).where("low < high").select("anchor", "n"))
    by_doc = (anchors.join(shared, "anchor").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "n")).alias("anchors")))
    return texts.join(by_doc, "doc_id").withColumn("row_hash", F.xxhash64("text"))


def anchors_within(anchors: pa.Scalar, busy_anchor: int, busy: bool = False) -> np.ndarray:
    """The anchor hashes that occur at most ``busy_anchor`` times, or with ``busy`` all others."""
    often = anchors.values.field("n").to_numpy() > busy_anchor
    return anchors.values.field("anchor").to_numpy().view(np.uint64)[often == busy]


def busy_spans(rows: DataFrame, window_words: int, busy_anchor: int) -> DataFrame:
    """Windows with a busy anchor that a document with a smaller id has too.

    ``rows`` comes from ``with_shared_anchors``. Consecutive windows with equal
    anchors travel as one run. A run that an earlier document has is repeated as a
    whole; only the first document of each distinct run has its windows compared one
    by one. Returns ``doc_id``, ``row_hash``, ``begin``, ``end`` and
    ``earlier_doc_id`` (one that has the passage too).
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, own, text, anchors in zip(*(batch.column(c) for c in ("doc_id", "row_hash", "text", "anchors"))):
                words = WordText(text_bytes(text))
                at, grams = minimisers(words, window_words, ANCHOR_WORDS)
                begin = np.flatnonzero(np.isin(grams[at], anchors_within(anchors, busy_anchor, busy=True)))
                if not len(begin):
                    continue
                window, anchor = words.hashes(window_words)[begin], grams[at[begin]]
                run = np.flatnonzero(np.concatenate(([True], (np.diff(begin) != 1) | (anchor[1:] != anchor[:-1]))))
                last = np.append(run[1:], len(begin)) - 1
                # A text that repeats a word or phrase has the same windows over and over: each once, with its whole range.
                of = np.repeat(np.arange(len(run)), last - run + 1)
                by_window = np.lexsort((begin, window, of))
                w, at_word, r = window[by_window], begin[by_window], of[by_window]
                new = np.flatnonzero(np.concatenate(
                    ([True], (r[1:] != r[:-1]) | (w[1:] != w[:-1]) | (np.diff(at_word) > window_words))))
                end = at_word[np.append(new[1:], len(w)) - 1] + window_words
                offsets = np.searchsorted(r[new], np.arange(len(run) + 1))
                known = anchors.values.field("anchor").to_numpy().view(np.uint64)
                order = np.argsort(known)
                times = anchors.values.field("n").to_numpy()[order[np.searchsorted(known[order], anchor[run])]]
                windows = pa.StructArray.from_arrays(
                    [pa.array(w[new].view(np.int64)), pa.array(at_word[new].astype(np.int32)),
                     pa.array(end.astype(np.int32))], ["key", "begin", "end"])
                yield pa.RecordBatch.from_pydict({
                    "key": np.add.reduceat(w[new], offsets[:-1]).view(np.int64), "doc_id": np.full(len(run), doc_id.as_py()),
                    "row_hash": np.full(len(run), own.as_py()), "begin": begin[run].astype(np.int32),
                    "end": (begin[last] + window_words).astype(np.int32),
                    "salts": (1 + times // _GROUP_ROWS).astype(np.int32),
                    "windows": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), windows)})

    busy = rows.where(F.exists("anchors", lambda a: a["n"] > busy_anchor))
    found = busy.mapInArrow(runs, "key long, doc_id long, row_hash long, begin int, end int, salts int, "
                                  "windows array<struct<key: long, begin: int, end: int>>")
    repeated_runs, first_runs = _repeated_and_first(found)
    windows = first_runs.select("doc_id", "row_hash", "salts", F.inline("windows"))
    repeated_windows, _ = _repeated_and_first(windows)
    columns = ["doc_id", "row_hash", "begin", "end", "earlier_doc_id"]
    return repeated_runs.select(columns).unionByName(repeated_windows.select(columns))


def _repeated_and_first(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` a smaller ``doc_id`` has too (``earlier_doc_id``), and the rows of each key's first document.

    Equal keys first meet in groups of about ``_GROUP_ROWS`` rows, dealt by
    document. Only the first document of a group then meets those of the other
    groups, so a key that a third of all rows share never lands in one task.
    """
    def with_earliest(rows: DataFrame, *keys: str | Column) -> DataFrame:
        return rows.withColumn("earlier_doc_id", F.min("doc_id").over(Window.partitionBy(*keys)))

    dealt = with_earliest(df, "key", F.pmod(F.xxhash64("doc_id"), F.col("salts")))
    firsts = with_earliest(dealt.where("doc_id = earlier_doc_id"), "key")
    return dealt.unionByName(firsts).where("doc_id > earlier_doc_id"), firsts.where("doc_id = earlier_doc_id")


def without_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Every row of ``documents`` with the words in its spans taken out.

    ``spans`` has ``doc_id``, ``row_hash`` (of the text), ``begin`` and ``end``
    (word positions, end excluded). Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, the words left, joined by one space.
    """
    from moodlake.llm.wordtext import covered

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, removed, kept = [], [], []
            for text, own, found in zip(batch.column("text"), batch.column("row_hash").to_pylist(), batch.column("spans")):
                words_of = WordText(text_bytes(text))
                gone = covered(len(words_of), [(s["begin"], s["end"]) for s in found.as_py() or () if s["row_hash"] == own])
                words.append(len(words_of))
                removed.append(int(gone.sum()))
                kept.append(words_of.without(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("row_hash", "begin", "end")).alias("spans"))
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return (rows.join(by_doc, "doc_id", "left").withColumn("row_hash", F.xxhash64("text"))
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string"))
