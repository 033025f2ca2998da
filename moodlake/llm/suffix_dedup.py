"""Passages shared between documents, found with a sparse suffix array.

Only the suffixes around content-selected anchors are kept and sorted.
Neighbours that begin alike are matches, which are then extended to the left
and to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.anchors import (
    ANCHOR_WORDS,
    BUSY_ANCHOR,
    anchors_within,
    busy_spans,
    text_bytes,
    with_shared_anchors,
)
from moodlake.llm.common import read_documents, whole_groups
from moodlake.llm.wordtext import WordText, minimisers
from moodlake.session import ship_package

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 8192  # matches extended at a time


def _suffixes(reach: int, busy_anchor: int):
    """For every shared anchor, the ``reach`` words from it on and, backwards, before it, as 32-bit word hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own, anchors in zip(*(batch.column(c) for c in ("doc_id", "text", "row_hash", "anchors"))):
                words = WordText(text_bytes(text))
                at, grams = minimisers(words, reach, ANCHOR_WORDS)
                at = np.unique(at)
                at = at[np.isin(grams[at], anchors_within(anchors, busy_anchor))]
                if not len(at):
                    continue
                codes = np.zeros(len(words) + 2 * reach, ">u4")  # 0 stands for no word
                codes[reach:-reach] = np.maximum(words.hashes(1) >> np.uint64(32), np.uint64(1))
                right = codes[reach + at[:, None] + np.arange(reach)]
                left = codes[reach + at[:, None] - 1 - np.arange(reach)]
                yield pa.RecordBatch.from_pydict({
                    "anchor": grams[at].view(np.int64), "doc_id": np.full(len(at), doc_id.as_py()),
                    "row_hash": np.full(len(at), own.as_py()), "at": at.astype(np.int32),
                    "suffix": pa.array([r.tobytes() for r in right], pa.binary()),
                    "before": pa.array([r.tobytes() for r in left], pa.binary())})

    return run


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows."""
    differ = np.ones((len(a), a.shape[1] + 1), bool)
    differ[:, :-1] = (a != b) | (a == 0)
    return differ.argmax(1)


def _neighbour_matches(reach: int):
    """Match each suffix with the smallest ``doc_id`` that has its first ``reach`` words, then extend the match.

    A shared passage may begin before the anchor, so the suffixes that start up
    to ``reach`` words earlier are sorted too; their words are at hand.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")])
            anchor, docs, at = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "at"))
            right, left = (np.frombuffer(b"".join(table.column(c).to_pylist()), ">u4").reshape(-1, reach).astype("u8")
                           for c in ("suffix", "before"))
            powers = np.full(reach + 1, _BASE)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            after = np.cumsum(right * powers[:-1], axis=1, dtype="u8")
            before, partner, found = np.zeros(len(at), "u8"), np.full(len(at), -1), []
            for back in range(reach - ANCHOR_WORDS + 1):
                whole = right[:, reach - back - 1] != 0
                if back:
                    before = left[:, back - 1] + _BASE * before
                    whole &= left[:, back - 1] != 0
                start = before + powers[back] * after[:, reach - back - 1] + anchor.view("u8")
                order = np.flatnonzero(whole)
                if not len(order):
                    continue
                order = order[np.argsort(start[order], kind="stable")]
                new = np.concatenate(([True], start[order[1:]] != start[order[:-1]]))
                first = order[new][np.cumsum(new) - 1]
                fresh = (docs[first] < docs[order]) & (partner[order] != first)
                partner[order[fresh]] = first[fresh]
                found.append((order[fresh], first[fresh]))
            if not found:
                continue
            pairs = np.unique(np.concatenate([m * len(at) + o for m, o in found]))
            row_hash = table.column("row_hash").to_numpy()
            for i in range(0, len(pairs), _BLOCK):
                mine, other = np.divmod(pairs[i:i + _BLOCK], len(at))
                to_right, to_left = _common(right[mine], right[other]), _common(left[mine], left[other])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": docs[mine], "row_hash": row_hash[mine],
                    "begin": (at[mine] - to_left).astype(np.int32), "end": (at[mine] + to_right).astype(np.int32),
                    "earlier_doc_id": docs[other]})

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of a document as one."""
    for batch in batches:
        rows = []
        for doc_id, own, spans in zip(*(c.to_pylist() for c in batch.columns)):
            merged: list[list[int]] = []
            for s in spans:
                if merged and s["begin"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s["end"])
                    merged[-1][2] = min(merged[-1][2], s["earlier_doc_id"])
                else:
                    merged.append([s["begin"], s["end"], s["earlier_doc_id"]])
            rows += [(doc_id, own, *m) for m in merged]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
            ["doc_id", "row_hash", "begin", "end", "earlier_doc_id"])


def shared_passages(documents: DataFrame, min_words: int = 50, busy_anchor: int = BUSY_ANCHOR) -> DataFrame:
    """Passages of at least ``min_words`` words that a document with a smaller ``doc_id`` has too.

    One row per passage: ``doc_id``, ``row_hash`` (of the text), ``begin`` and
    ``end`` in words (end excluded) and ``earlier_doc_id``, the smallest id it
    was matched with. Null, empty and short texts have no passages; rows without
    ``doc_id`` have no order and are left out; repeated rows give their passages
    once. Other columns are ignored. At most ``busy_anchor`` suffixes are compared
    in one task; passages around busier anchors are found by their window hashes.
    """
    ship_package(documents.sparkSession)
    rows = with_shared_anchors(documents, min_words)
    suffixes = rows.mapInArrow(_suffixes(min_words, busy_anchor), "anchor long, doc_id long, row_hash long, at int, "
                                                     "suffix binary, before binary")
    matches = (suffixes.repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_neighbour_matches(min_words),
                           "doc_id long, row_hash long, begin int, end int, earlier_doc_id long"))
    matches = matches.unionByName(busy_spans(rows, min_words, busy_anchor))
    by_doc = (matches.groupBy("doc_id", "row_hash")
              .agg(F.sort_array(F.collect_set(F.struct("begin", "end", "earlier_doc_id"))).alias("spans")))
    return by_doc.mapInArrow(_merged, "doc_id long, row_hash long, begin int, end int, earlier_doc_id long")


def passages_shared_with_earlier_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word ranges of each document that repeat a passage of an earlier one."""
    return shared_passages(read_documents(spark, data_dir)).drop("row_hash")
