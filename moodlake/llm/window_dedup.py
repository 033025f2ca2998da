"""Repeated passages removed word by word: super-k-mer partitioning of all fixed-length word windows."""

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
    without_spans,
)
from moodlake.llm.common import read_documents, save
from moodlake.llm.wordtext import WordText, minimisers
from moodlake.session import ship_package

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _packed_runs(window: int, busy_anchor: int):
    """Consecutive windows with equal anchors, as one packed string for the anchor's bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("bucket", "doc_id", "row_hash", "begin", "packed")}
            for doc_id, own, text, anchors in zip(*(batch.column(c) for c in ("doc_id", "row_hash", "text", "anchors"))):
                words = WordText(text_bytes(text))
                at, grams = minimisers(words, window, ANCHOR_WORDS)
                if not len(at):
                    continue
                bucket = grams[at]
                firsts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
                lasts = np.append(firsts[1:], len(at))
                use = np.isin(bucket[firsts], anchors_within(anchors, busy_anchor))
                for first, last in zip(firsts[use].tolist(), lasts[use].tolist()):
                    out["packed"].append(words.slice(first, last - 1 + window))
                    out["begin"].append(first)
                out["bucket"].append(bucket[firsts[use]].view(np.int64))
                out["doc_id"].append(np.full(int(use.sum()), doc_id.as_py()))
                out["row_hash"].append(np.full(int(use.sum()), own.as_py()))
            if out["packed"]:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(out[c])) for c in ("bucket", "doc_id", "row_hash")),
                     pa.array(out["begin"], pa.int32()), pa.array(out["packed"], pa.binary())], list(out))

    return run


def _repeats(window: int):
    """Spans of windows that a document with a smaller id has too; rows come sorted by bucket and ``doc_id``.

    Windows seen so far in the open bucket are carried from batch to batch, each
    once with the first document that has it, so memory follows distinct windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket, seen, seen_doc = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets, docs = batch.column("bucket").to_numpy(), batch.column("doc_id").to_numpy()
            hashes = [WordText(text_bytes(p)).hashes(window) for p in batch.column("packed")]
            sizes = np.array([len(h) for h in hashes])
            row = np.repeat(np.arange(len(sizes)), sizes)
            keys = np.concatenate(hashes) + buckets.view(np.uint64)[row] * _ODD
            if open_bucket != buckets[0]:
                seen, seen_doc = seen[:0], seen_doc[:0]
            all_keys, all_docs = np.concatenate((seen, keys)), np.concatenate((seen_doc, docs[row]))
            order = np.argsort(all_keys, kind="stable")
            sorted_keys = all_keys[order]
            new = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
            first_doc = all_docs[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
            repeated = np.zeros(len(all_keys), bool)
            repeated[order] = all_docs[order] > first_doc
            bucket_of = np.concatenate((np.full(len(seen), buckets[0]), buckets[row]))[order]
            stay = new & (bucket_of == buckets[-1])
            repeated = repeated[len(seen):]
            open_bucket, seen, seen_doc = buckets[-1], sorted_keys[stay], all_docs[order][stay]

            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = np.flatnonzero(repeated)
            if not len(hit):
                continue
            starts = np.concatenate(([True], (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])))
            ends = np.append(starts[1:], True)
            rows = row[hit[starts]]
            begin = batch.column("begin").to_numpy()[rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[rows]), batch.column("row_hash").take(pa.array(rows)),
                 pa.array((begin + place[hit[starts]]).astype(np.int32)),
                 pa.array((begin + place[hit[ends]] + window).astype(np.int32))], ["doc_id", "row_hash", "begin", "end"])

    return run


def repeated_spans(documents: DataFrame, window_words: int = 50, busy_anchor: int = BUSY_ANCHOR) -> DataFrame:
    """``doc_id``, ``row_hash``, ``begin``, ``end`` of passages that a document with a smaller id has too.

    Buckets hold at most ``busy_anchor`` strings; windows of busier anchors are
    compared by their hashes, dealt over many tasks.
    """
    ship_package(documents.sparkSession)
    rows = with_shared_anchors(documents, window_words)
    packed = rows.mapInArrow(_packed_runs(window_words, busy_anchor),
                             "bucket long, doc_id long, row_hash long, begin int, packed binary")
    spans = (packed.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
             .mapInArrow(_repeats(window_words), "doc_id long, row_hash long, begin int, end int"))
    return spans.unionByName(busy_spans(rows, window_words, busy_anchor).drop("earlier_doc_id"))


def drop_repeated_windows(documents: DataFrame, window_words: int = 50, busy_anchor: int = BUSY_ANCHOR) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller ``doc_id``.

    Windows are ``window_words`` consecutive words, judged on the input texts.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for each row.
    Null and empty texts have no words. Rows without ``doc_id`` have no order,
    so they stay whole and remove nothing; rows that share a ``doc_id`` do not
    remove each other's words. Other columns are ignored.
    """
    return without_spans(documents, save(repeated_spans(documents, window_words, busy_anchor), "repeated-windows"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document once passages of 50 words or more repeated from earlier ones are gone."""
    kept = drop_repeated_windows(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
