"""Training batches with little padding: length buckets chosen from the corpus, and batches of a fixed token budget."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.llm.common import let, read_documents, save, words_of

MAX_TOKENS = 2048
BUCKETS = 12
BATCH_TOKENS = 65_536
#: Sequences numbered in one task; larger corpora are dealt out to more tasks.
SLICE_ROWS = 20_000


def bucket_lengths(histogram: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to pad to that waste the fewest tokens.

    ``histogram[n]`` counts sequences of ``n`` tokens. Dynamic programming over
    the lengths that occur: the best cover of all sequences up to a length with
    ``k`` buckets extends the best one with ``k - 1`` up to a shorter length.
    """
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    upto = np.concatenate(([0], np.cumsum(histogram[lengths])))
    best = np.where(np.arange(len(lengths) + 1) == 0, 0.0, np.inf)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        # Padded tokens if the last bucket holds the lengths from column + 1 up to the row.
        total = best[None, :] + (upto[1:, None] - upto[None, :]) * lengths[:, None]
        total[np.arange(len(lengths) + 1)[None, :] > np.arange(len(lengths))[:, None]] = np.inf
        choices.append(total.argmin(1))
        best = np.concatenate(([0.0], total.min(1)))
    out, end = [], len(lengths)
    for choice in reversed(choices):
        if end:
            out.append(int(lengths[end - 1]))
            end = int(choice[end - 1])
    return out[::-1]


def pack(documents: DataFrame, max_tokens: int = MAX_TOKENS, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Cut documents into sequences and put each in a batch of equally padded sequences.

    Returns ``doc_id``, ``piece`` (0, 1, ... within the text), ``n_tokens``,
    ``bucket_length`` (padded length), ``batch`` (numbered within the bucket) and
    ``text``. Tokens are words. A text longer than ``max_tokens`` becomes several
    pieces, so nothing is cut off; joined with a space, a document's pieces give
    back its words. A batch holds as many sequences as fit ``batch_tokens`` padded
    tokens, one at least; only a bucket's last batch may have fewer. Null and
    empty texts have no sequence, and repeated rows are packed as often as they occur.
    """
    place = F.xxhash64("doc_id", "p.piece")

    def pieces(cut) -> DataFrame:
        """One row per piece of a text; the words are bound once and only what ``cut`` takes of them leaves the row."""
        parts = let(words_of(F.col("text")), lambda words: F.when(F.size(words) > 0, F.transform(
            F.sequence(F.lit(0), F.floor((F.size(words) - 1) / max_tokens).cast("int")), partial(cut, words))))
        return documents.select("doc_id", F.explode(parts).alias("p")).withColumn("place", place)

    def size(words, i):
        return F.struct(i.alias("piece"), F.least(F.lit(max_tokens), F.size(words) - i * max_tokens).alias("n_tokens"))

    def whole(words, i):
        text = F.array_join(F.slice(words, i * max_tokens + 1, F.lit(max_tokens)), " ")
        return F.struct(*[size(words, i)[c].alias(c) for c in ("piece", "n_tokens")], text.alias("text"))

    # Sequences of each length, by a fine division of the corpus that is coarsened to the slices needed.
    fine = max(4096, 2 ** int(np.ceil(np.log2(max(documents.count(), 1) / SLICE_ROWS))) * 4)
    counts = save(pieces(size).groupBy("p.n_tokens", F.pmod("place", F.lit(fine)).alias("fine")).count(), "sequence-lengths")
    histogram = np.zeros(max_tokens + 1)
    for n, count in counts.groupBy("n_tokens").agg(F.sum("count")).collect():
        histogram[n] = count
    lengths = bucket_lengths(histogram, buckets) or [max_tokens]
    slices = int(min(fine, max(1, 2 ** np.ceil(np.log2(max(histogram.sum(), 1) / SLICE_ROWS)))))

    def padded(n):
        return F.element_at(F.filter(F.lit(lengths), lambda length: length >= n), 1)

    in_slice = (counts.groupBy(padded(F.col("n_tokens")).alias("bucket_length"), F.pmod("fine", F.lit(slices)).alias("slice"))
                .agg(F.sum("count").alias("n")))
    before = in_slice.select("bucket_length", "slice", (F.sum("n").over(
        Window.partitionBy("bucket_length").orderBy("slice")) - F.col("n")).alias("before"))

    sequences = pieces(whole).select("doc_id", "p.*", padded(F.col("p.n_tokens")).alias("bucket_length"),
                                     F.pmod("place", F.lit(slices)).alias("slice"))
    number = F.row_number().over(Window.partitionBy("bucket_length", "slice").orderBy("doc_id", "piece")) - 1
    fit = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return (sequences.withColumn("number", number).join(before, ["bucket_length", "slice"])
            .select("doc_id", "piece", "n_tokens", "bucket_length",
                    F.floor((F.col("before") + F.col("number")) / fit).alias("batch"), "text"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sequences with their length bucket and batch."""
    return pack(read_documents(spark, data_dir))
