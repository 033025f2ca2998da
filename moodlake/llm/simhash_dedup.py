"""Near-duplicate documents by SimHash fingerprints, found with a generalised pigeonhole search.

Two fingerprints that differ in at most ``d`` bits must, for any way of cutting
the 64 bits into parts with thresholds ``t`` whose ``t + 1`` add up to ``d + 1``,
differ in at most ``t`` bits of some part. Bits that tend to agree are put in
the same part, and the cut and thresholds are chosen to make the fewest
estimated comparisons, so no link is ever missed and hot parts are avoided.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.common import read_documents, save, whole_groups
from moodlake.llm.components import connected_components
from moodlake.llm.wordtext import WordText
from moodlake.session import ship_package

BITS = 64
GROUP = 8  # bits per group; parts are made of whole groups
PAIR_COST = 0.02  # cost of comparing two fingerprints in a bucket, relative to sending one to a bucket
_DISTANCE = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the lower-cased (A-Z only) text's word shingles, each counted as often as it occurs."""
    words = WordText((text or "").encode().lower())
    if not len(words):
        return 0
    data, k = words.data.tobytes(), min(shingle_words, len(words))
    starts, ends = words.starts[: len(words) - k + 1], words.ends[k - 1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 18):
        spans = zip(starts[at:at + (1 << 18)].tolist(), ends[at:at + (1 << 18)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], 42) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``row_hash`` (of the text) and ``fp`` of every row of ``documents``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_hash"), fps],
                                             ["doc_id", "row_hash", "fp"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, row_hash long, fp long")


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _regroup(values: np.ndarray, order: list[int]) -> np.ndarray:
    """Fingerprints with bit ``order[j]`` moved to place ``j``; distances stay as they are."""
    return np.packbits(_bits(values)[:, order], axis=1, bitorder="little").reshape(-1).view("<i8")


def bit_order(fps: DataFrame) -> list[int]:
    """The 64 bits ordered so that each run of eight holds bits that go together over all fingerprints."""
    def count(batches):
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column("fp").to_numpy()).astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS), "n": both.ravel().astype(np.int64)})

    rows = fps.select("fp").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    total = max(fps.count(), 1)
    both = np.zeros(BITS * BITS)
    for cell, n in rows:
        both[cell] = n / total
    both = both.reshape(BITS, BITS)
    share = both.diagonal()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs((both - np.outer(share, share)) / np.outer(spread, spread))
    left, order = set(range(BITS)), []
    while left:
        group = [max(left, key=lambda b: (alike[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < GROUP:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.remove(group[-1])
        order += group
    return order


def allocate(histograms: np.ndarray, total: int, max_distance: int) -> list[tuple[int, int, int]]:
    """Parts ``(first bit, last bit + 1, threshold)`` with the least estimated cost.

    ``histograms`` counts the 256 values of each group. From them follows how
    often two fingerprints differ by ``r`` bits in a part, hence how many pairs
    meet in its buckets; dynamic programming over part ends and the thresholds
    still to spend picks the cheapest cut.
    """
    groups = len(histograms)
    apart = []
    for counts in histograms:
        p = counts / max(counts.sum(), 1)
        apart.append(np.bincount(_DISTANCE.ravel(), weights=np.outer(p, p).ravel(), minlength=GROUP + 1))
    best: dict[tuple[int, int], tuple[float, list]] = {(0, max_distance + 1): (0.0, [])}
    for end in range(1, groups + 1):
        for begin in range(end):
            chance = np.array([1.0])
            for g in range(begin, end):
                chance = np.convolve(chance, apart[g])
            width = GROUP * (end - begin)
            for (at, budget), (cost, parts) in list(best.items()):
                if at != begin:
                    continue
                for t in range(-1, min(budget, width + 1)):
                    meets = sum(chance[r] * comb(width - r, t - r) for r in range(t + 1))
                    price = cost + (total * comb(width, t) + PAIR_COST * total**2 / 2 * meets if t >= 0 else 0)
                    new = (end, budget - t - 1)
                    if new not in best or price < best[new][0]:
                        best[new] = (price, parts + ([(GROUP * begin, GROUP * end, t)] if t >= 0 else []))
    return best[groups, 0][1]


def masks(parts: list[tuple[int, int, int]]) -> list[int]:
    """For each part, the part's bits with every choice of ``threshold`` bits left out."""
    out = []
    for first, end, t in parts:
        whole = sum(1 << b for b in range(first, end))
        for gone in combinations(range(first, end), t):
            mask = whole - sum(1 << b for b in gone)
            out.append(mask - (1 << 64) if mask >> 63 else mask)
    return out


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair ``a[i], b[i]``; a set's root is its smallest member."""
    while len(a):
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(parent, high[open_], low[open_])


def _links(max_distance: int):
    """Compare the fingerprints in each bucket; return one link from each to the first of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            keys, values = (table.column(c).to_numpy() for c in ("bucket", "q"))
            parent, at, step = np.arange(len(keys)), np.arange(len(keys) - 1), 1
            while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
                near = at[np.bitwise_count((values[at] ^ values[at + step]).view(np.uint64)) <= max_distance]
                _merge(parent, near, near + step)
                step += 1
            _merge(parent, np.arange(len(keys)), parent.copy())
            linked = np.flatnonzero(parent != np.arange(len(keys)))
            yield pa.RecordBatch.from_pydict({"a": values[linked], "b": values[parent[linked]]})

    return run


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``row_hash``, ``fp``, ``component_id`` and ``root`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and link like any other; a row without ``doc_id`` takes part
    but never names its group (the id is null if no member has one). Groups that
    share a ``doc_id`` can share that name; ``root`` differs for every group. Equal
    fingerprints are collapsed before any comparison, and a bucket returns one
    link per fingerprint, so a large group of copies costs no more than its rows.
    """
    ship_package(documents.sparkSession)
    rows = save(fingerprints(documents, shingle_words), "fingerprints")
    fps = rows.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    order = bit_order(fps)

    def regroup(batches):
        for batch in batches:
            q = _regroup(batch.column("fp").to_numpy(), order)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(q)], ["fp", "first_doc", "q"])

    fps = save(fps.mapInArrow(regroup, "fp long, first_doc long, q long"), "distinct-fingerprints")
    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("g"), F.shiftrightunsigned("q", GROUP * g)
                                          .bitwiseAND(F.lit(255)).cast("int").alias("v")) for g in range(BITS // GROUP)]))
    histograms = np.zeros((BITS // GROUP, 256))
    for g, v, n in fps.select(groups.alias("x")).groupBy("x.g", "x.v").count().collect():
        histograms[g, v] = n
    chosen = masks(allocate(histograms, int(histograms[0].sum()), max_distance))
    buckets = (fps.select("q", F.explode(F.lit(chosen).cast("array<bigint>")).alias("mask"))
               .select(F.xxhash64("mask", F.col("q").bitwiseAND(F.col("mask"))).alias("bucket"), "q"))
    links = (buckets.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_links(max_distance), "a long, b long"))
    roots = connected_components(links)
    member = fps.join(roots, fps.q == roots.node, "left").select(
        "fp", "first_doc", F.coalesce("root", "q").alias("root"))
    names = member.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return rows.join(member.join(names, "root").select("fp", "component_id", "root"), "fp")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``documents`` with exactly one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without ``doc_id`` come last, and the hash of the text decides between equal ones.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")).alias("first")
    winners = groups.groupBy("root").agg(first).select("first.doc_id", "first.row_hash")
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").cast("long").alias("id"),
                            F.xxhash64("text").alias("hash"))
    kept = rows.join(winners, rows.id.eqNullSafe(winners.doc_id) & (rows.hash == winners.row_hash), "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
