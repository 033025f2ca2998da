"""Hard negatives: for an anchor and a text like it, the rows of other labels that are alike, but not too much.

Found by threshold joins of the anchors with all rows. A join only returns rows
with at least the asked score. Within a block of rows, dimensions are ordered by
weight, and a row is left out of the index for the last ones where the norms of
what remains cannot reach the threshold. Scores are summed up dimension by
dimension; rows fall out as soon as the remaining norms cannot lift them over it.
Anchors whose windows are not full join again with a lower threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodlake.llm.common import save
from moodlake.llm.whitening import finite_vectors
from moodlake.session import ship_package

BLOCK_VALUES = 8_000_000  # numbers in a block of rows
BLOCK_ROWS = 4096  # at least, where there are as many
BLOCKS = 64  # below this many, blocks are cut smaller so that more tasks share the work
ANCHOR_BLOCK_VALUES = 4_000_000
TILE = 4_000_000  # scores held at once
STEP = 8  # dimensions added between two looks at the bounds
EXACT = 2**52


def _rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled up with zeros."""
    column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _tails(x: np.ndarray) -> np.ndarray:
    """The norm of what is left of each row from every ``STEP``-th dimension on, rounded up; the last is zero."""
    squares = np.add.reduceat(x.astype(float) ** 2, np.arange(0, x.shape[1], STEP), axis=1)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.column_stack((left, np.zeros(len(x))))) * (1 + 1e-9)


def above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of an anchor and a row whose inner product is ``least[anchor]`` or more: ``(anchor, row, score)``."""
    found = [(np.zeros(0, np.int64),) * 3]
    if not anchors.size or not rows.size:
        a, r = np.nonzero(np.broadcast_to(least[:, None] <= 0, (len(anchors), len(rows))))
        return a, r, np.zeros(len(a), np.int64)
    order = np.argsort(-(rows.astype(float) ** 2).sum(0), kind="stable")
    anchors, rows = anchors[:, order], rows[:, order]
    anchor_tails, row_tails = _tails(anchors), _tails(rows)
    # The index holds a row's dimensions up to where the norms of the rest stay below every threshold.
    uncovered = row_tails * anchor_tails.max(0) >= max(least.min(), 1)
    indexed = np.where(uncovered.any(1), uncovered.shape[1] - np.argmax(uncovered[:, ::-1], axis=1), 0)
    postings = np.argsort(-indexed, kind="stable")
    a_float, r_float = anchors.astype(float), rows.astype(float)
    exact = float(np.abs(anchors).max()) * float(np.abs(rows).max()) * anchors.shape[1] < EXACT
    for begin in range(0, len(anchors), max(1, TILE // len(rows))):
        tile = slice(begin, begin + max(1, TILE // len(rows)))
        live = postings
        score = np.zeros((len(a_float[tile]), len(live)))
        for step in range(row_tails.shape[1] - 1):
            n = int(np.searchsorted(-indexed[live], -step))  # the rows indexed for this step come first
            if not n:
                break
            dims = slice(step * STEP, (step + 1) * STEP)
            score[:, :n] += a_float[tile, dims] @ r_float[live[:n], dims].T
            at = np.minimum(step + 1, indexed[live])
            reach = score + anchor_tails[tile][:, at] * row_tails[live, at]
            hopeful = (reach * (1 + 1e-9) + 1 >= least[tile, None]).any(0)
            if hopeful.mean() < 0.8:
                live, score = live[hopeful], score[:, hopeful]
        reach = score + anchor_tails[tile][:, indexed[live]] * row_tails[live, indexed[live]]
        a, r = np.nonzero(reach * np.where(reach > 0, 1 + 1e-9, 1 - 1e-9) + 1 >= least[tile, None])
        whole = exact & (indexed[live[r]] == row_tails.shape[1] - 1)
        scores = score[a, r].astype(np.int64)
        a, r = a + begin, live[r]
        for part in np.array_split(np.flatnonzero(~whole), 1 + np.count_nonzero(~whole) * anchors.shape[1] // TILE):
            scores[part] = np.einsum("ij,ij->i", anchors[a[part]], rows[r[part]])
        fits = scores >= least[a]
        found.append((a[fits], r[fits], scores[fits]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search_block(same_label: bool, most: int):
    """Join a block of anchors with a block of rows; keep the first ``most`` rows for every window of an anchor."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "window": [], "score": [], "row": []}
        if anchors.num_rows and rows.num_rows:
            width = max(1, *(int(np.diff(t.column("x").combine_chunks().offsets.to_numpy()).max()) for t in (anchors, rows)))
            a, r = _rows(anchors.column("x"), width), _rows(rows.column("x"), width)
            a_label, r_label, first = (t.column(c).to_numpy() for t, c in ((anchors, "label"), (rows, "label"), (rows, "first_id")))
            windows = anchors.column("windows").combine_chunks()
            which = np.repeat(np.arange(len(a)), np.diff(windows.offsets.to_numpy()))
            number, low, high = (windows.flatten().field(f).to_numpy() for f in ("window", "low", "high"))
            least = np.full(len(a), 2**62)
            np.minimum.at(least, which, low)
            groups = [(np.arange(len(a)), np.arange(len(r)))]
            if same_label:
                groups = [(np.flatnonzero(a_label == g), np.flatnonzero(r_label == g)) for g in np.unique(a_label)]
            for mine, theirs in groups:
                i, j, score = above(a[mine], r[theirs], least[mine])
                i, j = mine[i], theirs[j]
                if not same_label:
                    other = a_label[i] != r_label[j]
                    i, j, score = i[other], j[other], score[other]
                order = np.lexsort((first[j], -score, i))
                i, j, score = i[order], j[order], score[order]
                begins = np.searchsorted(i, np.arange(len(a) + 1))
                # An anchor's windows are taken one after the other: all first ones, then all second ones.
                turn = np.arange(len(which)) - np.searchsorted(which, which)
                for t in range(int(turn.max(initial=-1)) + 1):
                    window_of = np.full(len(a), -1)
                    window_of[which[turn == t]] = np.flatnonzero(turn == t)
                    w = window_of[i]
                    inside = (w >= 0) & (score >= low[w]) & (score <= high[w])
                    seen = np.concatenate(([0], np.cumsum(inside)))
                    kept = np.flatnonzero(inside & (seen[1:] - seen[begins[i]] <= most))
                    out["anchor_id"].append(i[kept])
                    out["window"].append(number[w[kept]])
                    out["score"].append(score[kept])
                    out["row"].append(j[kept])
        flat = {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items()}
        return pa.table({"anchor_id": anchors.column("vec_id").take(pa.array(flat["anchor_id"])) if anchors.num_rows else pa.array([], pa.int64()),
                         "window": pa.array(flat["window"], pa.int32()), "score": pa.array(flat["score"], pa.int64()),
                         "ids": rows.column("ids").take(pa.array(flat["row"])) if rows.num_rows else pa.array([], pa.list_(pa.int64()))})

    return run


def _first(hits: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of every window: higher scores first, then smaller ids."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


class _Blocks:
    """All rows, equal ones together, dealt into blocks that fit a task."""

    def __init__(self, rows: DataFrame, most: int):
        by_vector = Window.partitionBy("x", "label").orderBy("vec_id")
        # No more than the first few of equal rows can be among the first few of a window.
        self.rows = save(rows.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= most)
                         .groupBy("x", "label").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                         .withColumn("first_id", F.col("ids")[0]), "distinct-vectors")
        n, width = self.rows.agg(F.count("*"), F.max(F.size("x"))).first()
        self.width = max(1, width or 0)
        wanted = max(n // BLOCKS, BLOCK_ROWS)
        self.count = -(-max(n, 1) // max(1, min(wanted, BLOCK_VALUES // self.width)))

    def search(self, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """``anchor_id``, ``window``, ``score``, ``vec_id`` and ``rank`` of the first ``most`` rows in each window."""
        parts = -(-max(anchors.count(), 1) * self.width // ANCHOR_BLOCK_VALUES)
        a = (anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(self.count - 1)))))
        r = (self.rows.withColumn("block", F.pmod(F.xxhash64("first_id"), F.lit(self.count)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>"))))
        # One more than asked for: among its own label an anchor meets itself.
        hits = a.groupBy("block", "part").cogroup(r.groupBy("block", "part")).applyInArrow(
            _search_block(same_label, most + same_label), "anchor_id long, window int, score long, ids array<long>")
        rows = hits.select("anchor_id", "window", "score", F.explode("ids").alias("vec_id"))
        return _first(rows.where("vec_id <> anchor_id"), most)

    def fill(self, anchors: DataFrame, windows: DataFrame, same_label: bool, most: int, shares: list[float]) -> DataFrame:
        """Search with falling thresholds, ``shares`` of each window's ``top``, until all windows are full or searched whole.

        ``windows`` has ``anchor_id``, ``window``, ``top`` and the scores that fit, ``bottom`` to ``high``.
        """
        filled = None
        for share in [*shares, None]:
            low = F.greatest("bottom", F.floor(F.col("top") * share)) if share is not None else F.col("bottom")
            asked = save(windows.withColumn("low", low), "open-windows")
            each = asked.groupBy("anchor_id").agg(F.collect_list(F.struct("window", "low", "high")).alias("windows"))
            hits = save(self.search(anchors.join(each, anchors.vec_id == each.anchor_id).drop("anchor_id"), same_label, most), "window-rows")
            state = asked.join(hits.groupBy("anchor_id", "window").agg(F.max("rank").alias("rows")), ["anchor_id", "window"], "left")
            windows = state.where("low > bottom and coalesce(rows, 0) < {}".format(int(most))).select(*windows.columns)
            done = hits.join(windows.select("anchor_id", "window"), ["anchor_id", "window"], "left_anti")
            filled = done if filled is None else filled.unionByName(done)
            if windows.isEmpty():
                break
        return filled


def hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90)) -> DataFrame:
    """Negatives for every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a
    condition on ``vec_id``. Entries count as ``floor(scale * entry)`` and a score
    is the inner product of two rows. An anchor's positives are its best
    ``positives`` other rows of the same label; the negatives of a positive are
    the best ``negatives`` rows of other labels that score between ``band`` per
    cent of it. Ties go to the smaller ``vec_id``. Positives below zero have no such band.

    Rows without id or label, or with a null or non-finite entry, take no part;
    shorter vectors count as if filled up with zeros. Of rows that share a
    ``vec_id`` the one with the smallest label and vector counts. Equal rows are
    compared once, however many they are. An empty table gives no rows; other
    columns are ignored.
    """
    ship_package(vectors.sparkSession)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    rows = (finite_vectors(vectors.select("vec_id", "label", "embedding").where("vec_id is not null and label is not null"), "embedding")
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), x.alias("x"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*"))
    rows = save(rows, "labelled-vectors")
    blocks = _Blocks(rows, max(positives, negatives) + 1)
    asking = save(rows.where(anchors), "anchors")
    norm = F.aggregate("x", F.lit(0).cast("long"), lambda total, c: total + c * c)
    most = F.lit(2**62)
    near = asking.select(F.col("vec_id").alias("anchor_id"), F.lit(0).alias("window"), norm.alias("top"),
                         F.lit(0).cast("long").alias("bottom"), most.alias("high"))
    found = save(blocks.fill(asking, near, True, positives, [0.5])
                 .select("anchor_id", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"),
                         F.col("score").alias("positive_score")), "positives")
    low, high = band
    bands = found.select("anchor_id", "window", F.col("positive_score").alias("top"),
                         F.expr(f"-((-{int(low)} * positive_score) div 100)").alias("bottom"),
                         F.expr(f"({int(high)} * positive_score) div 100").alias("high"))
    # Whole-number division cuts towards zero: the lower end of a band has to be rounded up.
    bands = bands.withColumn("bottom", F.expr(f"bottom + cast(bottom * 100 < {int(low)} * top as int)"))
    hits = blocks.fill(asking, bands, False, negatives, [0.75 * high / 100])
    return hits.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
