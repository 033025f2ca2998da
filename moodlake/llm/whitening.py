"""Whitened embeddings: projections on the leading components of their covariance, scaled to unit variance.

The covariance is never formed. Its products with blocks of vectors are summed
by Spark over packed rows, each centred with exact integers before anything is
multiplied, and an eigenvalue solver on the driver works with these products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.common import save
from moodlake.llm.eigen import leading_eigenpairs
from moodlake.session import ship_package
from moodlake.sources.tables import read_table

PACKED_ROWS = 4096
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose ``vector`` is not null and holds only finite numbers."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return rows.where(F.col(vector).isNotNull() & F.forall(vector, finite))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _pack(size: int):
    """Rows packed into matrices, so that later passes read few large values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, size)
            parts = [x[i:i + PACKED_ROWS].astype("<i8").tobytes() for i in range(0, len(x), PACKED_ROWS)]
            yield pa.RecordBatch.from_pydict({"x": pa.array(parts, pa.binary())})

    return run


def _total(packed: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all packed matrices of ``part(matrix)``; the driver gets one row per cell of the sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column("x"):
                value = part(np.frombuffer(x.as_py(), "<i8").reshape(-1, size))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = packed.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(cells)])


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Every row's coordinates on the leading ``components`` of the covariance of all rows.

    ``vectors`` has ``vec_id`` and ``embedding``; each entry ``c`` counts as the
    whole number ``x = floor(scale * c) + offset``. One row per vector and
    component: ``n`` vectors in all; ``deviation``, the exact sum over dimensions
    of ``(n * x - S)**2`` with ``S`` the sums over all vectors (null if too large
    for a long); ``whitened``; ``explained``, the component's share of the
    variance; and ``identity_error``, the largest distance of the covariance of
    ``whitened`` from the identity.

    Vectors that are null or hold null or non-finite entries take no part, nor
    do those of another length than most (the longer of equally frequent ones).
    Repeated rows each count. Components without variance are left out, so equal
    vectors, a single one or an empty table give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    rows = save(finite_vectors(vectors.select("vec_id", "embedding"), "embedding").select(F.col("vec_id").cast("long"), x.alias("x")),
                "whole-vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not lengths or not lengths["size"]:
        return spark.createDataFrame([], RESULT)
    size, n = lengths["size"], lengths["count"]
    rows = rows.where(F.size("x") == size)
    packed = save(rows.select("x").mapInArrow(_pack(size), "x binary"), "packed-vectors")
    sums = _total(packed, size, lambda m: m.sum(0), "long")

    def centred(m: np.ndarray) -> np.ndarray:
        return (m * n - sums) / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(m: np.ndarray) -> np.ndarray:
            c = centred(m)
            return c.T @ (c @ block) / n

        return _total(packed, size, part, "double").reshape(block.shape) if block.size else block

    variance = float(_total(packed, size, lambda m: np.atleast_1d((centred(m) ** 2).sum() / n), "double")[0])
    if variance == 0:
        return spark.createDataFrame([], RESULT)
    values, axes = leading_eigenpairs(product, size, components)
    real = values > 1e-13 * values[0]
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    k = len(values)

    def moments(m: np.ndarray) -> np.ndarray:
        z = centred(m) @ axes
        return np.vstack((z.sum(0), z.T @ z)) / n

    found = _total(packed, size, moments, "double").reshape(k + 1, k)
    error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch, size) * n - sums
            ids = np.repeat(np.arange(len(apart)), k)
            if float(np.abs(apart).max(initial=0)) ** 2 * size < 2**62:
                deviation = pa.array((apart**2).sum(1))
            else:
                exact = [sum(v * v for v in row) for row in apart.tolist()]
                deviation = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(ids)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(apart))),
                pa.array(np.full(len(ids), n)), deviation.take(pa.array(ids)), pa.array((apart / n @ axes).ravel()),
                pa.array(np.tile(values / variance, len(apart))), pa.array(np.full(len(ids), error))],
                [c.split()[0] for c in RESULT.split(", ")])

    return rows.mapInArrow(project, RESULT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened coordinates of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
