"""Running totals over an ordered key without funnelling every row into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.session import materialize


def running_totals(df: DataFrame, order_col: str, bucket_col: str, sums: list[str],
                   seq_name: str | None = None, prefix: str = "total_") -> DataFrame:
    """Cumulative count and sums of ``df`` in ``order_col`` order.

    ``bucket_col`` groups consecutive keys (for example the UTC day of a
    round) so each window partition is bounded by the bucket width; a table
    of one row per bucket carries the totals of earlier buckets. The carry
    table is bounded by the number of buckets, not by the data volume.
    ``df`` (already reduced, for example one row per round) is materialized
    once, so its input is not scanned again for the carry table.
    """
    df = materialize(df)
    w = Window.partitionBy(bucket_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    out = df
    if seq_name:
        out = out.withColumn("_seq_in", F.count(F.lit(1)).over(w))
    for c in sums:
        out = out.withColumn(f"_in_{c}", F.sum(c).over(w))
    per_bucket = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(f"_b_{c}") for c in sums]
    prior = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    buckets = df.groupBy(bucket_col).agg(*per_bucket)
    carry = buckets.select(bucket_col,
                           F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_carry_n"),
                           *[F.coalesce(F.sum(f"_b_{c}").over(prior), F.lit(0)).alias(f"_carry_{c}")
                             for c in sums])
    out = out.join(carry, bucket_col)
    if seq_name:
        out = out.withColumn(seq_name, (F.col("_seq_in") + F.col("_carry_n")).cast("long"))
    for c in sums:
        out = out.withColumn(f"{prefix}{c}", (F.col(f"_in_{c}") + F.col(f"_carry_{c}")).cast("long"))
    return out.drop(*[c for c in out.columns if c.startswith("_")])
