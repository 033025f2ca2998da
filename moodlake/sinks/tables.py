"""Table writes that stay correct under retries: keyed upserts and partition-scoped overwrites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.session import materialize
from moodlake.storage import has_data_files


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions ``df`` holds; other partitions of the table stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def upsert_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str, order_col: str,
                  buckets: int = 64, partition: Column | None = None, partition_col: str = "bucket") -> None:
    """Merge ``batch`` into the Parquet table at ``path`` keyed by ``key``.

    Per key the row with the greatest ``order_col`` wins (ties broken by the
    whole row, so the result does not depend on batch order), which makes
    re-applying a batch a no-op. Only touched partitions are read, merged and
    rewritten:

    * by default the table is hash-partitioned by key into ``buckets``
      folders, so a key always lives in one known folder;
    * with ``partition`` (for example the capture date) a batch of recent
      rows touches few folders; the folders already holding the batch's keys
      are found by a semi join that reads only the key and partition columns,
      so a key whose partition changes is still merged exactly (it stays in
      the partition it was first stored in).

    When existing rows are merged, the result is checkpointed to the shared
    checkpoint folder first, because it is read from the folders it replaces.
    """
    cols = list(batch.columns)
    rest = [c for c in cols if c != order_col]
    part = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int") if partition is None else partition
    incoming = batch.select(*cols, part.alias(partition_col))
    touched = {r[0] for r in incoming.select(partition_col).distinct().collect()}
    exists = has_data_files(path)
    if exists and partition is not None:
        stored = spark.read.parquet(path).select(key, partition_col)
        holding = stored.join(incoming.select(key).distinct(), key, "left_semi").select(partition_col).distinct()
        touched |= {r[0] for r in holding.collect()}
    merged = incoming.withColumn("_stored", F.lit(False))
    reads_target = exists and bool(touched)
    if reads_target:
        values = [v for v in touched if v is not None]
        cond = F.col(partition_col).isin(values) if values else F.lit(False)
        if None in touched:
            cond = cond | F.col(partition_col).isNull()
        current = spark.read.parquet(path).where(cond).select(*cols, partition_col)
        merged = current.withColumn("_stored", F.lit(True)).unionByName(merged)
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("w")
    # A key stays in the partition it was first stored in, so no partition is left holding a stale copy.
    stored_part = F.max(F.when(F.col("_stored"), F.col(partition_col))).alias("_stored_part")
    stored_any = F.max(F.col("_stored")).alias("_was_stored")
    new_part = F.max(F.when(~F.col("_stored"), F.col(partition_col))).alias("_new_part")
    winners = (merged.groupBy(key).agg(best, stored_part, stored_any, new_part)
               .select(*[F.col(f"w.{c}").alias(c) if c != key else F.col(key) for c in cols],
                       F.when(F.col("_was_stored"), F.col("_stored_part")).otherwise(F.col("_new_part"))
                       .alias(partition_col)))
    overwrite_partitions(materialize(winners) if reads_target else winners, path, [partition_col])


def read_upserted(spark: SparkSession, path: str, partition_col: str = "bucket") -> DataFrame:
    """Current rows of a table written by :func:`upsert_by_key`."""
    return spark.read.parquet(path).drop(partition_col)


def append_batch(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Append a batch to a table folder (a path) or a catalog table (``db.table``)."""
    if "/" in target or ":" in target:
        df.write.mode("append").format(fmt).save(target)
    else:
        df.write.mode("append").format(fmt).saveAsTable(target)


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``batch_id=<id>``; a replay of the batch replaces its rows."""
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])
