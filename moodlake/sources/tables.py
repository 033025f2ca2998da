"""Tables stored as Parquet under a data folder, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Current contents of table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Selecting columns afterwards prunes the Parquet scan; filters are pushed down.
    """
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the Parquet files of table ``name`` as they are added to ``data_dir``.

    The table may be one file or a folder of files. The schema is fixed before
    the stream starts (read from the table when not given).
    """
    if schema is None:
        schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream does not accept one file as its path, but it does accept a pattern that matches one.
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a Parquet table folder (for example a stream-written table) as rows arrive."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_scan(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a catalog table (``db.table``) or of a table folder."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def table_stream_scan(spark: SparkSession, name_or_path: str, schema: StructType | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Follow the rows appended to a catalog table or a table folder written by a stream."""
    if "/" in name_or_path or ":" in name_or_path:
        if schema is None:
            schema = spark.read.format(fmt).load(name_or_path).schema
        return spark.readStream.schema(schema).format(fmt).load(name_or_path)
    return spark.readStream.table(name_or_path)
