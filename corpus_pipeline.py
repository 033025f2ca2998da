"""The corpus pipeline: quality rules, line dedup, near-duplicate removal, benchmark decontamination and packing.

Each stage takes the documents the one before it kept. All but the last return
the columns of ``documents``; the last returns packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.llm.common import read_documents, save
from moodlake.llm.decontamination import drop_contaminated
from moodlake.llm.line_dedup import clean_repeated_lines
from moodlake.llm.packing import pack
from moodlake.llm.quality_rules import keep_good_documents
from moodlake.llm.simhash_dedup import drop_near_duplicates
from moodlake.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines repeated from earlier ones."""
    return clean_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences in batches of equal padded length."""
    return pack(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, each written out before the next reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
