"""Repeated lines removed by overlapping three-line windows, over the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.common import let, read_documents, save

WINDOW_LINES = 3
_LAST = 2**63 - 1


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lines_with_words(lines: Column) -> Column:
    """Position and trimmed text of every line that is not blank."""
    trimmed = F.transform(lines, lambda line, i: F.struct(i.alias("i"), F.trim(line).alias("line")))
    return F.filter(trimmed, lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))


def _identified(documents: DataFrame) -> DataFrame:
    """The row as a struct, with the two columns that identify and order it."""
    return documents.select(F.struct(*documents.columns).alias("row"),
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
                            F.xxhash64("text").alias("row_hash"))


def _windows(rows: DataFrame) -> DataFrame:
    """One row per window of consecutive non-blank lines: a 128-bit hash and where the window starts."""
    def hashes(lines: Column) -> Column:
        def one(i: Column) -> Column:
            own = [F.get(lines, i + k)["line"] for k in range(WINDOW_LINES)]
            return F.struct(F.xxhash64(*own).alias("h1"), F.xxhash64(F.lit(1), *own).alias("h2"), i.alias("at"))
        return F.when(F.size(lines) >= WINDOW_LINES,
                      F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES), one))

    found = rows.select("id", "row_hash", F.explode(let(_lines_with_words(_lines(F.col("row.text"))), hashes)).alias("w"))
    return found.select("id", "row_hash", "w.*")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Remove lines that lie in a three-line window seen earlier in the corpus.

    Returns the input row as struct ``row``, with ``text`` (what is left),
    ``n_lines`` and ``n_removed``. Windows are three consecutive lines, blank
    lines and outer spaces aside. Of equal windows the first stays, by
    ``doc_id`` and place in the text; the lines covered by any later one go.
    Texts under three lines are never changed, null text stays null, rows
    without ``doc_id`` come last in the order, and rows repeated as a whole
    count as one document. A text that loses nothing is returned as it is.
    """
    rows = _identified(documents)
    windows = save(_windows(rows), "line-windows")
    place = F.struct("id", "row_hash", "at")
    first = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first <> last").select("h1", "h2", "first"))
    later = (windows.join(first, ["h1", "h2"]).where(place != F.col("first"))
             .groupBy("id", "row_hash").agg(F.collect_set("at").alias("starts")))

    def covered(words: Column, starts: Column) -> Column:
        own = F.transform(starts, lambda at: F.transform(F.sequence(at, at + WINDOW_LINES - 1), lambda k: F.get(words, k)["i"]))
        return F.sort_array(F.array_distinct(F.flatten(own)))

    def cleaned(lines: Column, gone: Column) -> Column:
        # The lines left are those between one removed line and the next.
        edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
        left = let(edges, lambda e: F.flatten(F.transform(F.slice(e, 1, F.size(e) - 1), lambda at, i: F.slice(
            lines, at + 2, F.get(e, i + 1) - at - 1))))
        return F.struct(F.array_join(left, "\n").alias("text"), F.size(gone).alias("n_removed"))

    edit = let(_lines(F.col("row.text")), lambda lines: let(_lines_with_words(lines), lambda words: let(
        covered(words, F.col("starts")), lambda gone: cleaned(lines, gone))))
    marked = rows.join(later, ["id", "row_hash"], "left").withColumn("edit", F.when(F.col("starts").isNotNull(), edit))
    return marked.select("row", F.when(F.col("edit").isNull(), F.col("row.text")).otherwise(F.col("edit.text")).alias("text"),
                         F.when(F.col("row.text").isNull(), 0).otherwise(F.size(_lines(F.col("row.text")))).alias("n_lines"),
                         F.coalesce("edit.n_removed", F.lit(0)).alias("n_removed"))


def clean_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated lines; a document of which no word is left goes."""
    cleaned = drop_repeated_lines(documents).where(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.select(*[F.col("text") if c == "text" else F.char_length("text").cast("long").alias(c) if c == "n_chars"
                            else F.col("row")[c].alias(c) for c in documents.columns])


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated lines removed, and how many went."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select("row.doc_id", "text", "n_lines", "n_removed")
