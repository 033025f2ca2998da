"""Documents that contain benchmark items: rare shared shingles find the places, an exact comparison decides.

A window as similar as asked for lacks at most a fifth of an item's shingles. So
it holds at least one of any fifth and one more, and the rarest in the corpus
are taken: a phrase that many items and documents share leads nowhere.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.llm.common import let, read_documents, save
from moodlake.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Benchmark shingles are sent to every executor up to this many (8 bytes each and some), else joined by shuffle.
BROADCAST_ROWS = 2_000_000
#: Places are counted in this many parts of an item's length, so that one window frame fits items of any length.
PARTS = 2**30


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(length: int, words: Column) -> Column:
    """Hash of every run of ``length`` words, in order."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(0), F.size(words) - length), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])))


def _shared(hits: Column) -> Column:
    """How many shingles a window shares with an item, each at most as often as the item has it."""
    return F.aggregate(F.array_distinct(hits), F.lit(0), lambda n, h: n + F.least(
        h["item_count"], F.size(F.filter(hits, lambda x: x["shingle"] == h["shingle"]))))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where ``documents`` hold a text of ``benchmark``: ``doc_id``, ``row_hash``, ``item_id``, ``start_word``,
    ``n_words`` and ``similarity`` of the best window for each document and item.

    A window has as many words as the item, or all of a shorter document. Its
    similarity is the number of five-word shingles it shares with the item over
    all shingles of both, each counted as often as it occurs; their order does
    not matter. Every window with a similarity of 0.8 or more is found. Items of
    two to four words are found where their words follow each other; a single word matches nothing.

    Null and empty texts match nothing; repeated documents or items give one
    match. Items without ``item_id`` are matched like any other, and texts that
    share an ``item_id`` each by themselves. Other columns are ignored.
    """
    items = (benchmark.select("item_id", _words(F.col("text")).alias("words")).where("size(words) > 1")
             .select("item_id", F.xxhash64("item_id", "words").alias("item"), F.size("words").alias("n_words"), "words").distinct())
    lengths = [r[0] for r in items.select(F.least("n_words", F.lit(SHINGLE_WORDS))).distinct().collect()] or [SHINGLE_WORDS]
    cut = F.coalesce(*[F.when(F.least("n_words", F.lit(SHINGLE_WORDS)) == k, _shingles(k, F.col("words"))) for k in lengths])
    held = save(items.select("item", "item_id", "n_words", F.size(cut).alias("item_size"), F.explode(cut).alias("shingle"))
                .groupBy("item", "item_id", "n_words", "item_size", "shingle").agg(F.count("*").cast("int").alias("item_count")),
                "benchmark-shingles")
    known = held.select("shingle").distinct()
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    texts = documents.select("doc_id", F.xxhash64("text").alias("row_hash"), "text")
    hits = None
    for k in lengths:
        some = (texts.select("doc_id", "row_hash", let(_words(F.col("text")), partial(_shingles, k)).alias("all"))
                .select("doc_id", "row_hash", F.size("all").alias("doc_size"), F.posexplode("all").alias("place", "shingle"))
                .join(known, "shingle"))
        hits = some if hits is None else hits.unionByName(some)
    hits = save(hits.distinct().withColumn("doc", F.xxhash64("doc_id", "row_hash")), "benchmark-hits")

    common = held.join(hits.groupBy("shingle").count(), "shingle", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    rarest = Window.partitionBy("item").orderBy("count", "shingle")
    # Shingles are taken until those taken occur in the item more often than a similar window may lack them.
    taken = F.sum("item_count").over(rarest.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("item_count")
    seeds = common.withColumn("taken", taken).where("taken <= item_size div 5").select("item", "shingle")
    pairs = hits.select("doc", "shingle").join(seeds, "shingle").select("doc", "item").distinct()

    both = hits.join(pairs, "doc").join(held, ["item", "shingle"])
    ahead = (Window.partitionBy("doc", "doc_id", "row_hash", "item").orderBy(F.expr(f"place * {PARTS}L div item_size"))
             .rangeBetween(0, PARTS - 2))
    # The best window can begin with a shared shingle, or is the last one of the document.
    near = both.withColumn("hits", F.collect_list(F.struct("shingle", "item_count")).over(ahead))
    size = F.least("item_size", "doc_size")
    near = near.where(F.size("hits") * (1 + MIN_SIMILARITY) >= MIN_SIMILARITY * (size + F.col("item_size")) - 1e-6)
    near = near.withColumn("shared", _shared(F.col("hits"))).select(
        "doc_id", "row_hash", "item", "item_id", F.least("place", F.col("doc_size") - size).alias("start_word"), "n_words",
        (F.col("shared") / (size + F.col("item_size") - F.col("shared"))).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("before"), "n_words")).alias("best")
    return (near.where(F.col("similarity") >= MIN_SIMILARITY).groupBy("doc_id", "row_hash", "item", "item_id").agg(best)
            .select("doc_id", "row_hash", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words",
                    "best.similarity"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, unchanged."""
    found = benchmark_matches(documents, benchmark).select(F.col("doc_id").alias("id"), "row_hash").distinct()
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    return rows.join(found, F.col("row.doc_id").eqNullSafe(found.id) & (F.xxhash64("row.text") == found.row_hash),
                     "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, place and similarity."""
    return benchmark_matches(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")).drop("row_hash")
