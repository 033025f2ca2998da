"""Streams over tables stored as one file or as a folder of files, and response texts that hold more than one value."""

from pyspark.sql import functions as F

from moodlake.functions.jsontext import malformed_reason
from moodlake.sources.tables import stream_table


def follow(spark, folder, name, out):
    query = (stream_table(spark, folder, name).writeStream.format("parquet").option("checkpointLocation", f"{out}/progress")
             .option("path", f"{out}/rows").trigger(availableNow=True).start())
    query.awaitTermination()
    return sorted(r.id for r in spark.read.parquet(f"{out}/rows").collect())


def test_stream_follows_a_folder_table(spark, tmp_path):
    table = f"{tmp_path}/uploads.parquet"
    spark.range(10).repartition(3).write.parquet(table)
    spark.range(90, 95).write.parquet(f"{tmp_path}/other.parquet")
    assert follow(spark, str(tmp_path), "uploads", f"{tmp_path}/out") == list(range(10))
    spark.range(10, 12).write.mode("append").parquet(table)
    assert follow(spark, str(tmp_path), "uploads", f"{tmp_path}/out") == list(range(12))


def test_stream_follows_a_single_file_table(spark, tmp_path):
    spark.range(4).toPandas().to_parquet(f"{tmp_path}/uploads.parquet")
    assert follow(spark, str(tmp_path), "uploads", f"{tmp_path}/out") == [0, 1, 2, 3]


def test_text_after_the_array_is_malformed(spark):
    texts = ['[{"a": 1}]', "[]", "[1][2]", "[1], [2]", "[1] junk ]", "[1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(malformed_reason(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, None] + ["invalid_json"] * 4
