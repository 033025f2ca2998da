"""A store of model answers by content, so that no content is paid for twice."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.enrich.policy import call_model
from moodlake.session import ship_package
from moodlake.storage import exists, list_names

ANSWER = "model string, content_digest string, calls bigint, answer string"


@dataclass
class AnswerStore:
    """The answers kept under ``root``, each part of them complete or not there at all."""

    spark: SparkSession
    root: str

    def answers(self) -> DataFrame:
        """``model``, ``content_digest``, ``calls`` made for it and ``answer``, null where the model rejected the content."""
        parts = [f"{self.root}/{p}" for p in list_names(self.root) if exists(f"{self.root}/{p}/_SUCCESS")]
        return self.spark.read.schema(ANSWER).parquet(*parts) if parts else self.spark.createDataFrame([], ANSWER)

    def ask(self, files: DataFrame, model: str, backend: Callable[[], Callable], argument: object, parts: int = 4) -> None:
        """Ask the model for every non-empty ``content`` of ``files`` that has no answer yet, equal bytes once.

        ``backend()`` returns ``client(content, argument) -> str``. A rejection
        is an answer too; any other error fails the run. Answers are stored in
        ``parts``, dealt by digest: a run that is broken off keeps the finished
        ones. Each part reads the input again, so new contents that are few need only one.
        """
        ship_package(self.spark)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = backend()
            for batch in batches:
                rows = []
                for digest, content in zip(batch.column("content_digest").to_pylist(), batch.column("content").to_pylist()):
                    requests = []

                    def counted(*args, requests=requests):
                        requests.append(1)
                        return client(*args)

                    answer = call_model(counted, content, argument)
                    rows.append({"model": model, "content_digest": digest, "calls": len(requests), "answer": answer})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("model", pa.string()), ("content_digest", pa.string()),
                                                                  ("calls", pa.int64()), ("answer", pa.string())]))

        known = self.answers().where(F.col("model") == model).select("content_digest")
        contents = files.where(F.length("content") > 0).select(F.sha2("content", 256).alias("content_digest"), "content")
        for part in range(parts):
            mine = contents.where(F.pmod(F.xxhash64("content_digest"), F.lit(parts)) == part)
            new = mine.join(known, "content_digest", "left_anti").dropDuplicates(["content_digest"])
            new.mapInArrow(run, ANSWER).write.parquet(f"{self.root}/{uuid.uuid4().hex}")

    def report(self, files: DataFrame, model: str) -> DataFrame:
        """The answers of ``model``, each with the number of different paths in ``files`` that hold its content."""
        paths = files.groupBy(F.sha2("content", 256).alias("content_digest")).agg(F.countDistinct("path").alias("files"))
        return (self.answers().where(F.col("model") == model).join(paths, "content_digest")
                .select("model", "content_digest", "files", "calls", "answer"))
