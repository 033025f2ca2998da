"""Operators over the nested face table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.faces import flat_face_columns, is_happy


def distinct_faces(faces: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per faceId; rows sharing a faceId are copies, so any survivor will do.

    With ``columns`` (names or expressions) only faceId and those are kept,
    and they are projected before the shuffle, so the scan reads just those
    nested leaves. A hash aggregate on faceId with map-side combine; faceIds
    are GUIDs, so the shuffle spreads evenly even when one capture second
    holds many faces.
    """
    if not columns:
        return faces.dropDuplicates(["faceId"])
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return faces.select(F.col("faceId"), *cols).dropDuplicates(["faceId"])


def flatten_faces(faces: DataFrame, keep: tuple[str, ...] = ("snapshot_timestamp",
                                                             "api_response_timestamp")) -> DataFrame:
    """The flat face columns: faceId, rectangle, attributes, then the ``keep`` columns."""
    return faces.select(F.col("faceId"), *flat_face_columns(), *[F.col(c) for c in keep])


def mood_leaves() -> list[Column]:
    """``happiness`` and ``sadness`` from the emotion struct (null when it is null)."""
    return [F.col("faceAttributes.emotion.happiness").alias("happiness"),
            F.col("faceAttributes.emotion.sadness").alias("sadness")]


def with_mood(faces: DataFrame) -> DataFrame:
    """Add a boolean ``happy`` from flat ``happiness`` and ``sadness`` columns."""
    return faces.withColumn("happy", is_happy(F.col("happiness"), F.col("sadness")))


def distinct_capture_faces(faces: DataFrame) -> DataFrame:
    """Distinct faces with a capture second, reduced to the columns mood reports need."""
    return distinct_faces(faces.where(F.col("snapshot_timestamp").isNotNull()), "snapshot_timestamp",
                          *mood_leaves())


def capture_moods(faces: DataFrame) -> DataFrame:
    """One row per capture second: faces, happy faces, mean happiness and the capture's label.

    Expects distinct faces with ``snapshot_timestamp``, ``happiness`` and
    ``sadness``. Grouping by capture second aggregates partially on the map
    side, so a hot second (a stuck camera clock) does not pile onto one task.
    """
    return (with_mood(faces.where(F.col("snapshot_timestamp").isNotNull()))
            .groupBy("snapshot_timestamp")
            .agg(F.count(F.lit(1)).alias("faces"),
                 F.count_if(F.col("happy")).alias("happy"),
                 F.avg("happiness").alias("mean_happiness"))
            .withColumn("capture_mood",
                        F.when(F.col("happy") * 2 >= F.col("faces"), F.lit("happy")).otherwise(F.lit("sad"))))
