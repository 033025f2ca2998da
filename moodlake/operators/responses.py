"""Operators over landed face-response objects (one JSON array per capture)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.faces import flat_face_columns
from moodlake.functions.jsontext import array_length, clean_text, element_texts, malformed_reason, parse_faces
from moodlake.schemas import EMOTIONS



def response_files(uploads: DataFrame, *columns: str | Column, dedupe: bool = True) -> DataFrame:
    """Landed response objects with cleaned text, element count and malformation reason.

    Adds ``clean``, ``elements`` (null unless the text is a JSON array) and
    ``reason``, plus any extra ``columns``. Identical listings count once;
    the dedup keys on a digest of the text, with parsing done before the shuffle.
    """
    clean = clean_text(F.col("value"))
    df = uploads.select("path", "modificationTime", "length", "value",
                        F.sha2(F.col("value"), 256).alias("_digest"),
                        clean.alias("clean"))
    df = df.select("*", array_length(F.col("clean")).alias("elements"),
                   malformed_reason(F.col("clean")).alias("reason"), *columns)
    if dedupe:
        df = df.dropDuplicates(["path", "modificationTime", "length", "_digest"])
    return df.drop("_digest")


def response_faces(files: DataFrame, keep: tuple[str, ...] = ("path", "modificationTime")) -> DataFrame:
    """One row per element of each well-formed response, with ``keep`` columns and a ``face`` struct."""
    parsed = files.where(F.col("elements") > 0).select(*keep, F.explode(parse_faces(F.col("clean"))).alias("face"))
    return parsed


def response_elements(files: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``position`` and JSON text ``element`` of every element of well-formed responses.

    ``element`` is null for anything but an object, a text that holds JSON included.
    """
    return files.where("elements > 0").select(*columns, F.posexplode(element_texts(F.col("clean"))).alias("position", "element"))


def bronze_columns(face: str = "face", load_time: Column | None = None) -> list[Column]:
    """Bronze emotion columns of a parsed face element; ``load_time`` defaults to the processing time."""
    a = f"{face}.faceAttributes"
    cols = [F.col(f"{face}.faceId").alias("faceId"), F.col(f"{a}.age").alias("age")]
    cols += [F.col(f"{a}.emotion.{e}").alias(e) for e in EMOTIONS]
    cols += [F.col(f"{a}.gender").alias("gender"), F.col(f"{face}.capturetime").alias("capturetime"),
             (F.current_timestamp() if load_time is None else load_time).alias("load_time")]
    return cols


def bronze_rows(files: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Bronze rows (13 columns) of well-formed response files."""
    return response_faces(files, keep=()).select(*bronze_columns(load_time=load_time))


def parsed_face_columns(face: str = "face") -> list[Column]:
    """faceId, rectangle, attributes and ``capturetime`` text of a parsed element."""
    return ([F.col(f"{face}.faceId").alias("faceId")]
            + flat_face_columns(rect=f"{face}.faceRectangle", attrs=f"{face}.faceAttributes")
            + [F.col(f"{face}.capturetime").alias("capturetime")])
