"""Face columns: flattening nested attributes and labelling mood."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.schemas import EMOTIONS, FACIAL_HAIR, RECTANGLE

# Age bands of the demographic report: (label, inclusive lower bound).
AGE_BANDS = [("0-17", 0), ("18-24", 18), ("25-34", 25), ("35-44", 35),
             ("45-54", 45), ("55-64", 55), ("65+", 65)]


def flat_face_columns(rect: str = "faceRectangle", attrs: str = "faceAttributes") -> list[Column]:
    """Leaf columns of a nested face, in table order; a null struct gives null leaves."""
    cols = [F.col(f"{rect}.{n}").alias(n) for n in RECTANGLE]
    cols.append(F.col(f"{attrs}.age").alias("age"))
    cols += [F.col(f"{attrs}.emotion.{e}").alias(e) for e in EMOTIONS]
    cols += [F.col(f"{attrs}.facialHair.{h}").alias(h) for h in FACIAL_HAIR]
    cols += [F.col(f"{attrs}.{n}").alias(n) for n in ("gender", "glasses", "smile")]
    return cols


def attribute_columns(attrs: str = "faceAttributes") -> list[Column]:
    """The 15 attribute leaves: age, eight emotions, facial hair, gender, glasses, smile."""
    return flat_face_columns(attrs=attrs)[len(RECTANGLE):]


def leading_emotion(happiness: Column, sadness: Column) -> Column:
    """'happy' when happiness equals the greater of the two scores, else 'sad'.

    ``greatest`` skips nulls, so a null sadness leaves happiness the greater
    (happy), a null happiness never compares equal (sad), and a tie is happy.
    """
    return F.when(happiness == F.greatest(happiness, sadness), F.lit("happy")).otherwise(F.lit("sad"))


def is_happy(happiness: Column, sadness: Column) -> Column:
    """True for faces :func:`leading_emotion` labels happy, never null."""
    return F.coalesce(happiness == F.greatest(happiness, sadness), F.lit(False))


def dominant_emotion(emotion: str = "faceAttributes.emotion") -> tuple[Column, Column]:
    """Name and score of the strongest non-null emotion; ties go to the earliest listed."""
    scores = [F.col(f"{emotion}.{e}") for e in EMOTIONS]
    top = F.greatest(*scores)
    name = None
    for e, s in zip(EMOTIONS, scores):
        name = (F.when(s == top, F.lit(e)) if name is None else name.when(s == top, F.lit(e)))
    return name, top


def age_band(age: Column) -> Column:
    """Age band label, lower bounds inclusive; null for a null age."""
    band = None
    for label, low in reversed(AGE_BANDS):
        cond = age >= low
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return band
