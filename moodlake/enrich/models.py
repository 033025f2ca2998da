"""Model calls as Arrow-batched Python functions over DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from pyspark.sql import SparkSession

from moodlake.enrich.policy import call_model
from moodlake.session import ship_package

# Attributes asked of the face service: those of the flat face tables, and all that board cameras store.
FACE_ATTRIBUTES = ("age", "gender", "smile", "facialHair", "glasses", "emotion")
ALL_FACE_ATTRIBUTES = FACE_ATTRIBUTES + ("headPose", "hair", "makeup", "occlusion", "blur", "exposure", "noise")

# Chat settings of the storyteller model.
STORY_SETTINGS = {"temperature": 0.7, "max_tokens": 800, "top_p": 0.95,
                  "frequency_penalty": 0, "presence_penalty": 0, "stop": None}


def transcribe_audio(content: Column, backend: Callable[[], Callable], language: str = "en") -> Column:
    """Speech-to-text of audio bytes; one call per non-empty value.

    ``backend()`` returns ``client(audio: bytes, language: str) -> str``.
    The function is marked non-deterministic so the optimizer never
    evaluates it twice for one row.
    """
    ship_package(SparkSession.getActiveSession())

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        client = backend()
        for batch in batches:
            yield batch.map(lambda b: None if b is None or len(b) == 0
                            else call_model(client, bytes(b), language))

    udf = F.pandas_udf(run, StringType()).asNondeterministic()
    return udf(content)


def generate_story(messages: Column, backend: Callable[[], Callable], settings: dict | None = None) -> Column:
    """The model's first reply to a chat (array of role/content structs), white space stripped.

    ``backend()`` returns ``client(messages: list[dict], **settings) -> str``.
    """
    params = dict(STORY_SETTINGS if settings is None else settings)
    ship_package(SparkSession.getActiveSession())

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        client = backend()
        for batch in batches:
            def one(chat):
                if chat is None:
                    return None
                msgs = [{"role": m["role"], "content": m["content"]} for m in chat]
                reply = call_model(client, msgs, **params)
                return None if reply is None else reply.strip()
            yield batch.map(one)

    udf = F.pandas_udf(run, StringType()).asNondeterministic()
    return udf(messages)


def detect_faces(df: DataFrame, image: str, backend: Callable[[], Callable],
                 attributes: tuple[str, ...] = FACE_ATTRIBUTES,
                 response_col: str = "response", time_col: str = "api_response_timestamp") -> DataFrame:
    """Send each image to a face-analysis model; adds the raw JSON response and its time.

    ``backend()`` returns ``client(image, attributes) -> str`` (the service's
    JSON text); ``image`` is bytes, or text if the column holds web addresses. The response time is read after each call and
    rounded to the second. One client per partition, Arrow batches in and out.
    """
    import time as _time

    ship_package(df.sparkSession)
    out_schema = StructType(list(df.schema.fields) + [StructField(response_col, StringType()),
                                                      StructField(time_col, TimestampType())])

    def run(batches):
        client = backend()
        for pdf in batches:
            responses, times = [], []
            for img in pdf[image]:
                if img is None or len(img) == 0:
                    responses.append(None)
                    times.append(None)
                    continue
                responses.append(call_model(client, img if isinstance(img, str) else bytes(img), attributes))
                times.append(pd.Timestamp(round(_time.time()), unit="s", tz="UTC"))
            pdf = pdf.copy()
            pdf[response_col] = responses
            pdf[time_col] = pd.to_datetime(pd.Series(times, dtype="object"), utc=True)
            yield pdf

    return df.mapInPandas(run, out_schema)
