"""Media re-encoding and local face-box detection with user-supplied codecs and detectors."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from moodlake.session import ship_package

# Box list returned by the detection function, parsed JVM-side.
BOXES_TYPE = "array<struct<x: int, y: int, w: int, h: int>>"
# Local cascade detector settings of the camera producers.
DETECTOR_SETTINGS = {"scale_factor": 1.2, "min_neighbors": 5, "min_size": (30, 30)}


def transcode_media(content: Column, codec: Callable[[], Callable[[bytes], bytes]]) -> Column:
    """Re-encode a binary column (for example MP3 → WAV) with ``codec()``, one instance per partition.

    Null input stays null; an empty input is passed to the codec like any other.
    """
    ship_package(SparkSession.getActiveSession())

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = codec()
        for batch in batches:
            yield batch.map(lambda b: None if b is None else encode(bytes(b)))

    # Marked non-deterministic so that a filter on the result does not run the codec again.
    return F.pandas_udf(run, BinaryType()).asNondeterministic()(content)


def detect_face_boxes(grey: Column, detector: Callable[[], Callable], settings: dict | None = None) -> Column:
    """Face boxes found by a local detector in a grey image, as ``array<struct<x, y, w, h>>``.

    ``detector()`` returns ``detect(grey: bytes, **settings) -> list[(x, y, w, h)]``;
    it is built once per partition, so a model file loads once per task.
    """
    params = dict(DETECTOR_SETTINGS if settings is None else settings)
    ship_package(SparkSession.getActiveSession())

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        detect = detector()
        for batch in batches:
            yield batch.map(lambda g: None if g is None else json.dumps(
                [dict(zip("xywh", map(int, box))) for box in detect(bytes(g), **params)]))

    found = F.pandas_udf(run, StringType()).asNondeterministic()(grey)
    return F.from_json(found, BOXES_TYPE)
