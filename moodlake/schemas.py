"""Declared schemas of the landed objects and of every table the jobs write.

Face fields are declared once here instead of being inferred per file, so a
stream's schema is fixed before it starts and every job reads the same types.
"""

from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)

# The eight emotion scores of a face, in the order the face service lists them.
EMOTIONS = ["anger", "contempt", "disgust", "fear", "happiness", "neutral", "sadness", "surprise"]
# Facial-hair scores.
FACIAL_HAIR = ["beard", "moustache", "sideburns"]
# Face box fields.
RECTANGLE = ["height", "left", "top", "width"]


def _doubles(names):
    return [StructField(n, DoubleType()) for n in names]


RECTANGLE_TYPE = StructType([StructField(n, LongType()) for n in RECTANGLE])
EMOTION_TYPE = StructType(_doubles(EMOTIONS))
FACIAL_HAIR_TYPE = StructType(_doubles(FACIAL_HAIR))
ATTRIBUTES_TYPE = StructType([
    StructField("age", DoubleType()),
    StructField("emotion", EMOTION_TYPE),
    StructField("facialHair", FACIAL_HAIR_TYPE),
    StructField("gender", StringType()),
    StructField("glasses", StringType()),
    StructField("smile", DoubleType()),
])

# One element of a face-service response as producers upload it.
FACE_ELEMENT = StructType([
    StructField("faceId", StringType()),
    StructField("faceRectangle", RECTANGLE_TYPE),
    StructField("faceAttributes", ATTRIBUTES_TYPE),
    StructField("capturetime", StringType()),
])
FACE_RESPONSE = ArrayType(FACE_ELEMENT)

# Nested face table: one row per face with capture and response time.
NESTED_FACES = StructType([
    StructField("faceId", StringType()),
    StructField("faceRectangle", RECTANGLE_TYPE),
    StructField("faceAttributes", ATTRIBUTES_TYPE),
    StructField("snapshot_timestamp", TimestampType()),
    StructField("api_response_timestamp", TimestampType()),
])

# A landed binary object (frame image or radio audio) as a file source lists it.
BINARY_FILE = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

# A landed face-response object with its text.
JSON_OBJECT = StructType([
    StructField("path", StringType()),
    StructField("modificationTime", TimestampType()),
    StructField("length", LongType()),
    StructField("value", StringType()),
])

# Flat face columns without load time (22 columns).
FLAT_FACE_COLUMNS = (["faceId"] + RECTANGLE + ["age"] + EMOTIONS + FACIAL_HAIR
                     + ["gender", "glasses", "smile", "snapshot_timestamp", "api_response_timestamp"])

# Bronze emotion columns (13 columns).
BRONZE_COLUMNS = ["faceId", "age"] + EMOTIONS + ["gender", "capturetime", "load_time"]

# DDL of the tables the jobs create; the format is chosen at creation time.
TABLE_DDL = {
    "raw_captures": "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
    "faces_nested": ("faceId STRING, faceRectangle STRUCT<height: BIGINT, left: BIGINT, top: BIGINT, "
                     "width: BIGINT>, faceAttributes STRUCT<age: DOUBLE, emotion: STRUCT<"
                     + ", ".join(f"{e}: DOUBLE" for e in EMOTIONS)
                     + ">, facialHair: STRUCT<" + ", ".join(f"{h}: DOUBLE" for h in FACIAL_HAIR)
                     + ">, gender: STRING, glasses: STRING, smile: DOUBLE>, "
                     "snapshot_timestamp TIMESTAMP, api_response_timestamp TIMESTAMP"),
    "faces_flat": ("faceId STRING, height BIGINT, left BIGINT, top BIGINT, width BIGINT, age DOUBLE, "
                   + ", ".join(f"{e} DOUBLE" for e in EMOTIONS + FACIAL_HAIR)
                   + ", gender STRING, glasses STRING, smile DOUBLE, snapshot_timestamp TIMESTAMP, "
                   "api_response_timestamp TIMESTAMP, load_time TIMESTAMP"),
    "bronze_emotions": ("faceId STRING, age DOUBLE, " + ", ".join(f"{e} DOUBLE" for e in EMOTIONS)
                        + ", gender STRING, capturetime STRING, load_time TIMESTAMP"),
    "silver_stories": ("faceId STRING, age DOUBLE, " + ", ".join(f"{e} DOUBLE" for e in EMOTIONS)
                       + ", gender STRING, capturetime STRING, load_time TIMESTAMP, "
                       "leading_emotion STRING, transcription STRING"),
    "radio_transcripts": ("source_file STRING, src_data_create_time TIMESTAMP, "
                          "bronze_create_time TIMESTAMP, content BINARY, transcription STRING"),
}
