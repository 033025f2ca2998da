"""Jobs across the camera tables: capture pairs, one face table for both routes, full attributes, erasure, analysis by address."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.enrich.models import detect_faces
from moodlake.functions.faces import flat_face_columns
from moodlake.functions.jsontext import STRICT_JSON, array_length, clean_text
from moodlake.functions.paths import FRAME_LANDING_ROOT, name_epoch, name_snapshot_time, object_key
from moodlake.functions.timefns import any_epoch_to_timestamp, utc_hour
from moodlake.operators.responses import response_elements, response_files
from moodlake.plans.camera_jobs import nested_faces_from_responses
from moodlake.plans.response_reports import capture_stamp
from moodlake.schemas import ATTRIBUTES_TYPE, FACE_RESPONSE, RECTANGLE_TYPE
from moodlake.session import materialize, new_run_dir
from moodlake.sinks.tables import append_batch
from moodlake.sources.tables import read_table

CAPTURE_ROOT = "wasbs://captures@camlanding01.blob.example.net/"
FRAME_URL_BASE = "https://camlanding01.blob.example.net/frames/"

# --------------------------------------------------------------------------- image and response pairs


def image_key(path: Column, root: str = CAPTURE_ROOT) -> Column:
    """The capture key in the name of a camera image; null for any other object."""
    return F.nullif(F.regexp_extract(object_key(path, root), r"^picam_jpg/([0-9]{1,13})\.jpg\z", 1), F.lit(""))


def capture_pairs(objects: DataFrame, root: str = CAPTURE_ROOT) -> DataFrame:
    """Each camera image with the response uploaded directly before it, and every upload left without its other half.

    Besides the columns of ``capture_pairs_report`` a row has the paired
    response's JSON text ``answer`` and ``image``, whose fields order the images
    of a capture by upload and hold the ``digest`` of the image's bytes.

    Neighbours are found within each capture and upload hour, then across
    hours on one row an hour, so a camera with a stuck clock, whose uploads all
    share one capture second, is spread over tasks. Image bytes are not moved.
    """
    key = object_key(F.col("path"), root)
    response = F.nullif(F.regexp_extract(key, r"^face_api_json/([0-9]{1,13})\.json\z", 1), F.lit(""))
    image = image_key(F.col("path"), root)
    is_image = image.isNotNull()
    text = F.make_valid_utf8(F.col("content").cast("string"))
    rows = (objects.select(F.coalesce(response, image).alias("capture_key"), "modificationTime", is_image.alias("is_image"),
                           "length", F.when(~is_image, F.col("content")).alias("answer"), F.sha2("content", 256).alias("digest"),
                           F.when(~is_image, array_length(clean_text(text))).cast("long").alias("faces"))
            .where("capture_key is not null").distinct())
    hour = utc_hour(F.col("modificationTime"))
    rows = rows.select("capture_key", hour.alias("hour"), F.struct("modificationTime", "is_image", "length", "answer", "digest", "faces").alias("u"))
    ends = rows.groupBy("capture_key", "hour").agg(F.min("u").alias("first"), F.max("u").alias("last"))
    hours = Window.partitionBy("capture_key").orderBy("hour")
    ends = ends.select("capture_key", "hour", F.lag("last").over(hours).alias("before"), F.lead("first").over(hours).alias("after"))
    within = Window.partitionBy("capture_key", "hour").orderBy("u")
    near = rows.select("*", F.lag("u").over(within).alias("previous"), F.lead("u").over(within).alias("next"))
    near = near.join(ends.withColumnRenamed("hour", "h"), (near.capture_key == ends.capture_key) & near.hour.eqNullSafe(F.col("h"))).select(
        near.capture_key, "u", F.coalesce("previous", "before").alias("previous"), F.coalesce("next", "after").alias("next"))
    answered = F.col("u.is_image") & ~F.coalesce("previous.is_image", F.lit(True))
    alone = ~F.col("u.is_image") & ~F.coalesce("next.is_image", F.lit(False))
    mine = F.when(answered, F.col("previous")).when(alone, F.col("u"))
    return near.where(F.col("u.is_image") | alone).select(
        "capture_key", mine["modificationTime"].alias("response_time"),
        F.when(F.col("u.is_image"), F.col("u.modificationTime")).alias("image_time"), mine["faces"].alias("faces"),
        F.when(answered, "paired").when(alone, "response_only").otherwise("image_only").alias("status"),
        F.when(answered, F.make_valid_utf8(mine["answer"].cast("string"))).alias("answer"),
        F.when(F.col("u.is_image"), F.struct("u.modificationTime", "u.length", "u.digest")).alias("image"))


def capture_pairs_report(objects: DataFrame, root: str = CAPTURE_ROOT) -> DataFrame:
    """Images and responses of each capture: key, both upload times, number of faces and which half is missing."""
    return capture_pairs(objects, root).drop("answer", "image")


def capture_image_response_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed images paired with the face responses of their captures; shows captures with a missing half."""
    return capture_pairs_report(read_table(spark, data_dir, "capture_objects"))


# --------------------------------------------------------------------------- faces of both routes


_LANDED_FACE = (f"faceId string, faceRectangle {RECTANGLE_TYPE.simpleString()}, "
                f"faceAttributes {ATTRIBUTES_TYPE.simpleString()}, capturetime variant")


def landed_faces(files: DataFrame) -> DataFrame:
    """Every element of the cameras' own responses, parsed as face ``f``; null where it is no object."""
    # Of two versions of a file with one time, the text decides which is first; others needn't carry theirs along.
    twice = files.groupBy("path", "modificationTime").count().where("count > 1").drop("count").withColumn("tie", F.lit(True))
    files = files.join(twice, ["path", "modificationTime"], "left").withColumn("tie", F.when(F.col("tie"), F.col("value")))
    return response_elements(files, "path", "modificationTime", "tie").withColumn("f", F.from_json("element", _LANDED_FACE))


def unified_faces_report(detections: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per faceId of the polled face table or, failing that, of the cameras' own responses (``landed_faces``).

    A face polled repeatedly counts with its first answer, a landed one with its first upload.
    """
    polled = detections.select(
        "faceId", F.struct(F.lit("polled").alias("source"), F.col("snapshot_timestamp").alias("captured_at"), *flat_face_columns()).alias("face"),
        F.struct(F.lit(0).alias("route"), F.col("api_response_timestamp").alias("time"), F.lit("").alias("path"),
                 F.lit("").alias("tie"), F.lit(0).alias("position")).alias("rank"))
    landed = landed.select(
        "f.faceId", F.struct(F.lit("landed").alias("source"), capture_stamp(F.col("f.capturetime"), F.col("path")).alias("captured_at"),
                             *flat_face_columns(rect="f.faceRectangle", attrs="f.faceAttributes")).alias("face"),
        F.struct(F.lit(1).alias("route"), F.col("modificationTime").alias("time"), "path", "tie", "position").alias("rank"))
    return (polled.unionByName(landed).where("faceId is not null").groupBy("faceId").agg(F.min_by("face", "rank").alias("face"))
            .select("faceId", "face.*"))


def unified_faces_job(detections: DataFrame, uploads: DataFrame, run: str) -> DataFrame:
    """``unified_faces_report``, with what gives no face set aside.

    Unreadable files go to ``<run>/quarantine/files``, elements without a
    faceId to ``<run>/quarantine/elements``, with their file and position.
    """
    files = response_files(uploads)
    landed = landed_faces(files)
    files.where("reason is not null").select("path", "modificationTime", "length", "reason").write.parquet(f"{run}/quarantine/files")
    landed.where("f.faceId is null").select("path", "modificationTime", "position", "element").write.parquet(f"{run}/quarantine/elements")
    return unified_faces_report(detections, landed)


def unified_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces of the polling table and of the cameras' responses in one table."""
    return unified_faces_job(read_table(spark, data_dir, "face_detections"), read_table(spark, data_dir, "face_json_uploads"),
                             new_run_dir(spark, "unified_faces"))


# --------------------------------------------------------------------------- all attributes


# Attribute groups beyond the flat face tables: field in the response, its type there, and column name here.
ATTRIBUTE_GROUPS = {
    "headPose": [("pitch", "double", "pitch"), ("roll", "double", "roll"), ("yaw", "double", "yaw")],
    "hair": [("bald", "double", "bald"), ("invisible", "boolean", "hair_invisible"),
             ("hairColor", "array<struct<color: variant, confidence: double>>", "hair_colors")],
    "makeup": [("eyeMakeup", "boolean", "eye_makeup"), ("lipMakeup", "boolean", "lip_makeup")],
    "occlusion": [("foreheadOccluded", "boolean", "forehead_occluded"), ("eyeOccluded", "boolean", "eye_occluded"),
                  ("mouthOccluded", "boolean", "mouth_occluded")],
    "blur": [("blurLevel", "variant", "blur_level"), ("value", "double", "blur")],
    "exposure": [("exposureLevel", "variant", "exposure_level"), ("value", "double", "exposure")],
    "noise": [("noiseLevel", "variant", "noise_level"), ("value", "double", "noise")],
}


def _text(value: Column) -> Column:
    """A variant's text; null when it holds anything else."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def full_attributes_report(files: DataFrame) -> DataFrame:
    """Head pose, hair, makeup, occlusion, blur, exposure and noise of every face in ``files`` (see ``response_files``).

    A group or field that is missing or of another kind is null.
    """
    groups = ", ".join(f"{g}: struct<{', '.join(f'{name}: {kind}' for name, kind, _ in fields)}>"
                       for g, fields in ATTRIBUTE_GROUPS.items())
    faces = response_elements(files, "path").withColumn("f", F.from_json("element", f"faceId variant, faceAttributes struct<{groups}>", STRICT_JSON))
    columns = [(F.col(f"f.faceAttributes.{g}.{name}"), kind, alias) for g, fields in ATTRIBUTE_GROUPS.items() for name, kind, alias in fields]

    def value(column: Column, kind: str) -> Column:
        if kind.startswith("array"):
            return F.transform(column, lambda h: F.when(h.isNotNull(), F.struct(_text(h["color"]).alias("color"), h["confidence"])))
        return _text(column) if kind == "variant" else column

    return faces.select("path", _text(F.col("f.faceId")).alias("faceId"), *[value(c, kind).alias(alias) for c, kind, alias in columns])


def full_response_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribute groups the flat tables leave out; files that are no JSON array go to a quarantine table."""
    run = new_run_dir(spark, "full_response_attributes")
    files = response_files(read_table(spark, data_dir, "face_json_uploads"))
    files.where("reason is not null").select("path", "modificationTime", "length", "reason").write.parquet(f"{run}/quarantine")
    return full_attributes_report(files)


# --------------------------------------------------------------------------- erasure


CAPTURE_TABLES = ("frame_uploads", "archived_frames", "face_detections", "face_json_uploads", "capture_objects")


def erase_period(tables: dict[str, DataFrame], target: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Write each table to ``<target>/<name>`` without the rows captured from ``start`` up to ``end``.

    Returns erased, kept and undated rows per table. The capture time is
    ``snapshot_timestamp`` or, in tables of files, the epoch in the name; rows
    without one stay. The given tables are not changed, so a broken run is
    repeated with a new target.
    """
    reports = []
    for name, table in tables.items():
        dated = "snapshot_timestamp" in table.columns
        time = F.col("snapshot_timestamp") if dated else any_epoch_to_timestamp(name_epoch(F.col("path")))
        gone = F.coalesce((time >= F.lit(start)) & (time < F.lit(end)), F.lit(False))
        table.where(~gone).write.parquet(f"{target}/{name}")
        reports.append(table.agg(F.lit(name).alias("table_name"), F.count_if(gone).alias("erased"), F.count_if(~gone).alias("kept"),
                                 F.count_if(time.isNull()).alias("undated")))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


def capture_period_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of all capture tables without 5 March 2026 (UTC), and what was erased."""
    day = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    return erase_period({name: read_table(spark, data_dir, name) for name in CAPTURE_TABLES},
                        new_run_dir(spark, "capture_period_erasure"), day, day + dt.timedelta(days=1))


CAPTURE_PERIOD_ERASURE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, count(*) FILTER (WHERE gone) AS erased, count(*) FILTER (WHERE NOT gone) AS kept,
       count(*) FILTER (WHERE t IS NULL) AS undated
FROM (SELECT t, coalesce(t >= 1772668800 AND t < 1772755200, false) AS gone FROM ({times}) a) b
""" for name in CAPTURE_TABLES for times in [
    "SELECT epoch(snapshot_timestamp) AS t FROM face_detections" if name == "face_detections" else
    f"SELECT CASE WHEN e >= 100000000000 THEN e / 1000.0 ELSE e END AS t FROM (SELECT TRY_CAST(nullif(regexp_extract(path, "
    f"'(^|/)([0-9]{{1,13}})([.][^/]*)?$', 2), '') AS BIGINT) AS e FROM {name}) n"])


# --------------------------------------------------------------------------- analysis by web address


def with_token(backend: Callable[[], Callable], token: str) -> Callable[[], Callable]:
    """``backend`` called with ``token`` added to each address, so that no column, table or plan holds it."""
    def build():
        client = backend()
        return lambda url, attributes: client(f"{url}?{token}", attributes)
    return build


def analyse_frame_urls(uploads: DataFrame, backend: Callable[[], Callable], token: str, faces_table: str,
                       base: str = FRAME_URL_BASE) -> DataFrame:
    """Have the face model fetch every landed object itself, once, and append the faces to ``faces_table``.

    Returns address, capture time and number of faces per object key; ``faces`` is null if the model refused.
    """
    keys = uploads.select(object_key(F.col("path"), FRAME_LANDING_ROOT).alias("object_key")).where("object_key is not null").distinct()
    escaped = F.url_encode("object_key")
    for given, wanted in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        escaped = F.replace(escaped, F.lit(given), F.lit(wanted))
    asked = keys.select("object_key", F.col("object_key").alias("path"), F.concat(F.lit(base), escaped).alias("image_url"))
    answered = materialize(detect_faces(asked, "image_url", with_token(backend, token)))
    append_batch(nested_faces_from_responses(answered), faces_table)
    count = F.size(F.from_json("response", FACE_RESPONSE)).cast("long")
    return answered.select("object_key", "image_url", name_snapshot_time(F.col("path")).alias("snapshot_timestamp"),
                           F.when(F.col("response").isNotNull(), count).alias("faces"))
