"""Camera jobs driven by models: local detection, face analysis, polling ingest and frame landing.

Models are user-supplied factories (see :mod:`moodlake.enrich`); the jobs
here are the Spark work around them: choosing which frames deserve a costly
call, calling once per frame, stamping capture and response times, and
writing tables or one object per capture key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.enrich.media import detect_face_boxes, transcode_media
from moodlake.enrich.models import ALL_FACE_ATTRIBUTES, detect_faces
from moodlake.functions.paths import KEY_GREY, KEY_IMAGE, KEY_JSON, key_for, name_epoch
from moodlake.functions.timefns import epoch_seconds_to_timestamp
from moodlake.plans.landing_reports import frame_object_winners, grayscale_frames_report, grey_pixels
from moodlake.schemas import FACE_RESPONSE
from moodlake.session import materialize
from moodlake.sinks.objects import write_objects
from moodlake.sinks.tables import write_batch_once
from moodlake.sources.files import binary_stream_scan
from moodlake.streaming.jobs import distinct_files_stream
from moodlake.streaming.runner import run_to_completion


def face_boxes_per_frame(uploads: DataFrame, detector: Callable[[], Callable]) -> DataFrame:
    """Grey every distinct frame, detect face boxes locally and count them per frame."""
    grey = grayscale_frames_report(uploads)
    boxes = grey.select("path", "modificationTime", "pixels", detect_face_boxes(F.col("grey"), detector).alias("boxes"))
    return boxes.select("path", "modificationTime", "pixels", F.size("boxes").cast("long").alias("faces"), "boxes")


def nested_faces_from_responses(frames: DataFrame, response: str = "response") -> DataFrame:
    """Nested face rows from face-service responses: capture time from the object name, response time as returned."""
    faces = F.from_json(F.col(response), FACE_RESPONSE)
    rows = frames.select(epoch_seconds_to_timestamp(name_epoch(F.col("path"))).alias("snapshot_timestamp"),
                         "api_response_timestamp", F.explode(faces).alias("f"))
    return rows.select(F.col("f.faceId").alias("faceId"), F.col("f.faceRectangle").alias("faceRectangle"),
                       F.col("f.faceAttributes").alias("faceAttributes"), "snapshot_timestamp",
                       "api_response_timestamp")


def face_polling_ingest_stream(frames: DataFrame, backend: Callable[[], Callable], table_path: str, checkpoint: str,
                               quarantine_path: str) -> None:
    """Send each newly landed frame to the face model and append nested face rows.

    Frames whose name carries no capture second are not sent. They and frames
    without a usable answer go to the quarantine table, bytes included, in the
    same micro-batch. So with ``binary_stream_scan(..., clean_source='delete')``
    no source is removed before it is stored or answered. Repeated listings are
    called once; both tables are partitioned by ``batch_id``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        dated = name_epoch(F.col("path")).isNotNull()
        asked = batch.select("path", "modificationTime", "length", F.when(dated, F.col("content")).alias("content"),
                             F.when(~dated, F.col("content")).alias("unasked"))
        failed = F.from_json("response", FACE_RESPONSE).isNull()
        answered = materialize(detect_faces(asked, "content", backend).withColumn(
            "content", F.when(failed, F.coalesce("content", "unasked"))).drop("unasked"))
        write_batch_once(nested_faces_from_responses(answered), table_path, batch_id)
        write_batch_once(answered.where(failed).drop("api_response_timestamp"), quarantine_path, batch_id)

    run_to_completion(distinct_files_stream(frames, "content"), checkpoint, foreach_batch=write)


def face_polling_ingest_from_folder(spark: SparkSession, landing_dir: str, backend: Callable[[], Callable], table_path: str,
                                    checkpoint: str, quarantine_path: str, remove_sources: bool = False,
                                    max_files_per_trigger: int | None = None) -> None:
    """Poll a frame landing folder into the nested face table.

    With ``remove_sources`` each frame file is deleted by Spark's file source
    once the micro-batch that read it has committed (the last batch's files
    stay until the next run); by default sources are left in place.
    """
    frames = binary_stream_scan(spark, landing_dir, max_files_per_trigger=max_files_per_trigger,
                                clean_source="delete" if remove_sources else None)
    face_polling_ingest_stream(frames, backend, table_path, checkpoint, quarantine_path)


def _frames_with_boxes(uploads: DataFrame, detector: Callable[[], Callable], min_faces: int) -> DataFrame:
    """Per capture second the winning frame, its grey pixels, if the local detector finds ``min_faces`` boxes."""
    grey = frame_object_winners(uploads).select("epoch", "content", grey_pixels(F.col("content")).alias("grey"))
    return (grey.withColumn("boxes", F.size(detect_face_boxes(F.col("grey"), detector)).cast("long"))
            .where(F.col("boxes") >= min_faces))


def grey_landing_job(uploads: DataFrame, detector: Callable[[], Callable], encoder: Callable[[], Callable[[bytes], bytes]],
                     target_root: str, report_path: str, min_faces: int = 1) -> None:
    """Store the grey image of every frame that shows a face as ``picam_grey_jpeg/<epoch>``, one object per capture second.

    ``encoder()`` turns grey pixels into the bytes to store, for example a JPEG.
    """
    frames = _frames_with_boxes(uploads, detector, min_faces)
    rows = frames.select(key_for(F.col("epoch"), KEY_GREY).alias("object_name"),
                         transcode_media(F.col("grey"), encoder).alias("bytes"), F.col("boxes").alias("faces"))
    write_objects(rows, target_root, "object_name", "bytes", ["object_name", "faces"]).write.mode("overwrite").parquet(report_path)


def frame_landing_job(uploads: DataFrame, detector: Callable[[], Callable], backend: Callable[[], Callable],
                      target_root: str, report_path: str, min_faces: int = 1) -> None:
    """Camera-side landing run on the cluster, one object per capture key.

    1. Per capture second keep the frame that would win the key (latest upload);
       this aggregation is the job's only shuffle.
    2. Grey it and detect boxes locally (columns on the same rows); keep frames
       with at least ``min_faces``.
    3. Only those go to the face model; responses without a face are dropped.
    4. Stamp every face with the capture second, keep all else the model
       returned for it, and write
       ``face_api_json/<epoch>.json`` and ``picam_jpg/<epoch>.jpg``.
    """
    chosen = _frames_with_boxes(uploads, detector, min_faces).select("epoch", "content")
    answered = detect_faces(chosen, "content", backend, ALL_FACE_ATTRIBUTES)
    faces = F.from_json(F.col("response"), "array<map<string, variant>>")
    stamp = F.create_map(F.lit("capturetime"), F.parse_json(F.col("epoch").cast("string")))
    stamped = F.transform(faces, lambda f: F.map_concat(F.map_filter(f, lambda k, v: k != "capturetime"), stamp))
    with_faces = answered.select("epoch", "content", stamped.alias("faces")).where(F.size("faces") > 0)
    n = F.size("faces").cast("long")
    objects = F.array(
        F.struct(key_for(F.col("epoch"), KEY_JSON).alias("object_name"), F.lit("json").alias("kind"),
                 F.encode(F.to_json("faces", {"ignoreNullFields": "false"}), "UTF-8").alias("bytes"), n.alias("faces")),
        F.struct(key_for(F.col("epoch"), KEY_IMAGE).alias("object_name"), F.lit("image").alias("kind"),
                 F.col("content").alias("bytes"), n.alias("faces")))
    rows = with_faces.select(F.explode(objects).alias("o")).select("o.*")
    report = write_objects(rows, target_root, "object_name", "bytes", ["object_name", "kind", "faces"])
    report.write.mode("overwrite").parquet(report_path)
