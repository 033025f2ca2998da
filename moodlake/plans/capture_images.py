"""Jobs on the pixels of camera images: grey frames, cut-out faces and images with the faces blacked out.

Spark's image source decodes the files in the JVM; what is stored is written
by the small encoder in :mod:`moodlake.functions.jpeg`. A response's face boxes
belong to the image uploaded right after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodlake.functions.jpeg import encode_jpeg
from moodlake.functions.jsontext import clean_text
from moodlake.functions.paths import KEY_GREY, key_for, last_segment
from moodlake.plans.capture_reports import CAPTURE_ROOT, capture_pairs, image_key
from moodlake.plans.landing_reports import read_images
from moodlake.session import materialize, new_run_dir, ship_package
from moodlake.sinks.objects import write_objects
from moodlake.sources.tables import read_table

GREY_WEIGHTS = np.array([0.299, 0.587, 0.114])
SIDES = ("left", "top", "width", "height")


def _complete_images(objects: DataFrame, root: str) -> DataFrame:
    """``digest`` and ``content`` of the camera images in ``objects`` that begin and end as a JPEG does."""
    bytes_ = F.col("content")
    complete = (F.hex(F.substring(bytes_, 1, 2)) == "FFD8") & (F.hex(F.substring(bytes_, -2, 2)) == "FFD9")
    return objects.where(image_key(F.col("path"), root).isNotNull() & complete).select(F.sha2("content", 256).alias("digest"), "content")


def _as_files(images: DataFrame, folder: str, drop_invalid: bool = False) -> DataFrame | None:
    """What the image source reads of ``images``, laid out as files named by their digest; None if there are none.

    They are spread over up to 256 folders inside ``folder``, which Spark lists in parallel.
    """
    files = images.withColumn("name", F.concat_ws("/", F.substring("digest", 1, 2), "digest"))
    written = write_objects(files, folder, "name", "content", ["digest"]).count()
    if not written:
        return None
    # Spark would plan a task for every 32 small files or fewer.
    tasks = max(written // 1000, 4 * images.sparkSession.sparkContext.defaultParallelism)
    return read_images(images.sparkSession, f"{folder}/*", drop_invalid).coalesce(tasks)


def decode_images(objects: DataFrame, folder: str, root: str = CAPTURE_ROOT, wanted: DataFrame | None = None) -> DataFrame:
    """``digest`` and decoded ``image`` of every complete JPEG among the camera images in ``objects``, each once.

    With ``wanted`` only the images whose ``digest`` it holds are decoded, which takes far longer than finding them.

    The images are laid out as files in ``folder`` for the image source to
    read. Cut-off and undecodable ones are missing from the result.
    """
    images = _complete_images(objects, root)
    if wanted is not None:
        images = images.join(wanted.select("digest"), "digest", "left_semi")
    read = _as_files(images, folder)
    if read is None:
        return objects.sparkSession.createDataFrame([], "digest string, image struct<height int, width int, nChannels int, data binary>")
    return read.where("image.width > 0 and image.nChannels in (1, 3, 4)").select(last_segment(F.col("image.origin")).alias("digest"), F.struct(
        *[F.col(f"image.{c}") for c in ("height", "width", "nChannels", "data")]).alias("image"))


def decodable_images(objects: DataFrame, folder: str, root: str, known: DataFrame) -> DataFrame:
    """``digest`` of every complete JPEG that can be decoded, besides those whose ``digest`` is in ``known``.

    Each is decoded to find out, but its pixels are not passed on, which saves more than half of the time.
    """
    read = _as_files(_complete_images(objects, root).join(known.select("digest"), "digest", "left_anti"), folder, drop_invalid=True)
    if read is None:
        return objects.sparkSession.createDataFrame([], "digest string")
    return read.select(F.col("_metadata.file_name").alias("digest"))


def _pixels(image: dict | None) -> np.ndarray | None:
    """Red, green and blue of a decoded image."""
    if image is None:
        return None
    data = np.frombuffer(image["data"], np.uint8).reshape(image["height"], image["width"], image["nChannels"])
    return np.repeat(data, 3, axis=2) if image["nChannels"] == 1 else data[..., 2::-1]


def _per_image(rows: DataFrame, work: Callable[[np.ndarray, dict], list[dict]], schema: str) -> DataFrame:
    """What ``work(pixels, row)`` makes of each row's ``image``; other columns are passed along by name."""
    ship_package(rows.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                made = [{n: row.get(n) for n in arrow.names} | new for new in work(_pixels(row.pop("image")), row)]
                if made:
                    yield pa.RecordBatch.from_pylist(made, arrow)

    return rows.mapInArrow(run, schema)


# --------------------------------------------------------------------------- grey frames


def grey_frame_landing_job(objects: DataFrame, run: str, root: str = CAPTURE_ROOT) -> DataFrame:
    """Store the grey image of every frame that shows a face as ``<run>/objects/picam_grey_jpeg/<capture key>``.

    Of several frames of one capture the last upload stays. Images that are cut
    off or cannot be decoded go to the table ``<run>/quarantine``, bytes included.
    """
    def grey(pixels: np.ndarray, row: dict) -> list[dict]:
        bright = np.clip(np.rint(pixels @ GREY_WEIGHTS), 0, 255).astype(np.uint8)
        return [{"height": bright.shape[0], "width": bright.shape[1], "mean_grey": float(bright.mean()), "jpeg": encode_jpeg(bright)}]

    spark = objects.sparkSession
    seen = materialize(capture_pairs(objects, root).where("status = 'paired' and faces > 0").select(
        "capture_key", "image_time", "faces", "image", "image.digest"))
    _per_image(decode_images(objects, f"{run}/files/seen", root, seen), grey,
               "digest string, height int, width int, mean_grey double, jpeg binary").write.parquet(f"{run}/grey")
    frames = spark.read.parquet(f"{run}/grey")
    decodable_images(objects, f"{run}/files/others", root, seen).write.parquet(f"{run}/others")
    good = frames.select("digest").unionByName(spark.read.parquet(f"{run}/others"))
    images = objects.where(image_key(F.col("path"), root).isNotNull())
    (images.withColumn("digest", F.sha2("content", 256)).join(good, "digest", "left_anti")
     .drop("digest").write.parquet(f"{run}/quarantine"))
    usable = seen.join(frames.drop("jpeg").dropDuplicates(["digest"]), "digest")
    last = usable.groupBy("capture_key").agg(F.max_by(F.struct("digest", "image_time", "faces", "width", "height", "mean_grey"), "image").alias("f"))
    chosen = last.select(key_for(F.col("capture_key"), KEY_GREY).alias("object_name"), "f.*").join(
        frames.select("digest", "jpeg").dropDuplicates(["digest"]), "digest")
    report = write_objects(chosen, f"{run}/objects", "object_name", "jpeg",
                           ["object_name", "image_time", "faces", "width", "height", "mean_grey"])
    report.write.parquet(f"{run}/report")
    return spark.read.parquet(f"{run}/report")


def grey_frame_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grey JPEG objects of the camera frames that show a face, one per capture."""
    return grey_frame_landing_job(read_table(spark, data_dir, "capture_objects"), new_run_dir(spark, "grey_frame_landing"))


# --------------------------------------------------------------------------- faces in colour


def face_boxes(answer: Column) -> Column:
    """The elements of a response as ``faceId`` and box; a side that is no whole number is null. Null if it is no array."""
    faces = F.try_variant_get(F.try_parse_json(clean_text(answer)), "$", "array<variant>")

    def field(face: Column, path: str, kinds: tuple[str, ...], to: str) -> Column:
        value = F.try_variant_get(face, path, "variant")
        return F.when(F.schema_of_variant(value).isin(*kinds), F.try_variant_get(value, "$", to))

    return F.transform(faces, lambda f: F.struct(
        field(f, "$.faceId", ("STRING",), "string").alias("faceId"),
        *[field(f, f"$.faceRectangle.{s}", ("BIGINT", "INT", "SMALLINT", "TINYINT"), "bigint").alias(s) for s in SIDES]))


def _clipped(box: dict, pixels: np.ndarray) -> tuple[int, int, int, int]:
    """First column and row of a box inside the image, and those after its last."""
    height, width = pixels.shape[:2]
    return (max(0, box["left"]), max(0, box["top"]), min(width, box["left"] + box["width"]), min(height, box["top"] + box["height"]))


def _boxed(face: dict) -> bool:
    return all(face[s] is not None for s in SIDES)


def face_thumbnails_report(objects: DataFrame, folder: str, root: str = CAPTURE_ROOT) -> DataFrame:
    """Every face that a response has a box for, cut out of the image it belongs to, in colour and unscaled.

    Boxes are clipped to the image; one that lies outside gives no row.
    """
    def cut(pixels: np.ndarray, row: dict) -> list[dict]:
        out = []
        for face in filter(_boxed, row["boxes"]):
            left, top, right, bottom = _clipped(face, pixels)
            if left < right and top < bottom:
                part = pixels[top:bottom, left:right]
                out.append({"faceId": face["faceId"], "left": left, "top": top, "width": right - left, "height": bottom - top,
                            "thumbnail": encode_jpeg(part), "mean_grey": float((part @ GREY_WEIGHTS).mean())})
        return out

    pairs = capture_pairs(objects, root).where("status = 'paired'").select(
        "capture_key", "image_time", "image.digest", face_boxes(F.col("answer")).alias("boxes")).where("size(boxes) > 0")
    pairs = materialize(pairs)
    return _per_image(pairs.join(decode_images(objects, folder, root, pairs), "digest"), cut, "capture_key string, image_time timestamp, faceId string, left bigint, "
                      "top bigint, width bigint, height bigint, thumbnail binary, mean_grey double")


def face_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detected face cut out of its camera image."""
    return face_thumbnails_report(read_table(spark, data_dir, "capture_objects"), f"{new_run_dir(spark, 'face_thumbnails')}/files")


def anonymised_captures_report(objects: DataFrame, folder: str, root: str = CAPTURE_ROOT) -> DataFrame:
    """Every camera image with all its faces blacked out, or withheld if it is not sure where they are.

    An image is released only with a response whose every element has a whole
    box. Released images are encoded anew from the blackened pixels, so nothing
    of the original file, such as a preview, stays in them.
    """
    def hide(pixels: np.ndarray | None, row: dict) -> list[dict]:
        if pixels is None:
            return [{"status": "withheld"}]
        hidden = np.zeros(pixels.shape[:2], bool)
        for face in row["boxes"]:
            left, top, right, bottom = _clipped(face, pixels)
            hidden[top:max(top, bottom), left:max(left, right)] = True
        shown = np.where(hidden[..., None], 0, pixels).astype(np.uint8)
        return [{"status": "released", "hidden_pixels": int(hidden.sum()), "image": encode_jpeg(shown),
                 "mean_grey": float((shown @ GREY_WEIGHTS).mean())}]

    schema = "capture_key string, image_time timestamp, status string, hidden_pixels bigint, image binary, mean_grey double"
    pairs = capture_pairs(objects, root).where("image is not null").select(
        "capture_key", "image_time", "image.digest", face_boxes(F.col("answer")).alias("boxes"))
    known = F.forall("boxes", lambda b: F.greatest(*[b[s].isNull().cast("int") for s in SIDES]) == 0)
    pairs = materialize(pairs.withColumn("boxes", F.when(known, F.col("boxes"))))
    sure = pairs.where("boxes is not null")
    unsure = pairs.where("boxes is null").select("capture_key", "image_time", F.lit("withheld").alias("status"))
    # One that cannot be decoded comes without pixels.
    images = sure.join(decode_images(objects, folder, root, sure), "digest", "left")
    return _per_image(images, hide, schema).unionByName(unsure, allowMissingColumns=True)


def anonymised_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera images with every detected face blacked out."""
    return anonymised_captures_report(read_table(spark, data_dir, "capture_objects"), f"{new_run_dir(spark, 'anonymised_captures')}/files")
