"""Object names and paths: keys under a landing root, capture epochs, radio folders."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.functions.timefns import epoch_seconds_to_timestamp

# Landing-zone roots the camera and radio jobs are configured with.
FRAME_LANDING_ROOT = "wasbs://frames@camlanding01.blob.example.net/"
FACE_JSON_ROOT = "wasbs://faces@camlanding01.blob.example.net/"
ARCHIVE_ROOT = "dbfs:/mnt/camlanding/"
AUDIO_ROOT = "abfss://landing@radiolake02.dfs.example.net/stream.radio.example.org"

# Object-name layouts of the camera producers.
KEY_BARE = "{epoch}"
KEY_IMAGE = "picam_jpg/{epoch}.jpg"
KEY_GREY = "picam_grey_jpeg/{epoch}"
KEY_JSON = "face_api_json/{epoch}.json"

_MAX_LEN = 2147483647


def normalized_path(path: Column) -> Column:
    """One spelling for a file path from any Spark source.

    The binary-file source gives ``file:/a b``, ``_metadata.file_path`` gives
    ``file:/a%20b`` and ``input_file_name()`` gives ``file:///a%20b``;
    percent-escapes are decoded (a literal '+' stays '+') and ``file:`` is
    followed by a single slash, so listings from different sources join.
    """
    decoded = F.try_url_decode(F.regexp_replace(path, r"\+", "%2B"))
    return F.regexp_replace(F.coalesce(decoded, path), r"^file:/+", "file:/")


def object_key(path: Column, root: str) -> Column:
    """The text of ``path`` after ``root``; null when the path is not under it."""
    return F.when(path.startswith(root), path.substr(len(root) + 1, _MAX_LEN))


def last_segment(path: Column) -> Column:
    """The last '/'-separated segment of a path."""
    return F.substring_index(path, "/", -1)


def name_epoch(path: Column) -> Column:
    """Capture epoch of an object name.

    The last '/'-segment up to its first '.', when that is 1 to 13 ASCII
    digits; otherwise null. ``1700000000`` and ``a/1700000000.jpg`` give
    1700000000; ``a/x1.jpg`` and ``a/1700000000 (1).jpg`` give null.
    """
    stem = F.substring_index(last_segment(path), ".", 1)
    return F.when(stem.rlike(r"^[0-9]{1,13}\z"), stem.cast("long"))


def name_snapshot_time(path: Column) -> Column:
    """Capture time read from an object name as epoch seconds."""
    return epoch_seconds_to_timestamp(name_epoch(path))


def key_for(epoch: Column, layout: str) -> Column:
    """Render an object key layout such as ``picam_jpg/{epoch}.jpg`` for an epoch column."""
    before, after = layout.split("{epoch}")
    return F.concat(F.lit(before), epoch.cast("string"), F.lit(after))


def _folder_columns(valid: Column, parts: Column, first: int) -> dict:
    """Station, date, hour and file name from split path parts starting at ``first``."""
    y, m, d, h = (F.get(parts, first + i) for i in range(1, 5))
    date = F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")
    hour = h.try_cast("int")
    ok = valid & date.isNotNull() & hour.between(0, 23)
    return {
        "ok": ok,
        "station": F.when(ok, F.get(parts, first)),
        "folder_date": F.when(ok, date),
        "hour_of_day": F.when(ok, hour),
        "folder_hour": F.when(ok, F.timestamp_seconds(
            F.unix_date(date).cast("long") * 86400 + hour.cast("long") * 3600)),
        "file_name": F.when(ok, F.get(parts, first + 5)),
    }


def audio_folder(path: Column, root: str = AUDIO_ROOT) -> dict:
    """Parse '<root>/<station>/yyyy/MM/dd/HH/<file>'.

    Returns columns ``ok``, ``station``, ``folder_date``, ``hour_of_day``,
    ``folder_hour`` (the UTC hour the folders name) and ``file_name``; all
    null when the path does not fit or names no real date and hour.
    """
    pattern = "^" + re.escape(root) + r"/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+\z"
    rest = path.substr(len(root) + 2, _MAX_LEN)
    return _folder_columns(path.rlike(pattern), F.split(rest, "/"), 0)


def audio_partitions(path: Column) -> dict:
    """Parse '<scheme>://<authority>/<host>/<station>/yyyy/MM/dd/HH/<file_name>'.

    Same columns as :func:`audio_folder` plus ``host``; all null unless the
    path has exactly these segments and a real date and hour.
    """
    pattern = r"^[^/:]+://[^/]+/[^/]+/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+\z"
    parts = F.split(path, "/")
    cols = _folder_columns(path.rlike(pattern), parts, 4)
    cols["host"] = F.when(cols["ok"], F.get(parts, 3))
    return cols
