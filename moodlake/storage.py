"""Small file-system helpers on the Hadoop file systems Spark itself reads and writes.

A path without a scheme lies wherever the session's default file system is,
so these helpers and Spark's readers always mean the same folder.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _resolve(uri: str):
    """The Hadoop file system and path object that Spark uses for ``uri``."""
    context = SparkSession.active().sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path


def qualified(uri: str) -> str:
    """``uri`` with the scheme Spark would give it."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", uri):
        return uri
    fs, path = _resolve(uri)
    return fs.makeQualified(path).toString()


def local_path(uri: str) -> str | None:
    """The local path of a qualified ``uri``, or None when it names remote storage."""
    return "/" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else None


def exists(uri: str) -> bool:
    fs, path = _resolve(uri)
    return fs.exists(path)


def list_names(uri: str) -> list[str]:
    """Names directly inside folder ``uri`` (empty when it does not exist)."""
    fs, path = _resolve(uri)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def modified(uri: str) -> datetime:
    """When the file at ``uri`` was last written."""
    fs, path = _resolve(uri)
    return datetime.fromtimestamp(fs.getFileStatus(path).getModificationTime() / 1000, timezone.utc)


def makedirs(uri: str) -> None:
    fs, path = _resolve(uri)
    fs.mkdirs(path)


def write_bytes(uri: str, data: bytes) -> None:
    """Write a whole file through a temporary name and a rename."""
    fs, path = _resolve(uri)
    _, temporary = _resolve(f"{uri}.{uuid.uuid4().hex}.tmp")
    out = fs.create(temporary)
    out.write(data)
    out.close()
    if not fs.rename(temporary, path) and not fs.exists(path):
        raise OSError(f"could not write {uri}")


def remove_tree(uri: str) -> None:
    """Remove a folder and all in it. Only for folders that the caller made itself in the same run."""
    fs, path = _resolve(uri)
    fs.delete(path, True)


def has_data_files(uri: str) -> bool:
    """True when folder ``uri`` holds anything besides hidden and metadata entries."""
    return any(not n.startswith(("_", ".")) for n in list_names(uri))
