"""Session construction and the shared work folder for tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from moodlake.storage import exists, makedirs, qualified, write_bytes

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "moodlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # Frames and audio travel through Arrow batches; keep a batch to a few hundred objects.
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
               .config("spark.sql.execution.arrow.maxBytesPerBatch", "64m"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``. Only when the session leaves it unset
    (a local test session) is a fresh private folder created and recorded.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"Set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="moodlake-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/moodlake/{job}/{uuid.uuid4().hex}"
    makedirs(path)
    return path


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by Python workers (once per application).

    Zips ``package_dir`` (this package by default) into the checkpoint root
    and adds it with ``addPyFile``, so Arrow UDFs defined in the package run
    wherever the executors are.
    """
    import hashlib
    import io
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    app = spark.sparkContext.applicationId
    if (app, package_dir) in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    files = []
    for root, dirs, names in os.walk(package_dir):
        dirs[:] = [d for d in dirs if d != "__pycache__"]
        files += [os.path.join(root, n) for n in names if n.endswith((".py", ".sql"))]
    digest = hashlib.sha256()
    for f in sorted(files):
        with open(f, "rb") as fh:
            digest.update(f.encode() + fh.read())
    folder = checkpoint_root(spark) + "/moodlake/_code"
    target = f"{folder}/{name}-{digest.hexdigest()[:16]}.zip"
    if not exists(target):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zf:
            for f in sorted(files):
                zf.write(f, os.path.join(name, os.path.relpath(f, package_dir)))
        makedirs(folder)
        write_bytes(target, buffer.getvalue())
    spark.sparkContext.addPyFile(qualified(target))
    _SHIPPED.add((app, package_dir))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small derived tables that several branches of a plan read, so
    the large input behind them is scanned once and lineage stays short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
