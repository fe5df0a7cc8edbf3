"""Session settings and shared storage locations.

Jobs that write tables (datasets, models, quarantines, stream state) put them
under one shared folder that every executor can reach. The folder is read from
the session: ``spark.tenure.output.dir`` if set, else ``spark.checkpoint.dir``,
the folder the cluster already names for checkpoints.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import threading
import zipfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.tenure.output.dir"


def builder(app: str = "tenure", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings the jobs assume: UTC and adaptive execution."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def shared_dir(spark: SparkSession) -> str:
    """Root folder for written tables, taken from the session's settings.

    A session on one machine (``local[...]``) that names no folder gets a
    temporary one; on a cluster a missing setting is an error, because other
    machines could not read what this one writes.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        ckpt = spark.sparkContext.getCheckpointDir()
        if ckpt:
            root = ckpt.rsplit("/", 1)[0]
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="tenure-")
        spark.conf.set(OUTPUT_CONF, root)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or spark.tenure.output.dir) "
            "to a location every executor can reach."
        )
    return root.rstrip("/") + "/tenure"


def output_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Location of a derived table for the input folder ``source_dir``.

    Outputs of different inputs never collide: the folder name carries the
    input folder's name and a short digest of its full path.
    """
    src = source_dir.rstrip("/")
    tag = os.path.basename(src) + "-" + hashlib.sha1(src.encode()).hexdigest()[:8]
    return "/".join([shared_dir(spark), tag, *parts])


def _input_digest(spark: SparkSession, folder: str) -> str:
    """Digest of names, sizes and times of the tables in ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for table in fs.listStatus(path):
        if (name := table.getPath().getName()).endswith(".parquet"):
            content = fs.getContentSummary(table.getPath())
            found.append((name, table.getModificationTime(), content.getLength(), content.getFileCount()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:8]


def content_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Location of a result that holds only for the present content of ``source_dir``.

    When a table there is replaced, the location changes and the result is made anew.
    """
    return output_path(spark, source_dir, "content-" + _input_digest(spark, source_dir), *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/_checkpoints")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, for jobs that read it several times.

    It has as many partitions as its size asks for. A persisted table keeps every partition of its last shuffle,
    and each later job on a small table is then mostly the start of empty tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


_shipped: set[str] = set()
_ship_lock = threading.Lock()


def _package_archive(path: str) -> None:
    """Zip this package's sources with fixed timestamps, so the bytes depend on the sources only."""
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    entries = []
    for base, _, files in os.walk(package_dir):
        for name in files:
            if name.endswith((".py", ".sql")):
                full = os.path.join(base, name)
                entries.append((os.path.relpath(full, root), full))
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for arcname, full in sorted(entries):
            info = zipfile.ZipInfo(arcname, date_time=(2000, 1, 1, 0, 0, 0))
            info.compress_type = zipfile.ZIP_DEFLATED
            with open(full, "rb") as fh:
                zf.writestr(info, fh.read())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the current application.

    The package is zipped on the machine that runs the application and sent to
    every executor with ``addPyFile``, once per application; concurrent callers
    (tuning threads) wait for the first one. Executors need no shared folder
    and no installed copy.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _ship_lock:
        if app in _shipped:
            return
        archive = os.path.join(tempfile.mkdtemp(prefix="tenure-pyfiles-"), "tenure.zip")
        _package_archive(archive)
        sc.addPyFile(archive)
        _shipped.add(app)
