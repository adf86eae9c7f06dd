"""Session-level helpers: the shared working folder and temporary settings.

Jobs that stage data (upserts, restartable loads, streams) need a folder every
executor can reach.  They use the cluster's ``spark.checkpoint.dir`` when it is
set and otherwise the SQL warehouse folder; on a cluster, a local warehouse
folder is refused.  File-system checks go through Hadoop's
``FileSystem`` so that they work the same on HDFS, object stores and local disk.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staged data: ``spark.checkpoint.dir`` or the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and root.split(":", 1)[0] in ("file", root):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder reserved for this library."""
    return "/".join([shared_root(spark), "tidemill", *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system, making the target's folder; does nothing if it was moved before."""
    fs, p = _fs(spark, source)
    _, to = _fs(spark, target)
    if fs.exists(p):
        fs.mkdirs(to.getParent())
        if not fs.rename(p, to):
            raise OSError(f"could not move {source} to {target}")
    elif not fs.exists(to):
        raise FileNotFoundError(source)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict):
    """Set SQL settings for the duration of a block and restore them afterwards."""
    saved = {}
    for key, value in settings.items():
        saved[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
