"""Session settings and run folders shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

def use_utc(spark: SparkSession) -> None:
    """Pin the session zone: every day, hour and run time is read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def state_root(spark: SparkSession) -> str:
    """Shared folder for job state and checkpoints.

    It is the session's checkpoint folder: the one named by
    ``spark.checkpoint.dir`` or set with ``SparkContext.setCheckpointDir``.
    On a cluster it must be storage that the driver and all executors share,
    so a missing setting is an error there. A local session without one gets a
    fresh scratch folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
        configured = tempfile.mkdtemp(prefix="matchday-")
        sc.setCheckpointDir(configured)
        configured = sc.getCheckpointDir()
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder that is already set."""
    root = state_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return f"{state_root(spark)}/matchday/{job}/run-{uuid.uuid4().hex}"


def filesystem(spark: SparkSession, path: str):
    """Hadoop path and file system for ``path`` (any scheme the cluster supports)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (no Spark job), replacing an older one."""
    p, fs = filesystem(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def marker_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marker files in ``folder`` (empty if none), without reading them."""
    p, fs = filesystem(spark, folder)
    return [x.getPath().getName() for x in fs.listStatus(p) if x.isFile()] if fs.exists(p) else []


def read_markers(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and text of every marker file in ``folder`` (empty if none)."""
    p, fs = filesystem(spark, folder)
    if not fs.exists(p):
        return {}
    jvm = spark.sparkContext._jvm
    out = {}
    for status in fs.listStatus(p):
        if status.isFile():
            stream = fs.open(status.getPath())
            try:
                data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            finally:
                stream.close()
            out[status.getPath().getName()] = bytes(data).decode("utf-8")
    return out


def fingerprint(spark: SparkSession, path: str) -> tuple | None:
    """Size, file count and modification time of a file or folder, or
    ``None`` when the file system cannot tell; used to reuse work only while
    its inputs are unchanged."""
    try:
        p, fs = filesystem(spark, path)
        status = fs.getFileStatus(p)
        summary = fs.getContentSummary(p)
        return (path, status.getModificationTime(), summary.getLength(), summary.getFileCount())
    except Exception:
        return None
