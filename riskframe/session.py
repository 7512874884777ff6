"""Spark session settings and the shared working folder.

Jobs that write tables or models place them under the folder that the
cluster names in ``spark.checkpoint.dir``. That folder must be shared by
all executors (HDFS, S3, a network mount), so that lineage can be cut and
results survive the loss of an executor.
"""

from __future__ import annotations

import threading
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "riskframe",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    Raises when it is not set: writing to a machine-local folder on a
    cluster would lose data with the executor that wrote it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder as the checkpoint folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique location under the shared folder for one job's output."""
    return "/".join([shared_dir(spark), *parts, uuid.uuid4().hex[:12]])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, checked through Hadoop so it works on any file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def path_state(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Name, total bytes and time of change of each file or folder that matches ``pattern``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted((s.getPath().getName(), fs.getContentSummary(s.getPath()).getLength(), s.getModificationTime())
                  for s in fs.globStatus(hpath) or [])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably into the shared folder (never a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def default_parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


__all__ = [
    "build_session", "shared_dir", "ensure_checkpoint_dir", "new_output_path",
    "path_exists", "cut_lineage", "default_parallelism",
]


# Jobs of several threads may ship at the same time; two zips under one name are an error in Spark.
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``riskframe`` importable in Python workers that run its batch functions.

    Clusters normally install the package on every node; when they have
    not, the package is zipped once per session and added with ``addPyFile``,
    which Spark distributes to the executors.
    """
    with _SHIP_LOCK:
        if not getattr(spark.sparkContext, "_riskframe_shipped", False):
            _ship(spark.sparkContext)


def _ship(sc: SparkContext) -> None:
    import os
    import tempfile
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="run-riskframe-pkg-"), "riskframe.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    sc._riskframe_shipped = True
