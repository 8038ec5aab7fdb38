"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written intermediate tables, job outputs and streaming checkpoints live
    here, so they survive the loss of any executor.  When the setting is absent
    and Spark runs in local mode (tests, a laptop) a private folder is created
    once per application and registered as the checkpoint folder; on a cluster
    the setting is required.
    """
    base = _conf(spark, CHECKPOINT_CONF)
    if base:
        return base.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a folder shared by the cluster"
        )
    base = tempfile.mkdtemp(prefix="postlens-")
    spark.sparkContext.setCheckpointDir(base)
    _LOCAL_DIRS[app] = base
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/postlens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has the shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking it holds at most ``max_rows``.

    Dimension tables such as the export list or the stop-word list are small
    by nature, but nothing stops a user from pointing them at large data; past
    the limit the join falls back to the planner's own (shuffle) strategy.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file checks in local mode."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "broadcast_if_small",
    "ensure_checkpoint_dir",
    "local_path",
    "path_exists",
    "run_dir",
    "shared_dir",
]
