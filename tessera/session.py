"""Session settings and shared-storage helpers.

Jobs never pick a machine-local folder on their own: intermediate tables,
new table versions and streaming checkpoints go under the shared folder that
the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
absent on a local master (tests, a laptop) do we make a scratch folder and
record it in the session, so later calls agree on it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: exact UTC dates, adaptive execution with skew
# handling, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "tessera", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``master`` and ``shuffle_partitions`` those of ``spark-submit`` or Spark's defaults hold.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder for checkpoints and table versions.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  On a
    local master with neither set, a fresh folder is created once and stored in
    the session.  On a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if value:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    value = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(value)
    spark.conf.set(CHECKPOINT_CONF, value)
    return value


def new_path(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used folder under the shared folder."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame that reads it back.

    Uses ``checkpoint()``, which writes to the shared checkpoint folder, so the
    result survives executor loss (unlike a local checkpoint).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's file API can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
