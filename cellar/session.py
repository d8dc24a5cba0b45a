"""Session helpers: a configured session for scripts, and the shared work folder.

Jobs that write intermediate tables (load targets, exports, checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which must
be shared storage visible to every executor.  Only a local session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the library is tuned for: adaptive execution re-plans
# joins (broadcast when a side is measured small), coalesces small shuffle
# partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffles start with this many partitions, which adaptive execution merges but never splits.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cellar", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session.

    Without the setting, a checkpoint folder set on the SparkContext is used.
    A local session with neither gets a fresh temporary folder, which becomes
    its checkpoint folder (``spark.checkpoint.dir`` itself cannot change once
    the session runs); a cluster session with neither is refused, since a
    machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellar-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, from the session's own setting when present."""
    if spark.sparkContext.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
    else:
        work_root(spark)


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the work folder."""
    return f"{work_root(spark)}/cellar/{name}-{uuid.uuid4().hex[:12]}"
