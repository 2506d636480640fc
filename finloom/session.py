"""Session settings and the shared folders jobs write into.

Jobs that publish tables, reports, models or stream checkpoints write under one root folder.
On a cluster that root must be shared storage, so it is taken from the session:

1. ``spark.finloom.output.dir`` if set;
2. otherwise ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder);
3. only for a ``local`` master with neither set (tests, laptops): a fresh temporary folder,
   which also becomes the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.finloom.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_local_roots: dict[str, str] = {}
_lock = threading.Lock()


def build_session(master: str | None = None, app_name: str = "finloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here assumes.

    Times are zone-less, so the session zone is pinned to UTC. Adaptive execution stays on so
    joins pick broadcast or sort-merge at run time, skewed join partitions are split, and small
    shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def output_root(spark: SparkSession) -> str:
    """Root folder (any Hadoop filesystem URI) under which jobs write their outputs."""
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    checkpoint = _conf(spark, CHECKPOINT_DIR_CONF)
    if checkpoint:
        return checkpoint.rstrip("/") + "/finloom"
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} (or {OUTPUT_DIR_CONF}) to a shared folder; "
            "a machine-local folder is not visible to every executor.")
    app_id = spark.sparkContext.applicationId
    with _lock:
        root = _local_roots.get(app_id)
        if root is None:
            root = tempfile.mkdtemp(prefix="finloom-")
            _local_roots[app_id] = root
            spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the output root, e.g. ``job_path(spark, "market", "final")``."""
    return "/".join([output_root(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: keep the cluster's folder, or set a local one."""
    if _conf(spark, CHECKPOINT_DIR_CONF):
        try:
            if spark.sparkContext.getCheckpointDir() is None:
                spark.sparkContext.setCheckpointDir(_conf(spark, CHECKPOINT_DIR_CONF))
        except Exception:
            pass
        return
    output_root(spark)
