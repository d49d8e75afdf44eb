"""Session settings and the shared folder used to cut lineage and stage written tables."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps, ANSI casts, adaptive execution with
# skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "rxlens", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` applied (for command-line runs and tests)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate and published tables below it. It must be set on the cluster; a
    machine-local temporary folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return str(root).rstrip("/")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder that the calling job made itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def use_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also made the target of ``DataFrame.checkpoint()``.

    A folder named only in the session configuration is handed to the SparkContext, so a
    reliable checkpoint lands in the same shared place. Fails when none is configured.
    """
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is configured.

    ``spark.checkpoint.dir`` cannot change in a running session, so the fallback is given to
    the SparkContext, where :func:`checkpoint_root` finds it. Meant for tests and single-machine
    runs; on a cluster the shared folder is configured up front.
    """
    try:
        return use_checkpoint_root(spark)
    except RuntimeError:
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)
