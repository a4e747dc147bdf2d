"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "mostrador", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset and let spark-submit decide.  The
    shuffle partition count should be sized so one partition holds roughly
    128-256 MB of shuffled data at the target volume.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming state write below it.  The folder
    comes from the session (``spark.checkpoint.dir`` or
    ``sparkContext.setCheckpointDir``).  A cluster session that names none is an
    error, since executors could not share what one of them writes.  In local mode
    a ``_checkpoints`` folder inside the SQL warehouse folder is used instead.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder for tables a job writes for itself."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, *parts])
