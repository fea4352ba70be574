"""Session helpers: building a session and locating shared storage.

Jobs never pick a machine-local scratch folder.  Output tables go to the
warehouse named by ``spark.fairway.warehouse`` or, failing that, a ``fairway``
folder inside ``spark.sql.warehouse.dir``; lineage is cut with
``DataFrame.checkpoint()`` in ``spark.checkpoint.dir``, which the cluster
names.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.fairway.warehouse"


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    AQE re-plans joins at run time (small sides become broadcasts only when
    their measured size is under the threshold) and splits skewed shuffle
    partitions.  Timestamps are handled in UTC.  Master and number of shuffle
    partitions come from the cluster's settings unless they are given.
    """
    builder = (
        SparkSession.builder
        .appName("fairway")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/fairway"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set first where the session names none.

    ``spark.checkpoint.dir`` names it on a cluster.  Without that setting a session on one machine gets a
    new temporary folder and a session on a cluster a folder in its warehouse, which executors share.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and re.fullmatch(r"local(\[[^,]*(,\s*\d+)?\])?", context.master):
            folder = tempfile.mkdtemp(prefix="fairway-checkpoints-")
        context.setCheckpointDir(folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so that consumers and retries read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df):
    """Compute ``df`` once for the consumers that follow.

    With a checkpoint folder configured (the cluster's shared storage), the
    rows are written there and the lineage is cut, so a lost executor costs a
    re-read rather than a recomputation from the raw feeds.  Without one, the
    rows are persisted to executor memory and disk.
    """
    from pyspark import StorageLevel

    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
