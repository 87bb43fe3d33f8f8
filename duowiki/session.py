"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove the checkpoint files of rounds that nothing references any more,
    # so long iterative searches do not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str = "local[8]", shuffle_partitions: int = 8,
                app_name: str = "duowiki", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution switched on.

    On a cluster pass the cluster master and a shuffle partition count sized
    for the data (roughly input bytes / 128 MB); adaptive execution then
    coalesces small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def use_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Register ``folder`` as the checkpoint folder unless the session already
    names one (``spark.checkpoint.dir``), which always wins."""
    found = _configured_dir(spark)
    if found:
        return found
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job stores.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Without
    one a cluster session is refused, since a machine-local folder would not
    survive the loss of an executor; a local session registers a
    ``_checkpoints`` folder below ``spark.sql.warehouse.dir``.
    """
    found = _configured_dir(spark)
    if found:
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return use_checkpoint_dir(spark, f"{warehouse.rstrip('/')}/_checkpoints")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialise_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``df`` once, save it to the shared checkpoint folder and
    return a DataFrame that reads the saved copy (with no lineage behind it)
    and its row count.

    The rows are cached while the checkpoint is written, so the write reads
    the cache instead of computing them again; the count comes from the same
    action, and the cache is dropped afterwards.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=False)
    rows = saved.count()
    cached.unpersist()
    return saved, rows


def materialise(df: DataFrame) -> DataFrame:
    """As ``materialise_counted``, without the count."""
    return materialise_counted(df)[0]
