"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that change results, applied to whatever session runs a job.
# Duplicate keys inside one JSON element resolve to the last value, as the
# feeds' producers do; without this Spark rejects such elements.
RESULT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only change speed; applied by build_session.
SPEED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Stream state grows with the keys seen; RocksDB keeps it on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Column functions otherwise record the Python call site of every
    # expression for error messages, which makes building the larger job
    # plans about a quarter slower on the driver.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs for correct results."""
    for key, value in RESULT_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "idweave", extra: dict | None = None) -> SparkSession:
    """A session with the job settings; on a cluster pass the cluster master.

    Adaptive execution merges small shuffle partitions but never adds any, so
    their number is left to Spark or the cluster unless given here.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SPEED_SETTINGS, **RESULT_SETTINGS}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep stream progress write below it.  It is read
    from ``spark.checkpoint.dir`` (or the context's checkpoint dir); a job never
    falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs that keep "
            "progress or cut lineage write below it")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
