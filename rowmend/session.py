"""Build a Spark session tuned for keyed updates. The library also works with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Read only once, at Spark startup.
STARTUP_SETTINGS = {
    # Above 2,000 shuffle partitions, Spark reports average block sizes, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the call site of each column expression costs more than planning a small update.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults, applied only if not already set by spark-submit, spark-defaults.conf or the caller.
TUNING_SETTINGS = {
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A hot key's rows compress so well that the 256m default allows tens of millions of rows in one task.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when all update partitions are small at runtime, to avoid sorting the target.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state retains one update per key indefinitely and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "rowmend", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` accepts any Spark config, such as the master or connector packages."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    local_settings = (
        {"spark.sql.shuffle.partitions": sc.defaultParallelism}
        if sc.master.startswith("local")
        else {}
    )
    for name, value in (TUNING_SETTINGS | local_settings).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
