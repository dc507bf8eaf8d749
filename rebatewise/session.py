"""Session settings the jobs are tuned for.

Jobs never require these settings for correctness; they make the plans
cheaper.  Adaptive execution re-plans joins from measured shuffle sizes (so a
dimension side is broadcast only when its real size is under the threshold),
coalesces small shuffle partitions and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # 10 MB: the largest side Spark may broadcast, measured at run time by AQE.
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings for large clusters: partitions sized by bytes, skew splitting, RocksDB streaming state.

    Shuffles start with three partitions per core and adaptive execution
    coalesces them towards 256 MB; file scans split at 256 MB; a shuffle
    partition five times the median and over 512 MB is split when joined.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def configure(spark: SparkSession, conf: dict[str, str] | None = None) -> SparkSession:
    """Apply the recommended SQL settings (plus ``conf``) to an existing session."""
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rebatewise") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
