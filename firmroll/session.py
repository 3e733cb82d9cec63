"""SparkSession setup with recommended defaults, and firmroll's own configuration options."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.firmroll.maxGroupRows"
MAX_DICTIONARY_BYTES = "spark.firmroll.maxDictionaryBytes"
MAX_BATCH_BYTES = "spark.firmroll.maxBatchBytes"
STATE_BUCKETS = "spark.firmroll.stateBuckets"
ACTIVITY_COLLATION = "spark.firmroll.activityCollation"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

# Settings that cannot be changed in a running session. Recording the Python call site of every
# column expression would double the time it takes to build a plan.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Clean up shuffle files so that a multi-step job needs disk space for only one step at a time.
    SHUFFLE_CLEANUP: "true",
    # The streams accept arbitrarily late data, so use RocksDB to keep their state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "firmroll", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster and caller settings override the recommended defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_CONF | (extra_conf or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def override_conf(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting. Concurrent queries also see the override."""
    previous_value = spark.conf.get(key)
    if previous_value == str(value):
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "10000"))


def get_max_dictionary_bytes(spark: SparkSession) -> int:
    """Return the dictionary broadcast threshold; larger dictionaries are matched with a join."""
    return int(spark.conf.get(MAX_DICTIONARY_BYTES, str(4 * 1024 * 1024)))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size per micro-batch; a larger backlog spans several batches."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(256 * 1024**3)))


def get_num_state_buckets(spark: SparkSession) -> int:
    """Return the number of buckets per state table; updates rewrite only the affected buckets."""
    return int(spark.conf.get(STATE_BUCKETS, "16"))


def get_activity_collation(spark: SparkSession) -> str | None:
    """Return the collation for sorting activities, such as 'sk', or None for code point order."""
    return spark.conf.get(ACTIVITY_COLLATION, None)
