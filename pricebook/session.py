"""SparkSession setup shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from pricebook.workspace import is_single_process

_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys are structured so that AQE can split skewed partitions (see operators.joins).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of products and offers, so keep it in RocksDB instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the spark-submit setting is used."""
    builder = SparkSession.builder.appName("pricebook").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # In local mode, the default 200 shuffle partitions create far more files and state stores than needed.
    if is_single_process(spark) and spark.conf.get(_PARTITIONS, None) is None:
        spark.conf.set(_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return spark
