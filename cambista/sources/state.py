"""Streaming state store configuration. A checkpoint keeps the provider used on its first run."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from cambista import settings

# Store state off-heap, with changelog checkpointing.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use RocksDB for queries started in this block, unless a provider is already configured."""
    return settings.session_defaults(spark, _ROCKSDB_SETTINGS)
