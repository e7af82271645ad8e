"""Tuning settings, read from the session config so that ``--conf`` can set them per run."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.cambista.broadcastBytes"
FILES_PER_BATCH = "spark.cambista.filesPerBatch"
MIN_SLICE_ROWS = "spark.cambista.minSliceRows"
STREAM_SALTS = "spark.cambista.streamSalts"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for the measured size of a join's smaller side."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_files_per_batch(spark: SparkSession) -> int | None:
    """Return the maximum number of landing files per micro-batch, or None if unlimited."""
    return int(spark.conf.get(FILES_PER_BATCH, "0")) or None


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a group is worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "20000"))


def get_stream_salts(spark: SparkSession) -> int | None:
    """Return the salt count per time bucket for streaming joins, or None to infer it from data."""
    return int(spark.conf.get(STREAM_SALTS, "0")) or None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.conf.get("spark.master", "")
    return master == "local" or master.startswith("local[")


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
