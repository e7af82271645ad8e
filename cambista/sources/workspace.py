"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cambista import settings
from cambista.sources.files import Location, UniqueFolder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode defaults to a temp directory.

    On a cluster, a local path may not be a shared mount, so it is validated on first use.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not settings.is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cambista-")
    if spark.sparkContext.getCheckpointDir() is None:
        if (
            not settings.is_local(spark)
            and Location(spark, shared_dir).is_on_local_disk()
        ):
            require_shared_storage(spark, shared_dir)
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def require_shared_storage(spark: SparkSession, path: str) -> None:
    """Write probe rows under `path`, one task per core, and raise unless all can be read back.

    If the path is local to each node, Spark's writes succeed but silently lose rows.
    """
    probe_dir = UniqueFolder(Location(spark, path), "probe")
    n_tasks = spark.sparkContext.defaultParallelism
    probe_df = spark.range(n_tasks, numPartitions=n_tasks)
    try:
        probe_df.write.parquet(probe_dir.path)
        n_read = spark.read.schema(probe_df.schema).parquet(probe_dir.path).count()
    finally:
        probe_dir.remove()
    if n_read != n_tasks:
        raise RuntimeError(
            f"not all executors share {path}; set spark.checkpoint.dir elsewhere"
        )


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's tables and checkpoints."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
