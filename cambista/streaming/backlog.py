"""Run a streaming job over the currently available input to produce a result table."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cambista.sources.sinks import AVAILABLE_NOW
from cambista.sources.workspace import new_work_folder


def run_backlog(
    spark: SparkSession, start_query: Callable[..., StreamingQuery], *inputs, **options
) -> str:
    """Run a job over all available input in a new working directory and return its output path."""
    work_dir = new_work_folder(spark, start_query.__name__.removeprefix("start_"))
    paths = {"output": f"{work_dir}/table", "checkpoint": f"{work_dir}/checkpoint"}
    start_query(
        spark, *inputs, **paths, trigger=AVAILABLE_NOW, **options
    ).awaitTermination()
    return paths["output"]
