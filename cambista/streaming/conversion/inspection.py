"""Utilities for inspecting the conversion job's output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.sources.tables import parquet_scan
from cambista.streaming.conversion.job import convert_stored_topics


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the row count in `n_rows`.

    For the converted table, this counts donation-quote pairs rather than donations.
    """
    return df.agg(F.count("*").alias("n_rows"))


def preview(df: DataFrame, n_rows: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return up to `n_rows` rows: arbitrary (cheap) or the first by `order_by` (repeatable)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n_rows)


def inspect_output(spark: SparkSession, output: str, n_rows: int = 20) -> DataFrame:
    """Print a preview and the row count of an output directory, even while it is being written.

    Only committed files are read. Return the preview, with the row count in `total_rows`.
    """
    table = parquet_scan(spark, output)
    total_rows = count_rows(table).collect()[0].n_rows
    preview_df = spark.createDataFrame(preview(table, n_rows).toArrow(), table.schema)
    preview_df.show(n_rows)
    print(f"Rows in the table: {total_rows}")
    return preview_df.withColumn("total_rows", F.lit(total_rows).cast("long"))


def inspect_converted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion job and preview 20 output rows, read by path, with the total row count."""
    return inspect_output(spark, convert_stored_topics(spark, data_dir))
