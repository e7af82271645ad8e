"""Compact the small files left by frequent appends into a few files per date partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import settings
from cambista.functions.columns import sum_or_zero
from cambista.functions.money import is_finite
from cambista.functions.times import utc_date
from cambista.operators.lookup import lookup_join
from cambista.sources.files import Location
from cambista.sources.tables import parquet_scan, write_table
from cambista.sources.workspace import materialize


def run_compaction(
    spark: SparkSession, source: str, output: str, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Compact a converted table into `output`, partitioned by the date of `timestamp`.

    Each date gets at most ``ceil(row count / rows_per_file)`` files, so large partitions are
    written by many tasks and small ones by a single task. The source is never modified, so it
    stays intact if the job fails.
    """
    source_uri, output_uri = (
        Location(spark, path).uri() + "/" for path in (source, output)
    )
    if source_uri.startswith(output_uri) or output_uri.startswith(source_uri):
        raise ValueError("a table can't be compacted into its own folder")
    table = parquet_scan(spark, source)
    with_date = table.withColumn("event_date", utc_date("timestamp"))
    file_counts = materialize(
        with_date.groupBy("event_date").agg(
            F.ceil(F.count("*") / rows_per_file).alias("_n_files")
        )
    )
    n_files = file_counts.agg(F.sum("_n_files")).collect()[0][0] or 0
    n_partitions = max(n_files, settings.get_shuffle_partitions(spark))
    # Salting by file path and row index separates duplicate rows and is stable across task retries.
    salted = with_date.withColumn(
        "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    repartitioned = (
        lookup_join(salted, file_counts, ["event_date"])
        .repartition(n_partitions, "event_date", F.pmod("_place", "_n_files"))
        .select(with_date.columns)
    )
    return write_table(repartitioned, output, partition_by=["event_date"])


def build_partition_report(compacted: DataFrame) -> DataFrame:
    """Report the row count, time range, sum of finite USD amounts and file count per date."""
    return (
        compacted.select("*", "_metadata.file_path")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            sum_or_zero("amount_usd", is_finite("amount_usd")).alias("total_usd"),
            F.count_distinct("file_path").alias("n_files"),
        )
    )
