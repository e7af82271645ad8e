"""Incrementally maintain a table of daily ARS totals per campaign."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cambista import schemas
from cambista.functions.times import bucket_start, utc_date, utc_week
from cambista.operators.conversion import archive_to_decoded, valid_donations
from cambista.sources.tables import parquet_scan, table_path, write_table
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import new_work_folder

DAILY_TOTALS_SCHEMA = (
    "campaign_id STRING, event_date DATE, n_donations BIGINT, total_ars DOUBLE, max_ars DOUBLE, "
    "n_loads BIGINT, last_load DATE"
)
# A version encodes a load's Monday, in days since the epoch, followed by its donation count.
_VERSIONS_PER_DAY = 10**15


def weekly_loads(donations: DataFrame) -> DataFrame:
    """Aggregate donations by campaign, event date and arrival week (`last_load`, its Monday)."""
    event_date = utc_date("timestamp")
    arrival_week = utc_week("received_at")
    return donations.groupBy(
        "campaign_id", event_date.alias("event_date"), arrival_week.alias("last_load")
    ).agg(
        F.count("*").alias("n_donations"),
        F.sum("amount_ars").alias("total_ars"),
        F.max("amount_ars").alias("max_ars"),
        F.lit(1).cast("long").alias("n_loads"),
    )


def apply_load(
    table: VersionedTable, loads: DataFrame, week_start: int, n_donations: int
) -> None:
    """Merge one week of `weekly_loads`, unless already applied with as many donations.

    Only the event date partitions in the load are rewritten. Each stored row also keeps its totals
    from before its last load, so a partially loaded week can be replaced when more data arrives.
    """
    is_load_week = F.col("last_load") == F.date_from_unix_date(F.lit(week_start))
    load = loads.where(is_load_week)
    agg_fns = {"max_ars": F.max, "last_load": F.max}

    def sum_prior_weeks(before_col: str) -> Column:
        total = F.col(before_col.removesuffix("_before"))
        return F.sum(F.when(is_load_week, F.col(before_col)).otherwise(total))

    def sum_all_weeks(metric: str) -> Column:
        # A week's count only grows, so among rows covering just this week the largest is the latest.
        n_in_week = F.when(is_load_week & (F.col("n_loads") == 1), F.col("n_donations"))
        updated_total = sum_prior_weeks(f"{metric}_before") + F.max_by(
            metric, n_in_week
        )
        return F.coalesce(updated_total, F.sum(metric))

    for metric in ("n_donations", "total_ars", "n_loads"):
        load = load.withColumn(
            f"{metric}_before", F.lit(0).cast(load.schema[metric].dataType)
        )
        agg_fns |= {metric: sum_all_weeks, f"{metric}_before": sum_prior_weeks}
    table.accumulate(
        load, agg_fns, version=week_start * _VERSIONS_PER_DAY + n_donations
    )


def run_daily_totals(
    spark: SparkSession, archive: str, output: str, until: str | None = None
) -> DataFrame:
    """Apply the archive's pending weekly loads, in order, to the table at `output`.

    The archive is read once, starting from the last loaded week. If that week has new donations,
    it is reloaded and still counts as one load. If `until` is set, weeks ending after that date
    are excluded.
    """
    table = VersionedTable(spark, output, partition_by="event_date")
    pending = valid_donations(
        archive_to_decoded(
            parquet_scan(spark, archive, schemas.DONATION_HISTORY_SCHEMA)
        )
    )
    if table.version is not None:
        resume_at = bucket_start(F.lit(table.version // _VERSIONS_PER_DAY), "1 day")
        pending = pending.where(F.col("received_at") >= resume_at)
    if until:
        pending = pending.where(
            F.date_add(utc_week("received_at"), 7) <= F.lit(until).cast("date")
        )
    loads = weekly_loads(pending).hint("rebalance", "last_load")
    loads = write_table(loads, new_work_folder(spark, "weekly-loads"), ["last_load"])
    weekly_counts = loads.groupBy(F.unix_date("last_load")).sum("n_donations").collect()
    for week_start, n_donations in sorted(weekly_counts):
        apply_load(table, loads, week_start, n_donations)
    return table.read(DAILY_TOTALS_SCHEMA).select(
        StructType.fromDDL(DAILY_TOTALS_SCHEMA).names
    )


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily ARS totals per campaign from weekly loads; late arrivals update past dates."""
    archive = table_path(data_dir, "donation_history")
    return run_daily_totals(spark, archive, new_work_folder(spark, "daily-totals"))
