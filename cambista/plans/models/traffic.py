"""Forecast of hourly donation message volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.times import bucket_index, bucket_start
from cambista.plans.inputs import read_archived_donations
from cambista.sources.workspace import materialize

_DAY, _WEEK = 24, 168
# Weeks of history at which weekly and daily seasonality are weighted equally.
_WEEKS_FOR_EQUAL_WEIGHT = 24


def backtest_traffic(donations: DataFrame) -> DataFrame:
    """Forecast hourly traffic for the archive's last seven days, training on the earlier hours.

    The forecast is a weighted average of the hour-of-day and hour-of-week median counts. Medians
    are robust to non-seasonal spikes from appeals and delayed deliveries.
    """
    spark = donations.sparkSession
    counts = materialize(
        donations.groupBy(bucket_index("received_at", "1 hour").alias("hour")).agg(
            F.count("*").alias("actual_rows")
        )
    )
    first_hour, last_hour = (
        counts.agg(F.min("hour"), F.max("hour")).fillna(0).collect()[0]
    )
    end_hour = (last_hour // _DAY + 1) * _DAY
    hourly_series = (
        spark.range(first_hour, end_hour)
        .toDF("hour")
        .join(counts, "hour", "left")
        .fillna(0)
        .withColumns({"of_day": F.pmod("hour", _DAY), "of_week": F.pmod("hour", _WEEK)})
    )
    is_training = F.col("hour") < end_hour - _WEEK
    # Each median aggregates one count per day or week, regardless of the number of donations.
    training = hourly_series.where(is_training)
    median_count = F.median("actual_rows")
    daily = training.groupBy("of_day").agg(median_count.alias("daily"))
    weekly = training.groupBy("of_week").agg(
        median_count.alias("weekly"), F.count("*").alias("n_weeks")
    )
    weekly_weight = F.col("n_weeks") / (F.col("n_weeks") + _WEEKS_FOR_EQUAL_WEIGHT)
    blended_forecast = weekly_weight * F.col("weekly") + (1 - weekly_weight) * F.col(
        "daily"
    )
    global_mean = counts.where(is_training).agg(
        F.sum("actual_rows") / max(end_hour - _WEEK - first_hour, 1)
    )
    return (
        hourly_series.where(~is_training & F.lit(first_hour < end_hour - _WEEK))
        .join(daily, "of_day", "left")
        .join(weekly, "of_week", "left")
        .select(
            bucket_start("hour", "1 hour").alias("hour_start"),
            "actual_rows",
            F.coalesce(blended_forecast, "daily", global_mean.scalar()).alias(
                "predicted_rows"
            ),
        )
    )


def giving_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly traffic for the archive's last week, for cluster sizing."""
    return backtest_traffic(read_archived_donations(spark, data_dir))
