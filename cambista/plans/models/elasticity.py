"""Elasticity of peso donation amounts with respect to the dollar exchange rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.times import utc_date
from cambista.operators.conversion import valid_donations, valid_quotes
from cambista.operators.quantiles import compute_group_medians
from cambista.plans.inputs import read_archives
from cambista.schemas import DONOR_TYPES

MIN_DAYS = 3
# Floating-point error can make means of equal amounts differ by this much, depending on row count.
_FLOAT_TOLERANCE = 1e-12


def estimate_donation_elasticities(
    donations: DataFrame, quotes: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Regress each donor type's daily mean log amount on the lagged log median exchange rate.

    An `elasticity` of 1 means amounts grow in proportion to the rate, and 0 means no response.
    """
    dated_quotes = valid_quotes(quotes).withColumn("rate_date", utc_date("quote_time"))
    lagged_rates = (
        compute_group_medians(dated_quotes, ["rate_date"], "blue")
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))))
        .withColumns(
            {"event_date": F.date_add("rate_date", "lag_days"), "x": F.ln("median")}
        )
    )
    daily_log_amounts = (
        valid_donations(donations)
        .where(F.col("donor_type").isin(*DONOR_TYPES))
        .groupBy("donor_type", utc_date("timestamp").alias("event_date"))
        .agg(F.avg(F.ln("amount_ars")).alias("y"))
    )
    both_vary = (F.max("x") > F.min("x")) & (F.max("y") - F.min("y") > _FLOAT_TOLERANCE)
    return (
        daily_log_amounts.join(lagged_rates, "event_date")
        .groupBy("donor_type", "lag_days")
        .agg(
            F.count("*").alias("n_days"),
            F.when(both_vary, F.regr_slope("y", "x")).alias("elasticity"),
            F.try_divide(
                F.covar_pop("y", "x"), F.stddev_pop("y") * F.stddev_pop("x")
            ).alias("correlation"),
        )
        .where((F.col("n_days") >= MIN_DAYS) & F.col("elasticity").isNotNull())
    )


def giving_after_rate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the exchange rate elasticity of daily donation size at lags of 0 to 7 days."""
    return estimate_donation_elasticities(*read_archives(spark, data_dir))
