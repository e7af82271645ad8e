"""Market quotes, validated and deduplicated into one time series per provider."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.functions.money import is_finite_positive
from cambista.operators.ordered import SlicedWindowFunction, SlicedWindow, following
from cambista.operators.periods import END, START


def valid_deliveries(market_quotes: DataFrame) -> DataFrame:
    """Keep batch or streaming quotes with a provider, an event time and a finite, positive `blue`."""
    return market_quotes.where(
        F.col("provider").isNotNull()
        & F.col("event_time").isNotNull()
        & is_finite_positive("rates.blue")
    ).select(
        "quote_id", "provider", "event_time", "rates.blue", "rates.mep", "received_at"
    )


class MarketSeries:
    """An archive of market quotes, with redeliveries deduplicated and corrections applied.

    `quotes` holds the delivery with the highest `quote_id` for each provider and event time.
    `deliveries` holds all valid deliveries and is cheaper to sample.
    """

    def __init__(self, market_quotes: DataFrame):
        self.deliveries = valid_deliveries(market_quotes).drop("received_at")
        self.quotes = self.deliveries.groupBy("provider", "event_time").agg(
            F.max("quote_id").alias("quote_id"),
            F.max_by("blue", "quote_id").alias("blue"),
            F.max_by("mep", "quote_id").alias("mep"),
        )

    @cached_property
    def _by_provider(self) -> SlicedWindow:
        return SlicedWindow(self.deliveries, ["provider"], ["event_time"])

    def scan(
        self, quotes: DataFrame, **window_functions: SlicedWindowFunction
    ) -> DataFrame:
        """Evaluate window functions partitioned by provider and ordered by event time."""
        return self._by_provider.scan(quotes, **window_functions)

    def in_force(self, max_age_micros: int) -> DataFrame:
        """Return each quote's validity period: until its provider's next, up to `max_age_micros`."""
        start = F.unix_micros("event_time")
        end = F.least(F.unix_micros("next_time"), start + max_age_micros)
        return self.scan(self.quotes, next_time=following("event_time")).select(
            "provider", "quote_id", "blue", start.alias(START), end.alias(END)
        )
