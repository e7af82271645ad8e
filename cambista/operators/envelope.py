"""The lower envelope of overlapping offers: the minimum at every instant, without a range join.

Most offers are undercut in each of their minutes by one that spans that whole minute, so they only
need to be counted. Each remaining offer is split into segments along a grid whose cell width is
between a sixteenth of the offer's duration and its full duration. Every segment then touches a cell
boundary, and segments at the same boundary of a cell are nested, so a running minimum from longest
to shortest finds the few that are not dominated. This leaves one small layer of disjoint periods
per grid and boundary side, and a sweep line takes the minimum across the layers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambista.functions.times import floor_div, micros
from cambista.operators.lookup import lookup_join
from cambista.operators.ordered import (
    SlicedWindow,
    following,
    last_seen,
    running_min,
    running_sum,
)
from cambista.operators.periods import END, START
from cambista.sources.workspace import materialize


def lower_envelope(offers: DataFrame) -> DataFrame:
    """Return disjoint periods with the minimum active `offer` and the active count `n_offers`.

    The input must have `START`, `END` and an `offer` struct that is unique per row. The struct's
    first field is `price`, and the remaining fields break ties.
    """
    offers = materialize(offers.select(START, END, "offer"))
    layers = _drop_dominated_segments(
        _split_into_segments(materialize(_candidate_offers(offers)))
    )
    entry = F.struct("layer", END, "offer")
    layer_events = layers.select(
        F.inline(_boundary_events("entry", entry, F.lit(None)))
    )
    count_events = (
        offers.select(F.inline(_boundary_events("n_added", F.lit(1), F.lit(-1))))
        .groupBy("at")
        .agg(F.sum("n_added").alias("n_added"))
        .where(F.col("n_added") != 0)
    )
    events = layer_events.unionByName(count_events, allowMissingColumns=True)
    return materialize(_sweep_line(materialize(events)))


def _candidate_offers(offers: DataFrame) -> DataFrame:
    """Keep offers that, in at least one minute, are not undercut by an offer spanning all of it."""
    width = micros("1 minute")
    minute = F.col("minute")
    price = F.col("offer.price")
    minutes = F.sequence(floor_div(START, width), floor_div(F.col(END) - 1, width))
    exploded = offers.withColumn("minute", F.explode(minutes))
    price_ceilings = (
        exploded.where(
            (F.col(START) <= minute * width) & (F.col(END) >= (minute + 1) * width)
        )
        .groupBy("minute")
        .agg(F.min(price).alias("ceiling"))
    )
    return (
        lookup_join(exploded, materialize(price_ceilings), ["minute"], "left")
        .where(price <= F.coalesce("ceiling", price))
        .select(offers.columns)
        .distinct()
    )


def _boundary_events(name: str, start_value: Column, end_value: Column) -> Column:
    return F.array(
        F.struct(F.col(START).alias("at"), start_value.alias(name)),
        F.struct(F.col(END).alias("at"), end_value.alias(name)),
    )


def _split_into_segments(offers: DataFrame) -> DataFrame:
    """Split each offer into at most 17 segments, with `gap` as the uncovered width of each cell."""
    level = F.length(F.hex(F.col(END) - F.col(START))) - 1
    width = F.col("width")
    cells = F.sequence(floor_div(START, width), floor_div(F.col(END) - 1, width))
    cell_start = F.col("cell") * width
    cell_end = (F.col("cell") + 1) * width
    return (
        offers.withColumn("width", F.pow(16, level).cast("long"))
        .withColumn("cell", F.explode(cells))
        .select(
            "width",
            (F.col(END) >= cell_end).alias("at_cell_end"),
            "cell",
            (width - (F.least(END, cell_end) - F.greatest(START, cell_start))).alias(
                "gap"
            ),
            "offer",
        )
    )


def _drop_dominated_segments(segments: DataFrame) -> DataFrame:
    """Keep segments that undercut all longer ones, trimmed to where no shorter one is lower."""
    keys = ["width", "at_cell_end", "cell"]
    window = SlicedWindow(segments, keys, ["gap"])
    candidates = segments.groupBy(*keys, "gap").agg(F.min("offer").alias("offer"))
    undominated = window.scan(candidates, least=running_min("offer")).where(
        "offer = least"
    )
    width, gap = F.col("width"), F.col("gap")
    next_gap = F.coalesce("next_gap", "width")
    start = F.col("cell") * width + F.when(F.col("at_cell_end"), gap).otherwise(
        width - next_gap
    )
    return window.scan(undominated, next_gap=following("gap")).select(
        F.when(F.col("at_cell_end"), width).otherwise(-width).alias("layer"),
        start.alias(START),
        (start + next_gap - gap).alias(END),
        "offer",
    )


def _sweep_line(events: DataFrame) -> DataFrame:
    # There are two layers per power of 16, so at most 32 rows are collected.
    layers = [
        layer for (layer,) in events.select("entry.layer").dropna().distinct().collect()
    ]
    latest_by_layer = {
        f"latest_{index}": last_seen(
            F.when(F.col("entry.layer") == layer, F.col("entry"))
        )
        for index, layer in enumerate(sorted(layers))
    }
    events = events.withColumn("layer", F.col("entry.layer"))
    sweep_state = SlicedWindow(events, [], ["at", "layer", "n_added"]).scan(
        events,
        n_offers=running_sum("n_added"),
        next_at=following("at"),
        **latest_by_layer,
    )
    active_offers = [
        F.when(F.col(name)[END] > F.col("at"), F.col(name)["offer"])
        for name in latest_by_layer
    ]
    return sweep_state.where(
        (F.col("n_offers") > 0) & (F.col("at") < F.col("next_at"))
    ).select(
        F.col("at").alias(START),
        F.col("next_at").alias(END),
        F.array_min(F.array("entry.offer", *active_offers)).alias("offer"),
        "n_offers",
    )
