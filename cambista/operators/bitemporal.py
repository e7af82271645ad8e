"""Point-in-time correct as-of join, using only the quotes received by the time a fact arrived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.functions.times import Duration, bucket_index, within_age
from cambista.operators.lookup import row_hash
from cambista.operators.ordered import SlicedWindow, row_number, running_max
from cambista.operators.temporal import MAX_QUOTE_AGE, asof_join
from cambista.sources.workspace import materialize


def known_asof_join(
    facts: DataFrame, quotes: DataFrame, max_age: Duration = MAX_QUOTE_AGE
) -> DataFrame:
    """Run an inner `asof_join` using only quotes with `received_at` no later than the fact's.

    Fact rows must be unique, which holds if they include their id. For most facts the latest quote
    arrived on time, so only the remainder are shuffled to search for an earlier one.
    """
    value_cols = [name for name in quotes.columns if name != "received_at"]
    order_cols = [
        "quote_time",
        *(name for name in value_cols if name != "quote_time"),
        "_promptness",
    ]
    quotes = quotes.dropna(subset="quote_time").select(
        *value_cols,
        F.col("received_at").alias("_known_at"),
        (-F.unix_micros("received_at")).alias("_promptness"),
    )
    ranked_quotes = SlicedWindow(quotes, [], order_cols).scan(
        quotes, _number=row_number()
    )
    ranked_quotes = materialize(
        ranked_quotes.select("_number", "_known_at", *value_cols)
    )
    matched = asof_join(facts, ranked_quotes, max_age, tie_break=["_number"])
    is_on_time = F.col("_known_at") <= F.col("received_at")
    unresolved = materialize(
        matched.where(~is_on_time).select(*facts.columns, "_number")
    )
    output_cols = [*facts.columns, *value_cols]
    return (
        matched.where(is_on_time)
        .select(output_cols)
        .unionByName(
            _latest_known_before(unresolved, ranked_quotes, max_age).select(output_cols)
        )
    )


def _latest_known_before(
    facts: DataFrame, ranked_quotes: DataFrame, max_age: Duration
) -> DataFrame:
    """Join each fact to the latest already-received quote below its `_number`, within `max_age`.

    Quotes are grouped into aligned blocks of 1, 2, 4 and so on, up to a size that covers all quotes
    within `max_age`. Each fact probes the nearest preceding full block of each size. With a block
    sorted by arrival time, the match is a running maximum, so the work per fact is logarithmic in
    the number of quotes within `max_age`.
    """
    bucket_counts = ranked_quotes.groupBy(bucket_index("quote_time", max_age)).count()
    max_candidates = 2 * (bucket_counts.agg(F.max("count")).collect()[0][0] or 0)
    block_sizes = F.explode(
        F.lit([1 << bit for bit in range(max_candidates.bit_length() + 1)])
    )
    block_id = F.call_function("div", F.col("_number"), F.col("_size"))
    block_quotes = ranked_quotes.withColumn("_size", block_sizes).select(
        "_size",
        block_id.alias("_block"),
        F.col("_known_at").alias("received_at"),
        F.lit(False).alias("_is_fact"),
        F.col("_number").alias("_scatter"),
        F.struct(ranked_quotes.columns).alias("_quote"),
    )
    probes = facts.withColumn("_size", block_sizes).withColumns(
        {"_block": block_id - 1, "_is_fact": F.lit(True), "_scatter": row_hash(facts)}
    )
    blocks = probes.unionByName(block_quotes, allowMissingColumns=True)
    window = SlicedWindow(
        blocks, ["_size", "_block"], ["received_at", "_is_fact", "_scatter"]
    )
    return (
        window.scan(blocks, _best=running_max("_quote"))
        .where("_is_fact")
        .groupBy(facts.drop("_number").columns)
        .agg(F.max("_best").alias("_best"))
        .select("*", "_best.*")
        .where(within_age("timestamp", "quote_time", max_age))
    )
