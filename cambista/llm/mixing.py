"""Mix sources to target weights in fixed-length blocks, using only built-in Spark functions.

Each source's words are packed into blocks. Every output shard samples how many blocks it gets from
each source; those slots are mapped through a pseudorandom permutation of the source's block indices,
a new one for each epoch, and are joined to the blocks by index. Only positions are shuffled, never
texts, and all randomness comes from seeded hashes, so reruns and task retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambista import settings
from cambista.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    text_or_empty,
)
from cambista.operators.lookup import null_safe_join, lookup_join
from cambista.operators.ordered import (
    SlicedWindow,
    remaining_sum,
    row_number,
    running_sum,
)

_WHITESPACE = r"\x20\x09-\x0D"
_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixLayout:
    """Layout of a mix: words per block, average blocks per shard, and the random seed."""

    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 0


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``source`` and ``size`` in words, after `deduplicate_by_id`.

    A null text has size 0, and a null source is treated as a source of its own.
    """
    size = (
        F.regexp_count("text", F.lit(f"[^{_WHITESPACE}]+")).cast("long").alias("size")
    )
    sizes = deduplicate_by_id(docs, text_or_empty(), "source").select(
        "doc_id", "source", size
    )
    return stored(sizes, "document-sizes")


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with null last."""
    sources = sizes.select(
        "source", F.col("source").isNull().alias("is_null")
    ).distinct()
    sources = stored(sources, "sources")
    ranked = SlicedWindow(sources, [], ["is_null", "source"]).scan(
        sources, place=row_number()
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    weight = F.get(weight_array, ((F.col("place") - 1) % len(weights)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float = 1.0, max_epochs: float = 1.0
) -> DataFrame:
    """Allocate `scale` times the total word count to the sources in proportion to ``weight``.

    Each ``target`` is capped at `max_epochs` times its ``source_size``, and the excess is
    redistributed until no source exceeds its cap. A source without a positive weight gets a target
    of 0, and multiple positive weights for one source are summed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight_sums = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(max_epochs)
    sources = stored(
        null_safe_join(totals, weight_sums, ["source"], "left"), "source-weights"
    )
    budget = scale * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources reach their caps in this order. For each source, assume all earlier
    # ones are capped and compute the remaining words per unit weight; the true level is the maximum.
    weighted = sources.dropna(subset="weight").withColumn("fills_at", cap / weight)
    cumulative = SlicedWindow(weighted, [], ["fills_at", "source"]).scan(
        weighted, caps=running_sum(cap), later=remaining_sum(weight)
    )
    levels = (budget - (F.col("caps") - cap)) / (F.col("later") + weight)
    level = cumulative.agg(F.max(levels)).first()[0] or 0.0
    target = F.least(cap, F.coalesce(weight, F.lit(0.0)) * level)
    return sources.select("source", "source_size", target.alias("target"))


def mix_sources(
    sizes: DataFrame, targets: DataFrame, layout: MixLayout = MixLayout()
) -> DataFrame:
    """Return the document spans in the mix, totalling each source's rounded target in words.

    Each row covers ``n_words`` of ``doc_id`` starting at ``first_word``, placed at ``offset`` in
    the block that fills ``slot`` of ``source`` in ``shard``. A source repeats only after it is
    exhausted, in a new ``epoch``. Empty documents produce no spans.
    """
    slots = _choose_blocks(_draw_slots(targets, layout), layout)
    spans = null_safe_join(
        _pack_blocks(sizes, layout), slots.hint("merge"), ["source", "block"]
    )
    n_words = F.least("n_words", F.col("room") - F.col("offset"))
    output_cols = [
        "shard",
        "source",
        "slot",
        "epoch",
        "offset",
        "doc_id",
        "size",
        "first_word",
    ]
    return spans.where(n_words > 0).select(*output_cols, n_words.alias("n_words"))


def mixed_documents(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per sampled document and epoch, with the text reduced to the selected spans.

    A fully selected document keeps its original text. All other columns are unchanged.
    """
    is_partial = F.sum("n_words") < F.max("size")
    runs = F.when(
        is_partial, F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
    )
    plans = stored(spans.groupBy("doc_id", "epoch").agg(runs.alias("runs")), "mix-plan")
    rows = deduplicate_by_id(
        docs, text_or_empty(), "source", F.struct("*").alias("row")
    )
    words = F.regexp_extract_all(
        "text", F.lit(f"\\G[{_WHITESPACE}]*+[^{_WHITESPACE}]++[{_WHITESPACE}]*+"), 0
    )

    def extract_spans(tokens: Column) -> Column:
        slices = F.transform(
            "runs", lambda run: F.slice(tokens, run.first_word + 1, run.n_words)
        )
        return F.array_join(F.flatten(slices), "")

    # Wrap the words in a single-element array so the text is split once, not once per span.
    excerpt = F.when(
        F.col("runs").isNotNull(), F.transform(F.array(words), extract_spans)[0]
    )
    mixed = F.col("row").withField("text", F.coalesce(excerpt, "text"))
    return (
        rows.join(broadcast_if_small(plans), "doc_id")
        .select(mixed.alias("row"))
        .select("row.*")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Permute an index with a keyed swap-or-not shuffle, which is a bijection for any `size`."""

    def swap_round(acc: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - acc, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(acc, partner)) < 0, partner
        ).otherwise(acc)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_round
    )


def _pack_blocks(sizes: DataFrame, layout: MixLayout) -> DataFrame:
    """Concatenate each source's documents in random order and split them at block boundaries.

    The sort key is a hash, so equal key ranges partition even the largest source into even stripes.
    """
    width = layout.block_words
    n_stripes = 8 * settings.get_shuffle_partitions(sizes.sparkSession)
    sort_key = F.xxhash64("doc_id", F.lit(layout.seed))
    docs = sizes.where("size > 0").withColumn(
        "stripe", F.floor(sort_key / 2.0**64 * n_stripes)
    )
    stripe_window = Window.partitionBy("source").orderBy("stripe")
    stripes = docs.groupBy("source", "stripe").agg(
        (F.sum(F.sum("size")).over(stripe_window) - F.sum("size")).alias("stripe_start")
    )
    end_in_stripe = F.sum("size").over(
        Window.partitionBy("source", "stripe").orderBy(sort_key, "doc_id")
    )
    doc_offsets = null_safe_join(docs, stripes.hint("merge"), ["source", "stripe"])
    doc_offsets = doc_offsets.withColumn("end", F.col("stripe_start") + end_in_stripe)
    start = F.col("end") - F.col("size")
    end = F.col("end")
    blocks = F.explode(F.sequence(_div(start, width), _div(end - 1, width)))
    block_start = F.col("block") * width
    span_start = F.greatest(start, block_start)
    return doc_offsets.withColumn("block", blocks).select(
        "source",
        "block",
        "doc_id",
        "size",
        (span_start - block_start).alias("offset"),
        (span_start - start).alias("first_word"),
        (F.least(end, block_start + width) - span_start).alias("n_words"),
    )


def _draw_slots(targets: DataFrame, layout: MixLayout) -> DataFrame:
    """Sample each source's slot count per shard, then number its slots across the shards.

    Every slot is assigned to a shard uniformly at random. The counts are thus multinomial given
    the sources' totals, so shards vary randomly while every source meets its target and its cap.
    """
    width = layout.block_words
    size = F.col("source_size")
    target = F.round("target").cast("long")
    full_epochs = _div(target, size)
    n_blocks = _div(size + width - 1, width)
    quotas = targets.where(target > 0).select(
        "source",
        "source_size",
        n_blocks.alias("n_blocks"),
        target.alias("wanted"),
        (full_epochs * n_blocks + _div(target % size + width - 1, width)).alias(
            "n_slots"
        ),
    )
    total_slots = quotas.agg(F.sum("n_slots")).first()[0] or 0
    n_shards = total_slots // layout.shard_blocks + 1
    batch_size = F.lit(layout.shard_blocks)

    # Sample in batches so that no single task generates all the draws for a large source.
    last_slot = F.col("n_slots") - 1
    batches = quotas.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), last_slot, batch_size))
    )
    draws = batches.repartition("source", "batch").withColumn(
        "draw",
        F.explode(
            F.sequence("batch", F.least(F.col("batch") + batch_size - 1, last_slot))
        ),
    )
    shard = F.pmod(F.xxhash64("source", "draw", F.lit(layout.seed)), F.lit(n_shards))
    counts = stored(
        draws.groupBy("source", shard.alias("shard")).count(), "shard-counts"
    )
    slot_ranges = SlicedWindow(counts, ["source"], ["shard"]).scan(
        counts, end=running_sum("count")
    )
    slots = F.explode(F.sequence(F.col("end") - F.col("count"), F.col("end") - 1))
    repartitioned = lookup_join(slot_ranges, quotas, ["source"]).repartition(
        "source", "shard"
    )
    return repartitioned.withColumn("slot", slots)


def _choose_blocks(slots: DataFrame, layout: MixLayout) -> DataFrame:
    """Assign each slot its epoch, block and ``room``, the words remaining in the source's target.

    A source's last block may be partial, and then stays last in every epoch. Only full blocks are
    permuted.
    """
    epoch = _div(F.col("slot"), F.col("n_blocks"))
    index = F.col("slot") % F.col("n_blocks")
    n_full = _div(F.col("source_size"), layout.block_words)
    key = F.xxhash64("source", epoch, F.lit(layout.seed))
    block = F.when(index < n_full, permute_index(index, n_full, key)).otherwise(index)
    remaining = (
        F.col("wanted") - epoch * F.col("source_size") - index * layout.block_words
    )
    return slots.select(
        "shard",
        "source",
        "slot",
        epoch.alias("epoch"),
        block.alias("block"),
        remaining.alias("room"),
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
