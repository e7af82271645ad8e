"""Tests for source mixing: budget allocation, block and shard layout, and output texts."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cambista.llm.mixing import (
    MixLayout,
    document_sizes,
    mix_sources,
    mixed_documents,
    permute_index,
    source_targets,
)
from cambista.llm.queries import source_mix, upsampled_targets
from tests.builders import make_df
from tests.comparison import collect_sorted_rows, read_input_table
from tests.llm.corpora import documents

SIZES_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def reference_budget_allocation(sizes, weights, budget, max_epochs):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        capped_targets |= {
            source: max_epochs * sizes[source] for source in sources_over_cap
        }


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_source_mix_matches_reference_budget_allocation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sizes = Counter()
    sampled_sizes = Counter()
    texts = dict(
        collect_sorted_rows(read_input_table(data_dir, "documents"), "doc_id", "text")
    )
    rows = source_mix(spark, data_dir).collect()
    for row in rows:
        assert row.size == len((texts.pop(row.doc_id) or "").encode().split())
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = reference_budget_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    assert not texts
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5


@pytest.mark.parametrize(
    "scale, a, b", [(0.1, 10.0, 30.0), (1, 100.0, 300.0), (9, 300.0, 300.0)]
)
def test_target_is_zero_for_missing_weight_or_empty_source(spark, scale, a, b):
    sizes = make_df(
        spark,
        SIZES_SCHEMA,
        [(n, source, 100 * (n < 4)) for n, source in enumerate("abcde")],
    )
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", None), ("e", 5.0)],
    )
    targets = collect_sorted_rows(
        source_targets(sizes, weights, scale, max_epochs=3), "source", "target"
    )
    assert [target for _, target in targets] == pytest.approx([a, b, 0, 0, 0])


def test_permute_index_is_bijective_and_key_dependent(spark):
    cases = [
        (size, key, index)
        for size in (1, 2, 3, 64, 97)
        for key in (0, 1)
        for index in range(size)
    ]
    df = make_df(spark, "size BIGINT, key BIGINT, at BIGINT", cases)
    permutations = defaultdict(list)
    for row in df.withColumn(
        "to", permute_index(*map(F.col, ["at", "size", "key"]))
    ).collect():
        permutations[row.size, row.key].append(row.to)
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert abs(statistics.correlation(permutations[97, 0], range(97))) < 0.3
    assert abs(statistics.correlation(permutations[97, 0], permutations[97, 1])) < 0.3


def test_mix_sources_fills_blocks_balances_shards_and_is_deterministic(
    spark, either_size
):
    rng = random.Random(0)
    rows = [
        (n, rng.choice(["hot", "hot", "cold", None]), rng.randrange(90))
        for n in range(400)
    ]
    sizes = make_df(spark, SIZES_SCHEMA, rows)
    layout = MixLayout(block_words=16, shard_blocks=200)
    targets = upsampled_targets(sizes)
    segments = mix_sources(sizes, targets, layout).collect()
    assert set(mix_sources(sizes.repartition(5), targets, layout).collect()) == set(
        segments
    )

    blocks, word_counts = defaultdict(list), Counter()
    for segment in segments:
        blocks[segment.shard, segment.source, segment.slot] += range(
            segment.offset, segment.offset + segment.n_words
        )
        word_counts.update(
            (segment.doc_id, segment.epoch, segment.first_word + n)
            for n in range(segment.n_words)
        )
    assert max(word_counts.values()) == 1
    assert all(word_index < rows[doc_id][2] for doc_id, _, word_index in word_counts)
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    assert sum(len(offsets) != 16 for offsets in blocks.values()) <= 2 * 3

    blocks_per_shard = Counter(shard for shard, _, _ in blocks)
    hot_blocks_per_shard = Counter(
        shard for shard, source, _ in blocks if source == "hot"
    )
    hot_fractions = [
        hot_blocks_per_shard[shard] / n_blocks
        for shard, n_blocks in blocks_per_shard.items()
    ]
    assert len(set(hot_fractions)) > 5
    assert hot_fractions == pytest.approx(
        [hot_blocks_per_shard.total() / len(blocks)] * len(hot_fractions), abs=0.12
    )


def test_mixed_documents_contain_exactly_the_sampled_words(spark):
    texts = [f" {n}a\t{n}b  {n}c\n{n}d {n}e " for n in range(40)] + [None, " "]
    docs = documents(spark, texts)
    sizes = document_sizes(docs)
    segments = mix_sources(sizes, upsampled_targets(sizes), MixLayout(block_words=2))
    mixed_rows = collect_sorted_rows(mixed_documents(docs, segments), "doc_id", "text")
    expected = Counter(
        word
        for segment in segments.collect()
        for word in texts[segment.doc_id].split()[segment.first_word :][
            : segment.n_words
        ]
    )
    assert Counter(word for _, text in mixed_rows for word in text.split()) == expected
    assert expected.total() == 300
    assert set(enumerate(texts[:40])) <= set(mixed_rows)


def test_mixing_preserves_columns_with_nulls_and_duplicate_ids(spark, untidy_documents):
    sizes = document_sizes(untidy_documents)
    targets = source_targets(sizes, make_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)]))
    mixed_docs = mixed_documents(untidy_documents, mix_sources(sizes, targets))
    assert mixed_docs.columns == untidy_documents.columns
    assert collect_sorted_rows(mixed_docs, "doc_id", "n_chars", "epoch") == [
        (1, 29, "extra"),
        (2, 9, "extra"),
    ]
