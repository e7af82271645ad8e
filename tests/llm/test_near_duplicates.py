"""Tests comparing MinHash with exact Jaccard similarity, and clustering with brute force."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cambista.llm import linking
from cambista.llm.darts import WeightedSets, minhash_signatures, weighted_shingles
from cambista.llm.linking import connected_components, link_within_groups
from cambista.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from cambista.llm.queries import duplicate_classes
from tests.builders import make_df
from tests.comparison import collect_sorted_rows, read_input_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return dict(enumerate(labels))


def reference_duplicate_classes(texts):
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    similar_pairs = [
        (i, j) for (i, a), (j, b) in pairs if 5 * (a & b).total() >= 4 * (a | b).total()
    ]
    return reference_connected_components(len(texts), similar_pairs)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("n_elements", [1, 3, 5000])
def test_minhash_estimates_weighted_jaccard_similarity(n_elements):
    rng = np.random.default_rng(n_elements)
    weights = rng.uniform(0.1, 4, (2, n_elements))
    elements = np.tile(rng.integers(2**64, size=n_elements, dtype=np.uint64), 2)
    signature_a, signature_b = minhash_signatures(
        WeightedSets(elements, weights.ravel(), np.arange(3) * n_elements), 8000
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.02
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(random.Random(n), n) for n in range(0, 300, 3)]
    batch_signatures = minhash_signatures(weighted_shingles(pa.array(texts), 5), 160)
    individual_signatures = [
        minhash_signatures(weighted_shingles(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert batch_signatures.all() and (batch_signatures == individual_signatures).all()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    edges = [*itertools.pairwise(range(100)), *itertools.pairwise(shuffled_nodes)]
    edges += [(299, node) for node in range(200, 300)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    actual = collect_sorted_rows(
        connected_components(make_df(spark, "node BIGINT, root BIGINT", edges))
    )
    expected = reference_connected_components(400, edges).items()
    assert sorted(actual) == [(node, root) for node, root in expected if node != root]


def link_close_numbers(spark, values, block_members):
    def make_matcher(payloads):
        numbers = payloads.to_numpy()
        return (
            lambda index, candidate_indices: abs(
                numbers[candidate_indices] - numbers[index]
            )
            <= 1
        )

    members = make_df(
        spark, "node BIGINT, payload BIGINT", enumerate(values)
    ).withColumns({"group": F.lit(7).cast("long"), "group_bytes": F.lit(len(values))})
    return collect_sorted_rows(link_within_groups(members, make_matcher, block_members))


@pytest.mark.parametrize("block_members", [10, 50, 100])
def test_splitting_group_into_blocks_preserves_components(spark, block_members):
    rng = random.Random(0)
    values = [rng.choice([5, rng.randrange(100)]) for _ in range(100)]
    reference_edges = [
        (i, j) for i in range(100) for j in range(i) if abs(values[i] - values[j]) <= 1
    ]
    edges = link_close_numbers(spark, values, block_members)
    assert reference_connected_components(100, edges) == reference_connected_components(
        100, reference_edges
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the input row count of each `_connect_tiles` call."""
    row_counts = []
    original_connect_tiles = linking._connect_tiles
    monkeypatch.setattr(
        linking,
        "_connect_tiles",
        lambda tiles, matcher: row_counts.append(tiles.count())
        or original_connect_tiles(tiles, matcher),
    )
    return row_counts


def test_linking_large_group_of_similar_members_takes_linear_work(spark, tile_rows):
    edges = link_close_numbers(spark, [0, 1] * 500, block_members=20)
    assert set(reference_connected_components(1000, edges).values()) == {0}
    assert sum(tile_rows) < 3000


def test_skips_comparing_texts_that_only_share_a_passage(spark, tile_rows):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    docs = documents(
        spark, [f"{passage} {generate_text(rng, 70)}" for _ in range(3000)]
    )
    clusters = cluster_near_duplicates(docs, sketch_block_bytes=1600)
    assert clusters.where("doc_id = class_id").count() == 3000
    assert sum(tile_rows) < 500


@pytest.mark.parametrize(
    "blocks", [{}, {"sketch_block_bytes": 1600, "text_block_bytes": 8000}]
)
def test_clusters_match_brute_force(spark, blocks):
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(60)),
        *(f"{passage} {generate_text(rng, rng.randrange(5, 60))}" for _ in range(30)),
        *edit_chain,
        base_text.upper().replace(" ", "\n "),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    clusters = cluster_near_duplicates(documents(spark, texts), **blocks)
    assert dict(collect_sorted_rows(clusters)) == reference_duplicate_classes(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    texts = [" ".join(doc_words) for doc_words in (words, words[:84], words[21:])]
    assert collect_sorted_rows(cluster_near_duplicates(documents(spark, texts))) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    texts = (
        read_input_table(sample_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    assert dict(
        collect_sorted_rows(duplicate_classes(spark, sample_dir))
    ) == reference_duplicate_classes(texts)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(untidy_documents):
    duplicates = untidy_documents.withColumn("doc_id", F.col("doc_id") + 10)
    deduplicated = drop_near_duplicates(untidy_documents.union(duplicates))
    assert deduplicated.columns == untidy_documents.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "n_chars") == [
        (1, 29),
        (2, 9),
        (3, None),
    ]
