"""Tests that skew-handling operators preserve results while keeping task sizes small."""

import statistics
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cambista import settings
from cambista.functions.columns import deterministic_sum
from cambista.operators import ordered, quantiles
from cambista.operators.lookup import fits_broadcast, lookup_join
from cambista.operators.ordered import SLICE, SlicedWindow
from cambista.operators.sliding import add_trailing_median
from cambista.operators.spelling import find_nearest_words
from tests.builders import HOUR, INF, NAN, at, make_df
from tests.comparison import (
    assert_rows_equal,
    assert_results_equal,
    collect_sorted_rows,
)


def make_skewed_df(spark, n_rows):
    key = F.when(F.col("id") % 3 != 0, F.col("id") % 1000)
    return spark.range(n_rows).select(F.col("id").alias("record_id"), key.alias("key"))


def get_max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "keys, order_type, places",
    [
        (["key"], "DOUBLE", [None, NAN, INF, -INF, 0.0, -0.0, 0.1 + 0.2, 0.3]),
        (["key"], "STRING", [None, "", '"', "a", "\uffee", "🙂"]),
        ([], "TIMESTAMP", [None, at(0), at(1e-6), at(2e-6), at(-2e9)]),
    ],
)
def test_sliced_window_matches_native_window(
    spark, as_if_huge, keys, order_type, places
):
    rng = Random(0)
    groups = ["hot", "hot", None, None, *"abcdef"]
    values = [None, *range(-3, 4)]
    df = make_df(
        spark,
        f"id INT, key STRING, place {order_type}, value BIGINT",
        [(n, *map(rng.choice, (groups, places, values))) for n in range(400)],
    )
    window = Window.partitionBy(*keys).orderBy("place", "id")
    following = window.rowsBetween(1, Window.unboundedFollowing)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    pairs = {
        "sum": (
            ordered.running_sum("value"),
            F.zeroifnull(F.sum("value").over(window)),
        ),
        "rest": (
            ordered.remaining_sum("value"),
            F.zeroifnull(F.sum("value").over(following)),
        ),
        "all": (
            ordered.group_sum("value"),
            F.sum("value").over(Window.partitionBy(*keys)),
        ),
        "min": (ordered.running_min("value"), F.min("value").over(window)),
        "max": (
            ordered.running_max("value", include_row=False),
            F.max("value").over(preceding),
        ),
        "number": (ordered.row_number(), F.count("*").over(window)),
        "seen": (ordered.last_seen("value"), F.last("value", True).over(window)),
        "previous": (ordered.previous("value"), F.lag("value").over(window)),
        "following": (ordered.following("value"), F.lead("value").over(window)),
    }
    sliced_window = SlicedWindow(df, keys, ["place", "id"])
    assert sliced_window.is_sliced
    assert_results_equal(
        sliced_window.scan(df, **{name: pair[0] for name, pair in pairs.items()}).drop(
            SLICE
        ),
        df.withColumns({name: pair[1] for name, pair in pairs.items()}),
    )


def test_hot_key_slices_are_smaller_than_average_partition(spark):
    df = make_skewed_df(spark, 600_000)
    sliced_df = SlicedWindow(df, ["key"], ["record_id"]).with_slices(df)
    assert get_max_group_size(
        sliced_df, "key", SLICE
    ) < 600_000 / settings.get_shuffle_partitions(spark)


def test_slices_stay_small_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set(settings.SHUFFLE_PARTITIONS, "4000")
    session.conf.set(settings.MIN_SLICE_ROWS, "1")
    df = make_skewed_df(session, 90_000)
    sliced_df = SlicedWindow(df, ["key"], ["record_id"]).with_slices(
        df.where("key IS NULL")
    )
    assert np.bincount(sliced_df.toArrow()[SLICE].to_numpy()).max() <= 90_000 / 4000


def test_slice_count_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    n_tasks = 3 * ordered.MAX_SLICES
    session.conf.set(settings.SHUFFLE_PARTITIONS, str(n_tasks))
    session.conf.set(settings.MIN_SLICE_ROWS, "1")
    assert SlicedWindow(session.range(2 * n_tasks), [], ["id"]).n_slices == n_tasks


def test_unskewed_groups_are_not_sliced(spark):
    df = make_skewed_df(spark, 600_000).dropna()
    assert not SlicedWindow(df, ["key"], ["record_id"]).is_sliced


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    lookup_df = make_df(
        spark, "key BIGINT, name STRING", [(None, "hot"), (1, "one"), (1, "uno")]
    )
    with settings.session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            make_skewed_df(spark, 30_000), lookup_df, ["key"], "left"
        )
        with_task_df = joined_df.withColumn("task", F.spark_partition_id())
        name_counts = dict(joined_df.groupBy("name").count().collect())
        assert name_counts == {"hot": 10_000, "one": 20, "uno": 20, None: 19_980}
        assert get_max_group_size(with_task_df.where("name = 'hot'"), "task") < 4_000


def test_string_length_counts_towards_broadcast_limit(spark):
    with settings.session_defaults(spark, {settings.BROADCAST_BYTES: "10000"}):
        assert fits_broadcast(make_df(spark, "title STRING", [("x",)] * 100))
        assert not fits_broadcast(make_df(spark, "title STRING", [("x" * 10_000,)]))


def test_percentiles_are_exact(spark, either_size):
    rng = Random(0)
    groups = {
        size: [float(rng.randrange(20)) for _ in range(size)]
        for size in (1, 2, 5, 10, 300)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(
        spark,
        "record_id INT, key INT, value DOUBLE",
        [(n, *row) for n, row in enumerate(rows)],
    )
    actual_df = (
        quantiles.add_group_rank(df, ["key"], "value")
        .groupBy("key")
        .agg(
            quantiles.median("value").alias("median"),
            quantiles.interpolated_percentile("value", 90).alias("interpolated"),
            quantiles.discrete_percentile("value", 25).alias("discrete"),
        )
    )
    expected = [
        (
            key,
            np.median(v),
            np.percentile(v, 90),
            np.percentile(v, 25, method="inverted_cdf"),
        )
        for key, v in groups.items()
    ]
    assert_rows_equal(collect_sorted_rows(actual_df), expected)


def test_trailing_median_is_exact_for_hot_key(spark, either_size):
    rng = Random(0)
    seconds = {
        "hot": range(0, 2 * HOUR + 1, 12),
        "calm": range(0, 9 * HOUR, 1200),
        "lone": [5],
    }
    rows = [
        (key, t, float(rng.randrange(50)))
        for key, times in seconds.items()
        for t in times
    ]
    expected = []
    for key, time, value in rows:
        window_values = [v for k, t, v in rows if k == key and 0 < time - t <= HOUR]
        median = statistics.median(window_values) if window_values else None
        expected.append((key, at(time), value, len(window_values), median))
    df = make_df(
        spark, "key STRING, time TIMESTAMP, value DOUBLE", [row[:3] for row in expected]
    )
    assert_rows_equal(
        collect_sorted_rows(add_trailing_median(df, "key", "time", "value", "1 hour")),
        expected,
    )


def generate_single_edit_variants(text, alphabet):
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return {
        left + char + right[skip:]
        for left, right in splits
        for char in ["", *alphabet]
        for skip in (0, 1)
    }


def test_find_nearest_words_matches_brute_force(spark):
    alphabet = "ab🙂"
    suffixes = [
        "".join(letters) for n in range(5) for letters in product(alphabet, repeat=n)
    ]
    texts = {prefix + suffix for suffix in suffixes for prefix in ("", "a" * 62)}
    words = set(Random(0).sample(sorted(texts), 40))
    expected = []
    for text in texts:
        matches = {text} & words or generate_single_edit_variants(
            text, alphabet
        ) & words
        expected += (
            [(text, int(text not in words), len(matches), min(matches))]
            if matches
            else []
        )
    input_dfs = make_df(spark, "text STRING", zip(texts)), make_df(
        spark, "word STRING", zip(words)
    )
    assert_rows_equal(collect_sorted_rows(find_nearest_words(*input_dfs)), expected)


def test_deterministic_sum_is_order_independent(spark):
    rng = Random(0)
    terms = [rng.lognormvariate(0, 4) for _ in range(500)]
    orderings = terms, sorted(terms), sorted(terms, reverse=True)
    sums = {
        make_df(spark, "x DOUBLE", zip(x)).agg(deterministic_sum("x")).first()[0]
        for x in orderings
    }
    assert list(sums) == [pytest.approx(sum(terms), rel=1e-14)]
