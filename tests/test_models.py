"""Tests that check model fits against NumPy references and predictions against held-out data."""

import math
from bisect import bisect_right
from collections import Counter
from datetime import timedelta
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cambista import schemas
from cambista.operators.conversion import archive_to_decoded
from cambista.plans.models.donor_types import donor_type_model, predict_donor_types
from cambista.plans.models.gift_tiers import fit_tiers, gift_size_mixture
from cambista.plans.models.goals import goal_outcome_model
from cambista.plans.models.providers import provider_bias_fit
from cambista.plans.models.segments import FEATURES, campaign_segments, assign_segments
from cambista.plans.models.sketches import estimate_distinct_ids
from cambista.plans.models.suspicion import suspicious_giving_scores
from cambista.plans.models.traffic import backtest_traffic, giving_forecast
from cambista.plans.quality.amounts import monetary_unit_sample
from tests.builders import (
    DAY,
    HOUR,
    INF,
    NAN,
    at,
    make_df,
    make_donation_row,
    make_quote_row,
    write_tables,
)
from tests.comparison import (
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    read_input_table,
)

INVALID_DONATIONS = [
    make_donation_row(-n, 0, amount)
    for n, amount in enumerate([None, NAN, INF, 0.0, -5.0], start=1)
]


def archive(spark, donations):
    return archive_to_decoded(
        make_df(spark, schemas.DONATION_HISTORY_SCHEMA, donations)
    )


def test_gift_tiers_match_reference_expectation_maximisation(spark, awkward_dir):
    amounts = read_input_table(awkward_dir, "donation_history")["amount_ars"].to_numpy()
    x = np.log(amounts[np.isfinite(amounts) & (amounts > 0)])[:, None]
    weight = np.full(3, 1 / 3)
    mean = np.log([3e3, 3e4, 3e5])
    variance = np.ones(3)
    for _ in range(20):
        distance = (x - mean) ** 2 / (2 * variance)
        density = (
            weight
            * np.exp(distance.min(axis=1)[:, None] - distance)
            / np.sqrt(variance)
        )
        posterior = density / density.sum(axis=1, keepdims=True)
        weight = posterior.mean(axis=0)
        mean = (posterior * x).sum(axis=0) / posterior.sum(axis=0)
        variance = np.maximum(
            (posterior * (x - mean) ** 2).sum(axis=0) / posterior.sum(axis=0), 0.01
        )
    expected = list(zip([1, 2, 3], weight, np.exp(mean), np.sqrt(variance)))
    assert_rows_equal(
        collect_sorted_rows(gift_size_mixture(spark, awkward_dir)), expected
    )


def test_gift_tiers_are_numerically_stable_for_extreme_amounts(spark):
    tiers = fit_tiers(
        archive(
            spark, [make_donation_row(0, 0, 1e-300), make_donation_row(1, 0, 1e300)]
        ),
        iterations=3,
    )
    assert np.isfinite(tiers).all()
    assert sum(tier.weight for tier in tiers) == pytest.approx(1)


def test_provider_bias_matches_reference_alternating_means(spark, awkward_dir):
    quotes = run_sql(awkward_dir, "market_series").to_pandas()
    quotes["hour"] = quotes.event_time.dt.floor("h")
    log_medians = np.log(quotes.groupby(["provider", "hour"]).blue.median())
    bias = 0
    for _ in range(10):
        level = (log_medians - bias).groupby("hour").transform("mean")
        bias = (log_medians - level).groupby("provider").transform("mean")
    expected = [
        (name, len(group), math.exp(group.iloc[0]))
        for name, group in bias.groupby("provider")
    ]
    assert_rows_equal(
        collect_sorted_rows(provider_bias_fit(spark, awkward_dir)), expected
    )


def test_segments_recover_synthetic_clusters(spark, tmp_path):
    rng = Random(0)
    donations = [
        *INVALID_DONATIONS,
        *(make_donation_row(0, 0, campaign=None) for _ in range(20)),
    ]
    clusters = zip([1e3, 1e4, 1e5, 1e6], [*schemas.DONOR_TYPES, None], [45, 25, 30, 20])
    for cluster_id, (base_amount, donor_type, n_campaigns) in enumerate(clusters):
        for i in range(10 * n_campaigns):
            amount = base_amount * rng.lognormvariate(0, 0.3)
            donations.append(
                make_donation_row(
                    0, None, amount, f"{cluster_id}-{i % n_campaigns}", donor_type
                )
            )
    data_dir = write_tables(
        tmp_path, donation_history=donations + [make_donation_row(0, 0)] * 9
    )
    actual = collect_sorted_rows(campaign_segments(spark, data_dir))
    assert len(actual) == 120
    assert (
        len({(row[0][0], row[-1]) for row in actual})
        == len({row[-1] for row in actual})
        == 4
    )
    assert collect_sorted_rows(campaign_segments(spark, data_dir)) == actual


@pytest.mark.parametrize(
    "sizes", [[3.0], [3.0] * 9 + [4.0], [3.0] * 30 + [4.0, 5.0, 6.0]]
)
def test_segment_count_matches_distinct_point_count(spark, sizes):
    schema = ", ".join(["campaign_id STRING", *(f"{name} DOUBLE" for name in FEATURES)])
    features_df = make_df(
        spark, schema, [(str(n), size, 0.1, 0.1) for n, size in enumerate(sizes)]
    )
    assert len(
        set(collect_sorted_rows(assign_segments(features_df), "segment"))
    ) == len(set(sizes))


def test_sample_campaigns_are_assigned_to_nearest_centroid(spark, large_sample_dir):
    segments = campaign_segments(spark, large_sample_dir).toArrow().to_pandas()
    points = segments[list(FEATURES)]
    centroids = points.groupby(segments.segment).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 4
        and np.mean(distances.argmin(axis=1) == segments.segment) >= 0.98
    )


def test_distinct_id_estimates_are_within_tolerance_for_each_window(spark, either_size):
    rng, days = Random(0), [0, 1, 2, 6, 7, 8, 20]
    ids = {day: [f"d{rng.randrange(9000)}" for _ in range(2000)] for day in days}
    donations = [
        make_donation_row(0, day * DAY, donation_id=donation_id)
        for day in days
        for donation_id in [*ids[day], ""]
    ]
    actual = sorted(
        collect_sorted_rows(estimate_distinct_ids(archive(spark, donations)))
    )
    assert [row[:2] for row in actual] == [(at(day * DAY).date(), 2000) for day in days]
    for day, row in zip(days, actual):
        windows = ([d for d in days if 0 <= day - d < length] for length in (1, 7, 99))
        exact_counts = [
            len({donation_id for d in window for donation_id in ids[d]})
            for window in windows
        ]
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.03)


def make_donations_by_donor_type():
    rng = Random(0)
    donations = list(INVALID_DONATIONS)
    for record_id in range(3000):
        donor_type = rng.choices(schemas.DONOR_TYPES, [5, 3, 2])[0]
        amount = rng.lognormvariate(12 if donor_type == "corporate" else 9, 0.7)
        campaign = None if donor_type == "anonymous" else rng.choice(["soup", "school"])
        label = (
            donor_type if record_id % 50 else rng.choice([None, "", donor_type.upper()])
        )
        donations.append(
            make_donation_row(
                record_id, None, amount, campaign, label, received=record_id * 900
            )
        )
    return donations


def test_donor_types_are_predicted_without_label_leakage(spark):
    donations_df = archive(spark, make_donations_by_donor_type())
    predictions = collect_sorted_rows(predict_donor_types(donations_df))
    first_held_out = 2999 - 14 * DAY // 900
    assert {row[0] for row in predictions} == {
        *range(first_held_out, 3000),
        *range(0, 3000, 50),
    }
    assert (
        np.mean([known == predicted for _, known, predicted in predictions if known])
        > 0.9
    )
    masked_label = F.when(F.col("record_id") < first_held_out, F.col("donor_type"))
    masked_predictions_df = predict_donor_types(
        donations_df.withColumn("donor_type", masked_label)
    )
    assert_rows_equal(
        collect_sorted_rows(masked_predictions_df),
        [(record_id, None, predicted) for record_id, _, predicted in predictions],
    )


def test_no_donor_type_predictions_without_training_labels(spark):
    assert (
        collect_sorted_rows(
            predict_donor_types(
                archive(
                    spark, [make_donation_row(0, 0), make_donation_row(1, 14 * DAY)]
                )
            )
        )
        == []
    )


def test_donor_type_model_beats_majority_class_baseline(spark, large_sample_dir):
    predictions = (
        donor_type_model(spark, large_sample_dir).toArrow().to_pandas().dropna()
    )
    baseline_accuracy = predictions.known_type.value_counts(normalize=True).max()
    assert (
        predictions.known_type == predictions.predicted_type
    ).mean() >= baseline_accuracy + 0.12


def compute_roc_auc(predictions):
    positive_scores, negative_scores = (
        np.array(
            [
                probability
                for *_, outcome, probability in predictions
                if outcome is label
            ]
        )
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_early_donations_predict_goal_outcome(spark, tmp_path):
    rng = Random(0)
    donations = [*INVALID_DONATIONS, make_donation_row(0, 40 * DAY)]
    campaigns = []
    expected = []
    for i in range(160):
        name, start_time, n_donations = f"c{i}", 25 * DAY * (i % 2), rng.randrange(40)
        offsets = [rng.randrange(-DAY, 11 * DAY, HOUR) for _ in range(n_donations)]
        donations += [
            make_donation_row(0, start_time + offset, campaign=name)
            for offset in offsets
        ]
        campaigns.append(
            (name, None, None, 16.5, at(start_time), at(start_time + 10 * DAY))
        )
        early_total, final_total = (
            sum(0 <= offset < days * DAY for offset in offsets) for days in (3, 10)
        )
        expected += (
            [(name, float(early_total), final_total > 16.5)] if start_time else []
        )
    campaigns += [
        ("aimless", None, None, 0.0, at(0), at(39 * DAY)),
        ("undated", *[None] * 5),
    ]
    quotes = [make_quote_row(hour, hour * HOUR, 1000.0) for hour in range(40 * 24)]
    write_tables(
        tmp_path, donation_history=donations, quote_history=quotes, campaigns=campaigns
    )
    predictions = collect_sorted_rows(goal_outcome_model(spark, str(tmp_path)))
    assert_rows_equal([row[:3] for row in predictions], expected)
    assert (
        all(0 <= row[3] <= 1 for row in predictions)
        and compute_roc_auc(predictions) > 0.85
    )


def test_small_single_class_training_set_updates_goal_prior(spark, tmp_path):
    def predict_probability(n_failed):
        campaigns = [
            (f"c{n}", None, None, 1.0, at(0), at(DAY)) for n in range(n_failed)
        ]
        campaigns.append(("recent", None, None, 1.0, at(30 * DAY), at(31 * DAY)))
        tables = {
            "donation_history": [
                make_donation_row(0, 0),
                make_donation_row(1, 40 * DAY),
            ],
            "campaigns": campaigns,
        }
        data_dir = write_tables(tmp_path / str(n_failed), **tables)
        return goal_outcome_model(spark, data_dir).first().probability

    assert 0 < predict_probability(3) < predict_probability(0) < 0.5


def test_warns_when_segments_do_not_converge(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("cambista.plans.models.segments._MAX_ITERATIONS", 1)
    with pytest.warns(UserWarning, match="haven't settled"):
        campaign_segments(spark, sample_dir)


@pytest.mark.parametrize(
    "huge", [[1e36], [1e300, 1e300, 1e300, 1e300, 2.0**70], [1.7e308] * 8]
)
def test_monetary_unit_sample_is_exact_for_extreme_amounts(spark, either_size, huge):
    amounts = [0.5, *huge, *[7.25] * 40]
    running_totals = list(accumulate(map(math.ceil, amounts)))
    hits = Counter(
        bisect_right(running_totals, (2 * k + 1) * running_totals[-1] // 1000)
        for k in range(500)
    )
    donations = [
        make_donation_row(n, 20 * n, amount) for n, amount in enumerate(amounts)
    ]
    sample_df = monetary_unit_sample(archive(spark, donations + INVALID_DONATIONS))
    assert_rows_equal(
        collect_sorted_rows(sample_df, "record_id", "n_hits"), list(hits.items())
    )


def test_goal_outcome_model_meets_auc_threshold(spark, large_sample_dir):
    assert (
        compute_roc_auc(
            collect_sorted_rows(goal_outcome_model(spark, large_sample_dir))
        )
        >= 0.75
    )


def test_forecast_learns_daily_seasonality_without_test_week_leakage(spark):
    def get_seasonal_count(hour):
        return 0 if hour % 24 in (2, 3) else 1 + hour % 24 // 6

    def get_arrival_count(hour):
        return get_seasonal_count(hour) + (200 if hour in (30, 600) else 0)

    hours = range(28 * 24)
    donations = [
        make_donation_row(0, hour * HOUR, None)
        for hour in hours
        for _ in range(get_arrival_count(hour))
    ]
    expected = [
        (at(hour * HOUR), get_arrival_count(hour), float(get_seasonal_count(hour)))
        for hour in hours[-168:]
    ]
    assert_rows_equal(
        collect_sorted_rows(backtest_traffic(archive(spark, donations))), expected
    )


def test_forecast_is_empty_with_one_week_of_history(spark):
    assert (
        collect_sorted_rows(
            backtest_traffic(
                archive(spark, [make_donation_row(0, 0), make_donation_row(1, 6 * DAY)])
            )
        )
        == []
    )


def test_forecast_beats_mean_baseline(spark, large_sample_dir):
    forecast = collect_sorted_rows(giving_forecast(spark, large_sample_dir))
    hours, actual, predicted = map(np.array, zip(*forecast))
    arrivals = read_input_table(large_sample_dir, "donation_history")[
        "received_at"
    ].to_numpy()
    n_training_hours = math.ceil(
        (hours.min() - arrivals.min().item()) / timedelta(hours=1)
    )
    training_mean = (len(arrivals) - actual.sum()) / n_training_hours
    assert (
        np.abs(actual - predicted).mean()
        <= 0.85 * np.abs(actual - training_mean).mean()
    )


def test_injected_card_testing_and_laundering_rank_first(spark, tmp_path):
    rng = Random(0)
    names = ["tested", "laundered", "clean"]
    donations = [
        *INVALID_DONATIONS,
        make_donation_row(0, None),
        make_donation_row(0, 0, campaign=None),
    ]
    for _ in range(3000):
        amount = rng.lognormvariate(9, 0.8)
        donor_type = rng.choice(schemas.DONOR_TYPES)
        donations.append(
            make_donation_row(
                0, rng.uniform(0, 10 * DAY), amount, rng.choice(names), donor_type
            )
        )
    donations += [
        make_donation_row(0, 50 * HOUR + second, 10.0, "tested") for second in range(60)
    ]
    donations += [
        make_donation_row(0, 90 * HOUR + second, 9e6, "laundered", "anonymous")
        for second in range(8)
    ]
    campaigns = [(name, None, None, 1.0, at(0), None) for name in names]
    write_tables(tmp_path, donation_history=donations, campaigns=campaigns)
    scores = suspicious_giving_scores(spark, str(tmp_path)).toArrow()
    assert np.isfinite(scores["score"].to_numpy()).all()
    top_scores = scores.sort_by([("score", "descending")]).slice(0, 2)
    assert collect_sorted_rows(top_scores, "campaign_id", "hour_start", "place") == [
        ("laundered", at(90 * HOUR), 1),
        ("tested", at(50 * HOUR), 1),
    ]
