"""Check holdout evaluation, tuning, backtests and loss curves against exact reference values."""

from collections import Counter
from functools import cache
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pytest

from tastemill.functions.events import with_flattened_fields
from tastemill.operators.model import ModelSettings
from tastemill.operators.pairs import aggregate_rating_pairs
from tastemill.operators.training import TrainingSet
from tastemill.plans import evaluation
from tastemill.reports.evaluation import (
    backtest_next_month,
    compute_loss_by_iteration,
    predict_holdout,
)
from tastemill.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows
from tests.support.plain_models import (
    solve_least_squares,
    group_by_segment,
    group_by,
    is_deletion,
    is_test,
    index_by_unique_key,
    mean_rating_by_pair,
    pair_of,
    extract_ratings,
    rms,
    segment_of,
)
from tests.support.rows import make_deletion, make_event, to_dataframe


def split(events):
    """Return the training ratings, test ratings and scorable (non-cold-start) test ratings."""
    train = extract_ratings(e for e in events if not is_test(e))
    test = extract_ratings(filter(is_test, events))
    consumers = {r[0] for r in train}
    products = {r[1] for r in train}
    return train, test, [r for r in test if r[0] in consumers and r[1] in products]


@cache
def starting_vectors(spark, data_dir, rank):
    pairs_df = aggregate_rating_pairs(
        with_flattened_fields(read_table(spark, data_dir, "rated_events"))
    )
    initial_df = TrainingSet(pairs_df).random_start(ModelSettings(rank=rank))
    return {row.product_id: np.array(row.features) for row in initial_df.collect()}


def fit_numpy_model(spark, data_dir, ratings, rank=10, regularisation=0.01):
    """Fit consumer and product factors with five ALS iterations from the library's initial factors."""
    products = starting_vectors(spark, data_dir, rank)
    for _ in range(5):
        consumers = solve_least_squares(ratings, products, regularisation)
        products = solve_least_squares(
            [(p, c, r) for c, p, r in ratings], consumers, regularisation
        )
    return solve_least_squares(ratings, products, regularisation), products


def approx_rmse(model, ratings):
    consumers, products = model
    return pytest.approx(
        rms(r - consumers[c] @ products[p] for c, p, r in ratings), abs=1e-4
    )


def test_predicts_holdout_ratings_except_cold_start(spark, data_dir):
    train, test, scored = split(read_table_rows(data_dir, "rated_events"))
    rows = collect_rows(evaluation.holdout_predictions(spark, data_dir))
    actual = [
        (r["consumer_id"], r["product_id"], r["rating"], r["is_cold"]) for r in rows
    ]
    assert_same_rows(actual, [(*rating, rating not in scored) for rating in test])
    assert all(row["is_cold"] == (row["prediction"] is None) for row in rows)
    means = mean_rating_by_pair(train)
    rows_with_means = [
        (row, means.get((row["consumer_id"], row["product_id"]))) for row in rows
    ]
    assert (
        fmean(abs(row["prediction"] - mean) for row, mean in rows_with_means if mean)
        < 0.75
    )


def test_holdout_ratings_do_not_leak_into_training(spark, awkward_dir):
    def predict_with_test_rating(test_rating):
        events = [
            (
                e | {"base_consumer": e["base_consumer"] | {"rating": test_rating}}
                if is_test(e)
                else e
            )
            for e in read_table_rows(awkward_dir, "rated_events")
        ]
        return predict_holdout(
            with_flattened_fields(to_dataframe(spark, "rated_events", events))
        ).drop("rating")

    assert_same_rows(
        predict_with_test_rating(1), predict_with_test_rating(5), tolerance=1e-4
    )


def test_holdout_error_by_segment_matches_numpy(spark, data_dir):
    rows = index_by_unique_key(
        collect_rows(evaluation.holdout_error_by_segment(spark, data_dir)), segment_of
    )
    segments = group_by_segment(read_table_rows(data_dir, "rated_events"))
    assert set(rows) == set(segments)
    general_model = fit_numpy_model(
        spark, data_dir, split(segments["general", "all"])[0]
    )
    for segment, row in rows.items():
        train, _, scored = splits = split(segments[segment])
        assert [row["train_rows"], row["test_rows"], row["scored_rows"]] == list(
            map(len, splits)
        )
        if scored:
            mean = fmean(rating for _, _, rating in train)
            assert row["mean_rmse"] == pytest.approx(
                rms(r - mean for _, _, r in scored)
            )
            assert row["segment_rmse"] == approx_rmse(
                fit_numpy_model(spark, data_dir, train), scored
            )
            assert row["general_rmse"] == approx_rmse(general_model, scored)
        else:
            assert (
                row["segment_rmse"] is row["general_rmse"] is row["mean_rmse"] is None
            )
    assert (
        rows["general", "all"]["segment_rmse"] == rows["general", "all"]["general_rmse"]
    )


def test_backtest_counts_targets_and_hits(spark, data_dir):
    events_by_month = group_by(
        read_table_rows(data_dir, "rated_events"), lambda e: e["log_month"]
    )
    expected = []
    for month, next_month in pairwise(sorted(events_by_month)):
        known_consumers = {pair_of(e)[0] for e in events_by_month[month]}
        purchased_pairs = {
            pair_of(e) for e in events_by_month[next_month] if not is_deletion(e)
        }
        targets = [(c, p) for c, p in purchased_pairs if c in known_consumers]
        sales = Counter(
            e["product_id"] for e in events_by_month[month] if not is_deletion(e)
        )
        popular_products = sorted(sorted(sales), key=sales.get, reverse=True)[:10]
        popular_hits = sum(p in popular_products for _, p in targets)
        consumers, products = fit_numpy_model(
            spark, data_dir, extract_ratings(events_by_month[month])
        )
        catalog = np.array(sorted(products))
        vectors = np.array([products[p] for p in catalog], np.float32)
        recommendations = (
            catalog[np.argsort(-vectors @ consumers[c], stable=True)[:10]]
            for c, _ in targets
        )
        model_hits = sum(
            p in top_products
            for (_, p), top_products in zip(targets, recommendations, strict=True)
        )
        expected.append(
            (
                month,
                len({c for c, _ in targets}),
                len(targets),
                popular_hits,
                model_hits,
            )
        )
    rows = collect_rows(evaluation.next_month_ranking_backtest(spark, data_dir))
    columns = ("log_month", "consumers", "targets", "popular_hits", "model_hits")
    assert_same_rows(([row[name] for name in columns] for row in rows), expected)
    assert all(
        0 < row["model_recall"] == row["model_hits"] / row["targets"] <= 1
        for row in rows
    )


def test_backtest_handles_small_catalog_and_month_without_targets(spark):
    events = [
        make_event(1, 7, 5, log_month="2401"),
        make_deletion(2, 8, rating=1, log_month="2401"),
        *(
            make_event(c, p, 3, log_month="2405")
            for c, p in [(1, 8), (1, 8), (1, 9), (2, 7), (3, 7)]
        ),
        make_event(4, 7, 2, log_month="2406"),
    ]
    result_df = backtest_next_month(
        with_flattened_fields(to_dataframe(spark, "rated_events", events))
    )
    assert_same_rows(
        result_df, [("2401", 2, 3, 2, 2 / 3, 1), ("2405", 0, 0, 0, None, 0)]
    )


def test_loss_decreases_and_rmse_approaches_lower_bound(spark, sample_dir):
    ratings = extract_ratings(read_table_rows(sample_dir, "rated_events"))
    means = mean_rating_by_pair(ratings)
    floor_rmse = rms(rating - means[c, p] for c, p, rating in ratings)
    steps = (
        evaluation.fit_loss_by_iteration(spark, sample_dir)
        .orderBy("iteration")
        .collect()
    )
    assert [step[:2] for step in steps] == [(i, len(ratings)) for i in range(1, 16)]
    assert all(
        step.train_rmse >= step.floor_rmse == pytest.approx(floor_rmse)
        for step in steps
    )
    assert all(current.loss <= previous.loss for previous, current in pairwise(steps))
    assert steps[-1].train_rmse < floor_rmse + 0.5


def test_loss_by_iteration_matches_numpy(spark, awkward_dir):
    settings = ModelSettings(rank=3, iterations=2, regularisation=0.1)
    pairs_df = aggregate_rating_pairs(
        with_flattened_fields(read_table(spark, awkward_dir, "rated_events"))
    )
    ratings = extract_ratings(read_table_rows(awkward_dir, "rated_events"))
    initial_df = TrainingSet(pairs_df).random_start(settings)
    products = {row.product_id: np.array(row.features) for row in initial_df.collect()}
    for step in (
        compute_loss_by_iteration(pairs_df, settings).orderBy("iteration").collect()
    ):
        consumers = solve_least_squares(ratings, products, 0.1)
        products = solve_least_squares(
            [(p, c, rating) for c, p, rating in ratings], consumers, 0.1
        )
        rmse = rms(rating - consumers[c] @ products[p] for c, p, rating in ratings)
        penalty = 0.1 * fmean(
            consumers[c] @ consumers[c] + products[p] @ products[p]
            for c, p, _ in ratings
        )
        assert (step.train_rmse, step.loss) == pytest.approx((rmse, rmse**2 + penalty))
