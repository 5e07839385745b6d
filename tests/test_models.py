"""Tests for model training: valid recommendations, segment independence and NumPy parity."""

import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from tastemill.functions.events import with_flattened_fields
from tastemill.jobs import refit
from tastemill.operators.least_squares import fit_side
from tastemill.operators.model import ModelSettings
from tastemill.operators.ordering import with_dense_index
from tastemill.operators.pairs import aggregate_rating_pairs, aggregate_segment_pairs
from tastemill.operators.rating_blocks import PAIRS_PER_BLOCK
from tastemill.operators.training import TrainingSet, fit
from tastemill.plans import models
from tastemill.schema import SEGMENT_KEY
from tastemill.sources.collections import DATABASE, ParquetDocumentStore
from tastemill.sources.tables import read_table
from tests.support import plain_logs
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.support.plain_models import (
    assert_valid_recommendations,
    solve_least_squares,
    group_by_segment,
    group_by,
    is_deletion,
    index_by_unique_key,
    mean_rating_by_pair,
    pair_of,
    extract_ratings,
    rms,
    read_saved_vectors,
    segment_of,
)
from tests.support.rows import make_event, to_dataframe, write_tables

GENERAL_SEGMENT = ("general", "all")
RECOMMENDATION_QUERIES = {
    "general": (models.recommend_general, None),
    "weekday": (models.recommend_by_weekday, "week_day"),
    "time_of_day": (models.recommend_by_time_of_day, "time_of_day"),
    "organization": (models.recommend_by_organization, "organization_id"),
}


def read_segment_ratings(data_dir):
    segments = group_by_segment(read_table_rows(data_dir, "rated_events"))
    return {segment: extract_ratings(events) for segment, events in segments.items()}


def explode_vectors(vectors):
    return [
        (entity, i, float(x))
        for entity, xs in vectors.items()
        for i, x in enumerate(xs, 1)
    ]


def assert_vectors_fit_ratings(vector_rows, ratings):
    vectors = index_by_unique_key(
        vector_rows, lambda row: (segment_of(row), row["side"], row["entity_id"])
    )
    counts = Counter()
    for segment, rows in ratings.items():
        means, residuals = mean_rating_by_pair(rows), []
        for consumer, product, _ in rows:
            keys = (segment, "consumer", consumer), (segment, "product", product)
            counts.update(keys)
            residuals.append(
                np.dot(*(vectors[k]["features"] for k in keys))
                - means[consumer, product]
            )
        assert rms(residuals) < 0.8, segment
    assert {key: row["rating_rows"] for key, row in vectors.items()} == counts


@pytest.mark.parametrize("kind", RECOMMENDATION_QUERIES)
def test_every_consumer_gets_valid_recommendations_per_segment(spark, data_dir, kind):
    query, column = RECOMMENDATION_QUERIES[kind]
    recommendations = index_by_unique_key(
        collect_rows(query(spark, data_dir)),
        lambda row: (str(row[column]) if column else "all", row["consumer_id"]),
    )
    ratings = {
        value: rows
        for (segment_type, value), rows in read_segment_ratings(data_dir).items()
        if segment_type == kind
    }
    assert_valid_recommendations(recommendations, ratings)


def test_multi_block_training_fits_ratings(spark, data_dir):
    pairs_df = aggregate_segment_pairs(read_table(spark, data_dir, "rated_events"))
    training = TrainingSet(pairs_df, SEGMENT_KEY, block_pairs=pairs_df.count() // 12)
    assert_vectors_fit_ratings(
        collect_rows(training.fit().vectors()), read_segment_ratings(data_dir)
    )


@pytest.mark.parametrize("block_pairs", [PAIRS_PER_BLOCK, 10])
def test_segments_are_trained_independently(spark, block_pairs):
    def fit_first_organization(other_rating):
        events = [
            make_event(c, p, rating, organization_id=organization)
            for c in range(6)
            for p in range(1, 6)
            for organization, rating in ((1, 1 + c * p % 5), (2, other_rating))
        ]
        pairs_df = aggregate_rating_pairs(
            with_flattened_fields(to_dataframe(spark, "rated_events", events)),
            ["organization_id"],
        )
        training = TrainingSet(pairs_df, ["organization_id"], block_pairs)
        return (
            training.fit(ModelSettings(iterations=2))
            .vectors()
            .filter("organization_id = 1")
        )

    assert_same_rows(
        fit_first_organization(1), fit_first_organization(5), tolerance=1e-4
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_block_training_matches_join_based_training(
    spark, configure, awkward_dir, implicit
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    pairs_df = aggregate_segment_pairs(read_table(spark, awkward_dir, "rated_events"))
    settings = ModelSettings(rank=3, implicit=implicit)
    training = TrainingSet(pairs_df, SEGMENT_KEY, block_pairs=200)
    initial_df = training.random_start(settings)
    consumers_df = fit_side(pairs_df, "consumer_id", initial_df, settings, SEGMENT_KEY)
    assert_same_rows(
        training.consumers(initial_df, settings), consumers_df, tolerance=1e-7
    )
    products_df = fit_side(pairs_df, "product_id", consumers_df, settings, SEGMENT_KEY)
    assert_same_rows(
        training.iterate(initial_df, settings).drop("blocks"),
        products_df,
        tolerance=1e-7,
    )


def test_skewed_product_spans_blocks_without_broadcast_or_join(spark):
    product_expr = "explode(array(0, 1 + id % 400)) AS product_id"
    pairs_df = spark.range(1000).selectExpr(
        "id consumer_id", product_expr, "1L rating_rows", "3 rating_sum"
    )
    training = TrainingSet(pairs_df, block_pairs=100)
    settings = ModelSettings()
    products_df = training.iterate(training.random_start(settings), settings)
    products_df = training.iterate(products_df, settings)
    block_counts = {row.product_id: len(row.blocks) for row in products_df.collect()}
    assert block_counts.pop(0) == 20 and max(block_counts.values()) <= 3
    assert not re.search("Broadcast|Join", get_physical_plan(products_df))


def test_model_run_destroys_broadcast_variables(spark, awkward_dir, monkeypatch):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda x: broadcasts.append(original_broadcast(x)) or broadcasts[-1],
    )
    assert not models.recommend_general(spark, awkward_dir).isEmpty()
    assert [broadcast._jbroadcast.isValid() for broadcast in broadcasts] == [False]


def test_training_rmse_is_comparable_to_mllib_als(spark, sample_dir):
    ratings_df = with_flattened_fields(read_table(spark, sample_dir, "rated_events"))
    als_input_df = ratings_df.select("consumer_id", "product_id", "rating")
    for id_col, index_col in (("consumer_id", "user"), ("product_id", "item")):
        index_df = with_dense_index(ratings_df.select(id_col).distinct(), [], [id_col])
        als_input_df = als_input_df.join(index_df.toDF(id_col, index_col), id_col)
    mllib_model = ALS(
        maxIter=5, regParam=0.01, numUserBlocks=1, numItemBlocks=1, seed=0
    ).fit(als_input_df)
    predictions = fit(aggregate_rating_pairs(ratings_df)).predict(
        als_input_df
    ), mllib_model.transform(als_input_df)
    rmse, mllib_rmse = (
        rms(r.prediction - r.rating for r in df.collect()) for df in predictions
    )
    assert rmse < 1.02 * mllib_rmse


def test_joint_fit_rmse_matches_single_segment_fit(spark, sample_dir):
    rated_df = read_table(spark, sample_dir, "rated_events")
    evening_df = with_flattened_fields(rated_df).filter("time_of_day = 'evening'")
    evening_model = fit(aggregate_rating_pairs(evening_df))
    joint_model = fit(
        aggregate_rating_pairs(with_flattened_fields(rated_df), ["time_of_day"]),
        ["time_of_day"],
    )
    rmses = (
        rms(row.prediction - row.rating for row in model.predict(evening_df).collect())
        for model in (evening_model, joint_model)
    )
    assert next(rmses) == pytest.approx(next(rmses), rel=0.02)


def test_resume_completes_interrupted_run_idempotently(spark, data_dir, tmp_path):
    documents = read_table_rows(data_dir, "stored_recommendations")
    last_date = max(row["written_at"] for row in documents).date()
    documents.sort(key=lambda row: (row["written_at"], row["document_id"]))
    existing = {
        (segment_of(row), row["consumer_id"]): row["recommendations"]
        for row in documents
        if row["written_at"].date() == last_date
    }
    ratings = read_segment_ratings(data_dir)
    expected_keys = {
        (segment, consumer)
        for segment, rows in ratings.items()
        for consumer, _, _ in rows
    }

    result = collect_rows(
        models.resume_stopped_model_run(spark, data_dir, str(tmp_path))
    )
    rows_by_key = index_by_unique_key(
        result, lambda row: (segment_of(row), row["consumer_id"])
    )
    kept = {
        key: row["recommendations"]
        for key, row in rows_by_key.items()
        if row["origin"] == "kept"
    }
    added = {key: row for key, row in rows_by_key.items() if row["origin"] == "added"}
    assert kept == {key: existing[key] for key in expected_keys & set(existing)}
    assert set(added) == expected_keys - set(existing)
    assert_valid_recommendations(added, ratings, complete=False)

    models.resume_stopped_model_run(spark, data_dir, str(tmp_path))
    stored = collect_rows(ParquetDocumentStore(spark, str(tmp_path / DATABASE)).read())
    assert [row["written_at"].date() for row in stored] == [last_date] * len(added)


def test_purchase_count_model_recommends_purchased_products_to_most_consumers(
    spark, data_dir
):
    events = read_table_rows(data_dir, "order_events")
    valid_events = (e for e in events if e["base_consumer"] and e["product_id"])
    purchased_pairs = {pair_of(e) for e in valid_events if not is_deletion(e)}
    recommendations_df = models.recommend_from_purchase_counts(spark, data_dir)
    result = collect_rows(recommendations_df.orderBy("list_position"))
    rows_by_consumer = group_by(result, lambda row: row["consumer_id"])
    assert set(rows_by_consumer) == {consumer for consumer, _ in purchased_pairs}
    for rows in rows_by_consumer.values():
        assert [row["list_position"] for row in rows] == list(range(1, 11))
        assert len({row["product_id"] for row in rows}) == 10
        assert rows == sorted(rows, key=lambda row: -row["score"])
    hits = (
        any((c, r["product_id"]) in purchased_pairs for r in rows)
        for c, rows in rows_by_consumer.items()
    )
    assert fmean(hits) >= 0.8


@pytest.mark.parametrize("keys", [(), ("model",)])
def test_implicit_feedback_includes_unpurchased_products(spark, keys):
    vectors = np.random.default_rng(0).normal(size=(6, 3))
    counts = np.array([4, 0, 1, 0, 0, 2])
    products_df = spark.createDataFrame(
        [("m", i, vector.tolist()) for i, vector in enumerate(vectors)],
        "model string, product_id long, features array<double>",
    )
    pairs_df = spark.createDataFrame(
        [("m", 1, i, 1, int(count)) for i, count in enumerate(counts) if count],
        "model string, consumer_id long, product_id long, rating_rows long, rating_sum long",
    )
    weighted = vectors.T * (1 + counts)
    expected = np.linalg.solve(
        weighted @ vectors + 0.03 * np.eye(3), weighted @ (counts > 0)
    )
    consumers_df = fit_side(
        pairs_df, "consumer_id", products_df, ModelSettings(rank=3, implicit=True), keys
    )
    assert consumers_df.first().features == pytest.approx(expected)


def test_full_history_deduplicates_events(spark, data_dir):
    events = plain_logs.read_archived_events(data_dir) + read_table_rows(
        data_dir, "rated_events"
    )
    events_by_id = group_by(
        events, lambda e: id(e) if e["event_id"] is None else e["event_id"]
    )
    means = (
        mean_rating_by_pair(extract_ratings(rows)) for rows in events_by_id.values()
    )
    observations = [
        (*pair, mean) for event_means in means for pair, mean in event_means.items()
    ]
    result = collect_rows(models.recommend_from_full_history(spark, data_dir))
    assert_valid_recommendations(
        index_by_unique_key(result, lambda row: (None, row["consumer_id"])),
        {None: observations},
    )
    counts = Counter(consumer for consumer, _, _ in observations)
    assert {row["consumer_id"]: row["observations"] for row in result} == counts


def refit_with_numpy(data_dir):
    ratings = read_segment_ratings(data_dir)[GENERAL_SEGMENT]
    saved_vectors = read_saved_vectors(data_dir, "product")[GENERAL_SEGMENT]
    products = {
        product: saved_vectors.get(product, np.zeros(10)) for _, product, _ in ratings
    }
    for _ in range(5):
        consumers = solve_least_squares(ratings, products)
        products = solve_least_squares(
            [(p, c, rating) for c, p, rating in ratings], consumers
        )
    factors = {"consumer": consumers, "product": products}
    return [
        (side, *entry)
        for side, vectors in factors.items()
        for entry in explode_vectors(vectors)
    ]


def test_warm_start_matches_numpy(spark, sample_dir):
    refitted_df = models.warm_start_refit(spark, sample_dir)
    assert_same_rows(refitted_df, refit_with_numpy(sample_dir), 1e-8)


def test_interrupted_refit_resumes_from_last_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch
):
    write_attempts = []
    write_table = refit.write_table

    def fail_on_fourth_write(df, path):
        write_attempts.append(path[-1])
        if write_attempts == list("1234"):
            raise ConnectionError
        return write_table(df, path)

    monkeypatch.setattr(refit, "write_table", fail_on_fourth_write)
    with pytest.raises(ConnectionError):
        models.warm_start_refit(spark, awkward_dir, str(tmp_path))
    resumed_df = models.warm_start_refit(spark, awkward_dir, str(tmp_path))
    assert write_attempts == list("123445")
    assert_same_rows(resumed_df, refit_with_numpy(awkward_dir), 1e-8)


def test_refit_ignores_stale_checkpoints_when_ratings_change(
    spark, awkward_dir, tmp_path
):
    tables = {
        name: read_table_rows(awkward_dir, name)
        for name in ("rated_events", "product_factors")
    }
    existing_event = tables["rated_events"][0]
    changed_event = make_event(
        *pair_of(existing_event), 6 - existing_event["base_consumer"]["rating"]
    )
    new_product_event = make_event(pair_of(existing_event)[0], 987_654, 4)
    for batch in (
        tables,
        {"rated_events": [changed_event]},
        {"rated_events": [new_product_event]},
    ):
        data_dir = write_tables(tmp_path / "data", **batch)
        refitted_df = models.warm_start_refit(spark, data_dir, str(tmp_path / "output"))
        assert_same_rows(refitted_df, refit_with_numpy(data_dir), 1e-8)


def test_bias_baseline_matches_python_reference(spark, data_dir):
    ratings = read_segment_ratings(data_dir)[GENERAL_SEGMENT]
    mean = fmean(rating for _, _, rating in ratings)
    ratings_by_entity = defaultdict(list)
    biases = defaultdict(float)
    for consumer, product, rating in ratings:
        ratings_by_entity["product", product].append((("consumer", consumer), rating))
        ratings_by_entity["consumer", consumer].append((("product", product), rating))
    for _ in range(10):
        for entity, rows in sorted(ratings_by_entity.items(), reverse=True):
            biases[entity] = sum(r - mean - biases[other] for other, r in rows) / (
                len(rows) + 10
            )
    expected = [
        (*entity, len(rows), mean + biases[entity])
        for entity, rows in ratings_by_entity.items()
    ]
    assert_same_rows(models.rating_bias_baseline(spark, data_dir), expected)


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        ModelSettings(regularisation=0)
