"""Check exact and approximate top-k search and product co-occurrence against brute force."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from tastemill.functions.events import purchases, with_flattened_fields
from tastemill.kernels.matching import CANDIDATE_BATCH_SIZE
from tastemill.operators.cooccurrence import (
    GroupLimits,
    find_bought_together,
    find_similar_products,
)
from tastemill.operators.model import FactorModel
from tastemill.operators.pairs import aggregate_rating_pairs
from tastemill.operators.scoring import ScoringLimits, top_matches
from tastemill.plans import ranking, ranking_sql
from tastemill.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)
from tests.support.rows import make_event, write_tables

LIMITS = {
    "broadcast": ScoringLimits(),
    "one tile": ScoringLimits(broadcast_numbers=0),
    "many tiles": ScoringLimits(broadcast_numbers=0, block_vectors=16),
}
VECTOR_SCHEMA = "shop string, id long, features array<float>"


def make_vector_rows(seed, **shop_sizes):
    """Generate vectors per shop with sparse ids. About a third are duplicates and some are zero."""
    rng = np.random.default_rng(seed)
    rows = []
    for shop, size in shop_sizes.items():
        vectors = (rng.normal(size=(size, 4)) * rng.lognormal(size=(size, 1))).astype(
            np.float32
        )
        vectors[rng.random(size) < 1 / 3] = vectors[0]
        vectors[1::17] = 0
        ids = rng.permutation(size) * 2**33 - 2**37
        rows += [
            (shop, int(i), vector.tolist())
            for i, vector in zip(ids, vectors, strict=True)
        ]
    return rows


QUERIES = make_vector_rows(1, big=70, small=5, empty=2)
CANDIDATES = make_vector_rows(2, big=150, small=3, unvisited=4)


def brute_force_top_k(queries, candidates, k, excluded=(), decimals=None):
    for shop, query, x in queries:
        scores = {
            candidate: sum(a * b for a, b in zip(x, y, strict=True))
            for candidate_shop, candidate, y in candidates
            if candidate_shop == shop and (shop, query, candidate) not in excluded
        }
        sort_keys = {
            c: s if decimals is None else round(s, decimals) for c, s in scores.items()
        }
        if top_ids := sorted(sorted(scores), key=sort_keys.get, reverse=True)[:k]:
            yield shop, query, [(candidate, scores[candidate]) for candidate in top_ids]


def make_scoring_dataframes(spark, queries=QUERIES, candidates=CANDIDATES):
    queries_df = spark.createDataFrame(queries, VECTOR_SCHEMA).withColumnRenamed(
        "id", "query"
    )
    return queries_df, spark.createDataFrame(candidates, VECTOR_SCHEMA)


@pytest.mark.parametrize("decimals", [None, 0])
@pytest.mark.parametrize("few_queries", [False, True])
@pytest.mark.parametrize("path", LIMITS)
def test_top_matches_are_exact(spark, configure, path, few_queries, decimals):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
    options = {"keys": ["shop"], "limits": LIMITS[path], "few_queries": few_queries}
    matches_df = top_matches(
        *make_scoring_dataframes(spark), "id", 10, decimals=decimals, **options
    )
    assert_same_rows(
        matches_df, brute_force_top_k(QUERIES, CANDIDATES, 10, decimals=decimals)
    )


@pytest.mark.parametrize("decimals", [None, -1])
@pytest.mark.parametrize("k", [10, 1500])
def test_norm_based_pruning_preserves_top_k(spark, k, decimals):
    candidates = make_vector_rows(5, big=5 * CANDIDATE_BATCH_SIZE)
    input_dfs = make_scoring_dataframes(spark, QUERIES, candidates)
    matches_df = top_matches(*input_dfs, "id", k, keys=["shop"], decimals=decimals)
    assert_same_rows(
        matches_df, brute_force_top_k(QUERIES, candidates, k, decimals=decimals)
    )


@pytest.mark.parametrize("path", LIMITS)
def test_excluded_candidates_are_replaced_by_next_best(spark, path):
    rankings = list(brute_force_top_k(QUERIES, CANDIDATES, 200))
    excluded = {
        (shop, query, candidate)
        for i, (shop, query, matches) in enumerate(rankings)
        for candidate, _ in [*matches[: i * 3], (12345, 0)]
    }
    excluded_df = spark.createDataFrame(
        [*excluded, *excluded], "shop string, query long, id long"
    )
    options = {"keys": ["shop"], "limits": LIMITS[path]}
    matches_df = top_matches(
        *make_scoring_dataframes(spark), "id", 10, excluded=excluded_df, **options
    )
    assert_same_rows(matches_df, brute_force_top_k(QUERIES, CANDIDATES, 10, excluded))


def test_recommendations_match_mllib(spark, awkward_dir):
    ratings_df = with_flattened_fields(read_table(spark, awkward_dir, "rated_events"))
    training_df = ratings_df.selectExpr(
        "consumer_id % 997 AS user", "product_id % 997 AS item", "rating"
    )
    als_model = ALS(maxIter=2, numUserBlocks=1, numItemBlocks=1).fit(training_df)
    model = FactorModel(
        als_model.userFactors.toDF("consumer_id", "features"),
        als_model.itemFactors.toDF("product_id", "features"),
    )
    assert_same_rows(
        model.recommend().drop("list_size"), als_model.recommendForAllUsers(10), 1e-5
    )


@pytest.mark.parametrize(
    "limits", [GroupLimits(3, 4), GroupLimits(6, 15), GroupLimits(1, 100)], ids=str
)
def test_cooccurrence_is_exact_regardless_of_group_limits(spark, awkward_dir, limits):
    purchases_df = purchases(read_table(spark, awkward_dir, "order_events"))
    bought_together_df = find_bought_together(purchases_df, limits=limits)
    assert_matches_sql(bought_together_df, ranking_sql.BOUGHT_TOGETHER, awkward_dir)
    pairs_df = aggregate_rating_pairs(
        with_flattened_fields(read_table(spark, awkward_dir, "rated_events"))
    )
    similar_df = find_similar_products(pairs_df, limits=limits)
    assert_matches_sql(similar_df, ranking_sql.SIMILAR_PRODUCTS, awkward_dir)


def test_consumers_with_many_products_avoid_pair_explosion(spark, tmp_path):
    rng = np.random.default_rng(0)
    product_counts = [*rng.integers(130, 200, 300), *rng.integers(1, 5, 500)]
    events = [
        make_event(consumer_id, int(product) + 1, int(rng.integers(1, 6)))
        for consumer_id, product_count in enumerate(product_counts)
        for product in rng.choice(
            700 if product_count < 5 else 600, product_count, replace=False
        )
    ]
    data_dir = write_tables(tmp_path, rated_events=events)
    similar_df = ranking.similar_products(spark, data_dir)
    assert_matches_sql(similar_df, ranking_sql.SIMILAR_PRODUCTS, data_dir)
    assert "FlatMapGroupsInArrow" in get_physical_plan(similar_df)


def check_top_ten_entries(rows, id_col, score_col, true_scores):
    """Validate a ranked list and return whether each entry belongs in the exact top ten."""
    rows = sorted(rows, key=lambda row: row["list_position"])
    top_scores = sorted(true_scores.values(), reverse=True)[:10]
    scores = [row[score_col] for row in rows]
    assert [row["list_position"] for row in rows] == list(range(1, len(top_scores) + 1))
    assert len({row[id_col] for row in rows}) == len(top_scores)
    assert scores == sorted(scores, reverse=True)
    assert scores == pytest.approx([true_scores[row[id_col]] for row in rows], abs=1e-9)
    return [score >= top_scores[-1] - 1e-9 for score in scores]
