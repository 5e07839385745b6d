"""Training steps run in batches, so a task needs little memory beyond its input and output."""

import tracemalloc
from functools import partial

import numpy as np
import pytest

from tastemill.kernels.equations import consumer_vectors, product_equations
from tastemill.kernels.offsets import product_sums
from tastemill.kernels.ratings import Ratings
from tastemill.operators.rating_blocks import PAIRS_PER_BLOCK, RatingBlocks

RANK, PENALTY = 10, 0.01
UPPER_TRIANGLE_INDICES = np.triu_indices(RANK)


def make_rating_block(products_per_consumer, product_count, implicit):
    """Build a block of random ratings and the per-product values it takes as input."""
    rng = np.random.default_rng(0)
    consumer_indices = np.repeat(
        np.arange(len(products_per_consumer)), products_per_consumer
    )
    counts = rng.integers(1, 4, len(consumer_indices)).astype(float)
    sums = counts * rng.integers(1, 6, len(consumer_indices))
    values = rng.normal(size=(product_count, RANK))
    if implicit:
        values = np.hstack(
            [
                values,
                np.tile(
                    (values.T @ values)[UPPER_TRIANGLE_INDICES], (product_count, 1)
                ),
            ]
        )
    return (
        Ratings(
            consumer_indices,
            np.arange(len(consumer_indices)) % product_count,
            counts,
            sums,
        ),
        values,
    )


@pytest.mark.parametrize("implicit", [False, True])
@pytest.mark.parametrize("width", [2, 100])
def test_full_block_peak_memory_stays_near_consumer_factor_size(width, implicit):
    consumer_count = PAIRS_PER_BLOCK // width
    ratings, values = make_rating_block([width] * consumer_count, 1000, implicit)
    tracemalloc.start()
    try:
        product_equations(ratings, values, RANK, PENALTY, implicit)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < consumer_count * RANK * 8 + 10 * 2**20


@pytest.mark.parametrize("implicit", [False, True])
def test_no_ratings_are_dropped_at_batch_boundaries(implicit):
    ratings, values = make_rating_block(
        [*[1, 2, 3] * 800, 9000, *[2] * 2000], 9000, implicit
    )
    products = values[:, :RANK]
    consumers = consumer_vectors(ratings, values, RANK, PENALTY, implicit)
    totals = product_equations(ratings, values, RANK, PENALTY, implicit)
    assert (len(consumers), len(totals)) == (4401, 9000)

    def build_normal_equations(indices, vectors):
        counts = ratings.counts[indices]
        sums = ratings.sums[indices]
        weights, targets = (sums, counts + sums) if implicit else (counts, sums)
        return (vectors.T * weights) @ vectors, targets @ vectors

    implicit_gram = products.T @ products if implicit else 0
    for consumer_index, vector in enumerate(consumers):
        indices = np.flatnonzero(ratings.consumer == consumer_index)
        gram, rhs = build_normal_equations(indices, products[ratings.product[indices]])
        ridge = PENALTY * ratings.counts[indices].sum() * np.eye(RANK)
        assert np.allclose(vector, np.linalg.solve(gram + implicit_gram + ridge, rhs))
    for product_index, total in enumerate(totals):
        indices = np.flatnonzero(ratings.product == product_index)
        gram, rhs = build_normal_equations(
            indices, consumers[ratings.consumer[indices]]
        )
        assert np.allclose(total, np.append(gram[UPPER_TRIANGLE_INDICES], rhs))


def test_aggregates_partial_sums_one_batch_at_a_time(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    pairs_df = spark.range(6000).selectExpr(
        "id DIV 100 consumer_id",
        "id % 100 product_id",
        "1L rating_rows",
        "1 + id % 5 rating_sum",
    )
    blocks = RatingBlocks(pairs_df, block_pairs=1500)

    def finalize_batch(rows, sums):
        return {"total": sums[:, 0], "held": np.full(len(rows), len(rows))}

    values_df = blocks.requests.selectExpr("*", "array(0D) AS features")
    kernel = partial(product_sums, damping=np.inf)
    actual = blocks.per_product(
        kernel, finalize_batch, values_df, "total double, held bigint"
    ).collect()
    blocks_by_product = {
        row.product_id: sorted(row.blocks) for row in blocks.catalog.collect()
    }
    assert sorted(
        (r.product_id, r.rating_rows, r.total, sorted(r.blocks)) for r in actual
    ) == [
        (product, 60, 60 * (1 + product % 5), blocks_by_product[product])
        for product in range(100)
    ]
    assert max(row.held for row in actual) <= 7
