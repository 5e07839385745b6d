"""Build and solve batches of small least-squares problems.

An entity's normal equations are ``(gram + ridge * I) x = moment``, with the Gram matrix ``gram``
stored as its upper triangle. For implicit feedback, each product vector is followed by the
``gram`` of all products in its model.
"""

from itertools import chain, combinations_with_replacement

import numpy as np

from tastemill.kernels.ratings import Ratings

# The equations and their terms are much larger than the ratings, so build them in batches.
CONSUMER_BATCH_SIZE = 2048
PAIR_BATCH_SIZE = 8192


def gram_indices(rank: int) -> list[tuple[int, int]]:
    """Return the row and column index of each entry in a Gram matrix's upper triangle."""
    return list(combinations_with_replacement(range(rank), 2))


def consumer_vectors(
    ratings: Ratings,
    products: np.ndarray,
    rank: int,
    regularisation: float,
    implicit: bool,
) -> np.ndarray:
    """Solve for each consumer's factor vector, holding the product factors fixed."""
    product_factors, model_grams = np.hsplit(products, [rank])
    consumer_factors = np.empty((ratings.consumer[-1] + 1, rank))
    for batch_slice in _batch_slices(len(consumer_factors), CONSUMER_BATCH_SIZE):
        batch = ratings.of_consumers(batch_slice)
        sums = _build_normal_equations(
            batch, batch.consumer, product_factors, batch.product, implicit
        )
        gram, moment = np.hsplit(sums, [-rank])
        if implicit:
            gram += model_grams[batch.first_products()]
        ridge = regularisation * np.bincount(batch.consumer, batch.counts)
        consumer_factors[batch_slice] = solve_ridge(gram, moment, ridge)
    return consumer_factors


def product_equations(
    ratings: Ratings,
    products: np.ndarray,
    rank: int,
    regularisation: float,
    implicit: bool,
) -> np.ndarray:
    """Fit the consumers, and return each product's partial ``gram`` followed by its ``moment``."""
    consumer_factors = consumer_vectors(
        ratings, products, rank, regularisation, implicit
    )
    return _build_normal_equations(
        ratings, ratings.product, consumer_factors, ratings.consumer, implicit
    )


def solve_sums(
    rows: np.ndarray,
    sums: np.ndarray,
    rank: int,
    regularisation: float,
    names: list[str],
) -> dict[str, np.ndarray]:
    """Solve the summed equations; ``names`` selects from ``gram``, ``moment`` and ``features``."""
    gram, moment = np.hsplit(sums, [-rank])
    features = solve_ridge(gram, moment, regularisation * rows)
    results = {"gram": gram, "moment": moment, "features": features}
    return {name: results[name] for name in names}


def solve_ridge(gram: np.ndarray, moment: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Solve each row's ridge-regularised normal equations."""
    num_systems, rank = moment.shape
    rows, columns = np.triu_indices(rank)
    systems = np.empty((num_systems, rank, rank))
    systems[:, rows, columns] = systems[:, columns, rows] = gram
    systems[:, range(rank), range(rank)] += ridge[:, None]
    return np.linalg.solve(systems, moment[:, :, None])[:, :, 0]


def _build_normal_equations(
    ratings: Ratings,
    entity_indices: np.ndarray,
    fixed_factors: np.ndarray,
    fixed_indices: np.ndarray,
    implicit: bool,
) -> np.ndarray:
    """Build one row of ``gram`` and ``moment`` per entity from the other side's fixed factors."""
    counts, sums = ratings.counts, ratings.sums
    weights, targets = (sums, counts + sums) if implicit else (counts, sums)
    rank = fixed_factors.shape[1]
    entries = gram_indices(rank)
    totals = np.zeros((entity_indices.max() + 1, len(entries) + rank))
    for batch_slice in _batch_slices(len(entity_indices), PAIR_BATCH_SIZE):
        columns = np.ascontiguousarray(fixed_factors[fixed_indices[batch_slice]].T)
        weighted = columns * weights[batch_slice]
        gram = (weighted[i] * columns[j] for i, j in entries)
        for total, terms in zip(
            totals.T, chain(gram, columns * targets[batch_slice]), strict=True
        ):
            np.add.at(total, entity_indices[batch_slice], terms)
    return totals


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]
