"""One iteration of the baseline model, where a product's level is the mean plus its bias."""

import numpy as np

from tastemill.kernels.ratings import Ratings


def consumer_offsets(
    ratings: Ratings, levels: np.ndarray, damping: float
) -> np.ndarray:
    """Compute each consumer's bias as the damped mean residual from the product levels."""
    residuals = ratings.sums - ratings.counts * levels[ratings.product, 0]
    rows = np.bincount(ratings.consumer, ratings.counts)
    return np.bincount(ratings.consumer, residuals) / (rows + damping)


def product_sums(ratings: Ratings, levels: np.ndarray, damping: float) -> np.ndarray:
    """Sum each product's ratings in the block after subtracting the consumer biases."""
    biases = consumer_offsets(ratings, levels, damping)
    adjusted_sums = ratings.sums - ratings.counts * biases[ratings.consumer]
    return np.bincount(ratings.product, adjusted_sums)[:, None]


def product_levels(
    rows: np.ndarray, sums: np.ndarray, mean: float, damping: float
) -> dict[str, np.ndarray]:
    """Compute each product's average from ``product_sums``, shrunk to ``mean`` by ``damping``."""
    return {"features": (sums + damping * mean) / (rows[:, None] + damping)}
