"""Baseline for evaluating factor models: the global mean plus consumer and product biases."""

from functools import partial
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.offsets import consumer_offsets, product_levels, product_sums
from tastemill.operators.model import union_sides
from tastemill.operators.rating_blocks import RatingBlocks
from tastemill.sources.workspace import checkpoint, observe_metrics

PASSES = 10
DAMPING = 10


def fit_baseline(
    pairs: DataFrame, passes: int = PASSES, damping: float = DAMPING
) -> DataFrame:
    """Return ``rating_rows`` and ``baseline`` (mean plus bias) per ``side`` and ``entity_id``.

    Biases start at 0. Each pass sets every product's bias to the mean residual of its ratings, then
    does the same for consumers. Each bias is regularized towards 0 by ``damping`` pseudo-ratings
    with zero residual.
    """
    pairs, observation = observe_metrics(
        pairs, mean=F.sum("rating_sum") / F.sum("rating_rows")
    )
    blocks = RatingBlocks(pairs)
    mean = observation.get["mean"] or 0.0
    level_fn = partial(product_levels, mean=mean, damping=damping)
    products = blocks.requests.withColumn("features", F.array(F.lit(mean)))
    for iteration in range(passes):
        # Infinite damping keeps the consumer biases at 0 during the first pass.
        sum_fn = partial(product_sums, damping=damping if iteration else inf)
        products = checkpoint(
            blocks.per_product(sum_fn, level_fn, products, "features array<double>")
        )
    offset_fn = partial(consumer_offsets, damping=damping)
    consumers = blocks.per_consumer(offset_fn, products, "offset double")
    return union_sides(
        consumers.select(
            "consumer_id", "rating_rows", (mean + F.col("offset")).alias("baseline")
        ),
        products.selectExpr("product_id", "rating_rows", "features[0] AS baseline"),
    ).select("side", "entity_id", "rating_rows", "baseline")
