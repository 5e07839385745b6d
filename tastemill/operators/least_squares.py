"""Least-squares step of ALS: solve for one side's factors with the other side held fixed.

Each entity's normal equations are a few dozen sums over its ratings. These are partially
aggregated before the shuffle, so even a product with a third of all ratings causes no task
skew.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.batches import to_list_array, to_matrix
from tastemill.kernels.equations import solve_ridge, gram_indices
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.model import ModelSettings
from tastemill.schema import PAIR_KEY

EQUATION_COLUMNS = ("gram", "moment")


def fit_side(
    pairs: DataFrame,
    id_col: str,
    fixed_factors: DataFrame,
    settings: ModelSettings,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rating_rows`` and ``features`` for entities paired with any ``fixed_factors``."""
    equations = build_equations_by_join(pairs, id_col, fixed_factors, settings, keys)
    return solve(equations, settings).drop(*EQUATION_COLUMNS)


def build_equations_by_join(
    pairs: DataFrame,
    id_col: str,
    fixed_factors: DataFrame,
    settings: ModelSettings,
    keys: Sequence[str],
) -> DataFrame:
    """Build one side's normal equations with a join, so either side can be arbitrarily large."""
    (fixed_id_col,) = set(PAIR_KEY) - {id_col}
    entity_keys = [*keys, id_col]
    join_keys = [*keys, fixed_id_col]
    joined = lookup(pairs, fixed_factors.select(*join_keys, "features"), join_keys)
    # A factor vector is much smaller than its partial sums, so co-locate rows before aggregating.
    # Rebalancing can split a skewed entity, but only on a column that is not a grouping key.
    rebalanced = joined.withColumn("_hash", F.xxhash64(*entity_keys)).hint(
        "rebalance", "_hash"
    )
    equations = build_normal_equations(rebalanced, entity_keys, settings)
    return (
        with_unrated_pairs(equations, fixed_factors, settings.rank, keys)
        if settings.implicit
        else equations
    )


def build_normal_equations(
    df: DataFrame, entity_keys: Sequence[str], settings: ModelSettings
) -> DataFrame:
    """Aggregate ``rating_rows``, ``gram`` and ``moment`` per entity.

    ``df`` must contain ``rating_rows``, ``rating_sum`` and the fixed side's ``features``. This is
    a plain aggregation, so it also supports streaming DataFrames.
    """
    weight, target = ("rating_rows", "rating_sum")
    if settings.implicit:
        weight, target = ("rating_sum", "(rating_rows + rating_sum)")
    return df.groupBy(*entity_keys).agg(
        F.sum("rating_rows").alias("rating_rows"),
        _gram_matrix(weight, settings.rank).alias("gram"),
        _array_of_sums(
            f"{target} * double(features[{i}])" for i in range(settings.rank)
        ).alias("moment"),
    )


def with_model_gram(
    df: DataFrame, factors: DataFrame, rank: int, keys: Sequence[str]
) -> DataFrame:
    """Add ``model_gram``, the Gram matrix of all ``factors`` in each row's model."""
    model_grams = factors.groupBy(*keys).agg(
        _gram_matrix("1", rank).alias("model_gram")
    )
    if keys:
        return lookup(df, broadcast_if_small(model_grams), keys)
    return df.withColumn("model_gram", model_grams.scalar())


def with_unrated_pairs(
    equations: DataFrame, fixed_factors: DataFrame, rank: int, keys: Sequence[str]
) -> DataFrame:
    """Add the model's Gram matrix, as implicit feedback gives every pair a base weight of 1."""
    gram_sum_sql = ", ".join(
        f"gram[{i}] + model_gram[{i}]" for i in range(len(gram_indices(rank)))
    )
    joined = with_model_gram(equations, fixed_factors, rank, keys)
    return joined.withColumn("gram", F.expr(f"array({gram_sum_sql})")).drop(
        "model_gram"
    )


def solve(equations: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add ``features`` by solving each row's normal equations, regularised by rating count."""

    @F.arrow_udf("array<double>")
    def solve_ridge_udf(gram: pa.Array, moment: pa.Array, ridge: pa.Array) -> pa.Array:
        return to_list_array(
            solve_ridge(to_matrix(gram), to_matrix(moment), ridge.to_numpy())
        )

    ridge = F.col("rating_rows") * float(settings.regularisation)
    return equations.withColumn("features", solve_ridge_udf("gram", "moment", ridge))


def gram_trace(rank: int) -> Column:
    """Return the trace of ``gram``: the fixed factors' squared norms, summed over the ratings."""
    diagonal = (index for index, (i, j) in enumerate(gram_indices(rank)) if i == j)
    return F.expr(" + ".join(f"gram[{index}]" for index in diagonal))


def _gram_matrix(weight: str, rank: int) -> Column:
    return _array_of_sums(
        f"{weight} * double(features[{i}]) * double(features[{j}])"
        for i, j in gram_indices(rank)
    )


def _array_of_sums(terms: Iterable[str]) -> Column:
    sums = ", ".join(f"sum({term})" for term in terms)
    return F.expr(f"array({sums})")
