"""Column expressions for short arrays: factor vectors and product lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    """Return the double-precision dot product of two vector columns, or null if either is null.

    The sum is unrolled because higher-order functions do not support whole-stage code generation.
    """
    return F.expr(
        " + ".join(f"double({left}[{i}]) * double({right}[{i}])" for i in range(rank))
    )


def normalize_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """L2-normalize ``features`` so dot products are cosine similarities. Drop zero vectors."""
    normalized_sql = ", ".join(f"features[{i}] / _length" for i in range(rank))
    return (
        vectors.withColumn("_length", F.sqrt(dot("features", "features", rank)))
        .filter("_length > 0")
        .withColumn("features", F.expr(f"array({normalized_sql})"))
        .drop("_length")
    )


def jaccard(left: str, right: str) -> Column:
    """Return the Jaccard similarity (intersection over union) of two product lists."""
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def same_first_product(left: str, right: str) -> Column:
    """Check whether two lists start with the same product."""
    return F.get(left, 0) == F.get(right, 0)
