"""Popularity rankings, used as the baseline and fallback for personalised recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ordering import top_k
from tastemill.schema import LIST_SIZE


def top_selling_products(
    purchases: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = ("buyers", "purchases"),
    k: int = LIST_SIZE,
) -> DataFrame:
    """Return the top ``k`` products per group, breaking ties by ascending ``product_id``.

    ``by`` lists the ranking metrics in priority order: distinct ``buyers``, ``purchases`` or both.
    """
    metrics = {"buyers": F.count_distinct("consumer_id"), "purchases": F.count("*")}
    sales = purchases.groupBy(*keys, "product_id").agg(
        *(metrics[name].alias(name) for name in by)
    )
    ranked = top_k(sales, keys, [*map(F.desc, by), "product_id"], k)
    return ranked.select(*keys, "list_position", "product_id", *by)
