"""Recommendations scored from saved models, for use cases beyond the default top ten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup
from tastemill.operators.model import FactorModel
from tastemill.operators.ordering import top_k
from tastemill.operators.scoring import explode_matches, top_matches
from tastemill.schema import LIST_SIZE, PAIR_KEY

AUDIENCE_SIZE = 100


def top_products(model: FactorModel, k: int = LIST_SIZE) -> DataFrame:
    """Return each consumer's top ``k`` products within their model, one row per product."""
    matched = top_matches(
        model.consumers, model.products, "product_id", k, keys=model.keys
    )
    return explode_matches(matched, "product_id")


def top_unbought_products(
    model: FactorModel, purchases: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Return each consumer's top ``k`` products, excluding those they have already purchased."""
    purchased_pairs = purchases.select(*model.keys, *PAIR_KEY)
    matched = top_matches(
        model.consumers,
        model.products,
        "product_id",
        k,
        keys=model.keys,
        excluded=purchased_pairs,
    )
    return explode_matches(matched, "product_id")


def top_menu_products(
    model: FactorModel, purchases: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Return each consumer's top ``k`` products among those ever sold at their most-used store."""
    store_counts = purchases.groupBy("consumer_id", "store_id").count()
    primary_stores = top_k(
        store_counts, ["consumer_id"], [F.desc("count"), "store_id"], 1
    )
    consumer_factors = lookup(
        model.consumers,
        primary_stores.select("consumer_id", "store_id"),
        ["consumer_id"],
    )
    store_products = purchases.select("store_id", "product_id").distinct()
    product_factors = lookup(store_products, model.products, ["product_id"])
    matched = top_matches(
        consumer_factors,
        product_factors,
        "product_id",
        k,
        keys=[*model.keys, "store_id"],
    )
    return explode_matches(matched, "product_id")


def top_consumers(model: FactorModel, k: int = AUDIENCE_SIZE) -> DataFrame:
    """Return each product's audience: its top ``k`` consumers by score, one row per consumer."""
    matched = top_matches(
        model.products,
        model.consumers,
        "consumer_id",
        k,
        keys=model.keys,
        few_queries=True,
    )
    return explode_matches(matched, "consumer_id")
