"""Maintain current lists between model runs: prune, explain and queue them for refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import dot, normalize_vectors
from tastemill.functions.segments import GENERAL, explode_segments
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.ordering import order_keys_for_sort, max_row_per_group, top_k
from tastemill.operators.serving import RECENCY_COLUMNS, get_current_products
from tastemill.schema import LIST_KEY, PAIR_KEY
from tastemill.sources.workspace import checkpoint

SALES_LOOKBACK_DAYS = 30
MIN_NEW_PURCHASES = 3


def remove_unsold_products(
    documents: DataFrame, purchases: DataFrame, lookback_days: int = SALES_LOOKBACK_DAYS
) -> DataFrame:
    """Remove products with no sales in the last ``lookback_days`` from every current list.

    The window ends at the latest purchase received, and ``withdrawn`` counts the removed products.
    Lists keep their order and may end up empty.
    """
    last_sales = checkpoint(
        purchases.groupBy("product_id").agg(F.max("received_at").alias("sold"))
    )
    cutoff = last_sales.agg(
        F.max("sold") - F.make_dt_interval(F.lit(lookback_days))
    ).scalar()
    active_products = broadcast_if_small(last_sales.filter(F.col("sold") > cutoff))
    entries = (
        max_row_per_group(documents, LIST_KEY, [*RECENCY_COLUMNS, "recommendations"])
        .select(*LIST_KEY, F.posexplode("recommendations").alias("place", "entry"))
        .withColumn("product_id", F.col("entry.product_id"))
    )
    active_entry = F.when(F.col("sold").isNotNull(), F.struct("place", "entry"))
    return (
        lookup(entries, active_products, ["product_id"], "left")
        .groupBy(*order_keys_for_sort(LIST_KEY))
        .agg(
            F.count_if(F.isnull("sold")).alias("withdrawn"),
            F.sort_array(F.collect_list(active_entry))["entry"].alias(
                "recommendations"
            ),
        )
        .select(*LIST_KEY, "withdrawn", "recommendations")
    )


def explain_lists(
    documents: DataFrame, purchases: DataFrame, products: DataFrame, rank: int
) -> DataFrame:
    """Match each current general list entry to the consumer's most similar purchased product.

    ``similarity`` is the cosine similarity of the product vectors; ties go to the lower id. It and
    ``because_product_id`` are null if no other purchased product has a positive similarity.
    """
    unit_vectors = broadcast_if_small(
        normalize_vectors(products.select("product_id", "features"), rank)
    )
    entries = get_current_products(
        documents.filter(GENERAL.matches()), ["consumer_id"]
    ).select(F.posexplode("products").alias("place", "product_id"), "consumer_id")
    purchased_vectors = lookup(
        purchases.select(*PAIR_KEY).distinct(), unit_vectors, ["product_id"]
    )
    similarity = dot("features", "_bought", rank)
    explanations = lookup(
        purchased_vectors.toDF("consumer_id", "because_product_id", "_bought"),
        lookup(entries, unit_vectors, ["product_id"]),
        ["consumer_id"],
        where=(F.col("because_product_id") != F.col("product_id")) & (similarity > 0),
    ).select(*entries.columns, "because_product_id", similarity.alias("similarity"))
    candidates = explanations.unionByName(entries, allowMissingColumns=True)
    order_by = [F.desc_nulls_last("similarity"), "because_product_id"]
    return (
        top_k(candidates, entries.columns, order_by, 1)
        .withColumn("list_position", F.col("place") + 1)
        .select(
            "consumer_id",
            "list_position",
            "product_id",
            "because_product_id",
            "similarity",
        )
    )


def build_refresh_queue(
    documents: DataFrame,
    purchases: DataFrame,
    min_new_purchases: int = MIN_NEW_PURCHASES,
) -> DataFrame:
    """Return stale lists, whose consumer has at least ``min_new_purchases`` in the segment.

    A purchase is new if it was received after the current list's ``written_at``. If there is no
    list, ``written_at`` is null and all the consumer's purchases in the segment count as new.
    """
    last_writes = documents.groupBy(*LIST_KEY).agg(
        F.max("written_at").alias("written_at")
    )
    purchase_counts = (
        explode_segments(purchases).groupBy(*LIST_KEY, "received_at").count()
    )
    return (
        lookup(purchase_counts, last_writes, LIST_KEY, "left")
        .filter("written_at IS NULL OR received_at > written_at")
        .groupBy(*LIST_KEY, "written_at")
        .agg(
            F.sum("count").alias("new_purchases"),
            F.max("received_at").alias("last_purchase_at"),
        )
        .filter(F.col("new_purchases") >= min_new_purchases)
    )
