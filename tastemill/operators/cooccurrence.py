"""Find each product's top co-occurring products, based on orders or consumer ratings.

A product pair's strength is the dot product of their weights over the groups that contain both.
Results are exact: no group is capped or sampled. The strategy depends on the group's size:

* Narrow groups are expanded into pairs and pre-aggregated within each task, so only one row per
  product pair and task is shuffled.
* Wide groups, such as shared cards that have bought the whole catalog, are never expanded into
  pairs, no matter how many there are. Their Gram matrix is computed tile by tile, and each tile
  emits only the top partners for each product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.ordering import top_k, with_dense_index
from tastemill.schema import LIST_SIZE
from tastemill.sources.workspace import checkpoint, checkpoint_with_metrics

SIMILARITY_DECIMALS = 9


@dataclass(frozen=True)
class GroupLimits:
    """Maximum products in a narrow group, and the number of products or groups per tile side."""

    narrow_products: int = 128
    tile_side: int = 512


def find_similar_products(
    pairs: DataFrame, k: int = LIST_SIZE, limits: GroupLimits = GroupLimits()
) -> DataFrame:
    """Return each product's top ``k`` neighbours by cosine similarity of mean consumer ratings."""
    mean_expr = "rating_sum / rating_rows AS mean"
    mean_ratings = checkpoint(
        pairs.selectExpr("consumer_id AS group_id", "product_id", mean_expr)
    )
    norms = mean_ratings.groupBy("product_id").agg(
        F.expr("sqrt(sum(mean * mean)) AS length")
    )
    entries = lookup(mean_ratings, norms, ["product_id"]).selectExpr(
        "group_id", "product_id", "mean / length AS weight"
    )
    return top_cooccurring_products(
        checkpoint(entries), k, SIMILARITY_DECIMALS, limits
    ).selectExpr(
        "product_id",
        "list_position",
        "partner_id AS similar_product_id",
        "shared AS shared_consumers",
        "strength AS similarity",
    )


def find_bought_together(
    purchases: DataFrame, k: int = LIST_SIZE, limits: GroupLimits = GroupLimits()
) -> DataFrame:
    """Return the ``k`` products most often ordered with each product, with confidence and lift."""
    entries = checkpoint(
        purchases.filter("order_id != 0")
        .selectExpr("order_id AS group_id", "product_id")
        .distinct()
    )
    total_baskets = entries.agg(F.count_distinct("group_id")).scalar()
    basket_counts = entries.groupBy("product_id").agg(F.count("*").alias("baskets"))
    partners = top_cooccurring_products(
        entries.withColumn("weight", F.lit(1.0)), k, None, limits
    )
    joined = lookup(partners, basket_counts, ["product_id"])
    joined = lookup(
        joined, basket_counts.toDF("partner_id", "partner_baskets"), ["partner_id"]
    )
    confidence = F.col("shared") / F.col("baskets")
    return joined.select(
        "product_id",
        "list_position",
        F.col("partner_id").alias("partner_product_id"),
        F.col("shared").alias("joint_orders"),
        confidence.alias("confidence"),
        (confidence / (F.col("partner_baskets") / total_baskets)).alias("lift"),
    )


def top_cooccurring_products(
    entries: DataFrame, k: int, decimals: int | None, limits: GroupLimits
) -> DataFrame:
    """Return each product's top ``k`` partners, with ``strength`` and ``shared`` group count.

    ``entries`` must have a positive ``weight`` per ``group_id`` and ``product_id``, and is scanned
    several times. Partners are ranked by strength, rounded to ``decimals`` if given, with ties
    broken by ascending ``partner_id``.
    """
    sizes = entries.groupBy("group_id").count()
    wide = broadcast_if_small(
        sizes.filter(F.col("count") > limits.narrow_products).drop("count")
    )
    if wide.isEmpty():
        scored = _aggregate_narrow_groups(entries)
    else:
        narrow = checkpoint(
            _aggregate_narrow_groups(lookup(entries, wide, ["group_id"], "left_anti"))
        )
        indexed = lookup(
            entries, _build_id_index(wide, "group_id", "group"), ["group_id"]
        )
        scored = _add_wide_groups(
            narrow, checkpoint(indexed), k, decimals, limits.tile_side
        )
    score = F.col("strength") if decimals is None else F.round("strength", decimals)
    return top_k(scored, ["product_id"], [score.desc(), "partner_id"], k)


def _aggregate_narrow_groups(entries: DataFrame) -> DataFrame:
    """Aggregate ``strength`` and ``shared`` once per product pair, then emit both directions."""
    members = F.sort_array(F.collect_list(F.struct("product_id", "weight")))
    symmetric_pairs_expr = "stack(2, low, high, high, low) AS (product_id, partner_id)"
    return (
        entries.groupBy("group_id")
        .agg(members.alias("members"))
        .select("members", F.posexplode("members"))
        .selectExpr("col AS member", "inline(slice(members, pos + 2, size(members)))")
        .groupBy(
            F.col("member.product_id").alias("low"), F.col("product_id").alias("high")
        )
        .agg(
            F.expr("sum(member.weight * weight) AS strength"),
            F.count("*").alias("shared"),
        )
        .selectExpr(symmetric_pairs_expr, "strength", "shared")
    )


def _build_id_index(df: DataFrame, id_col: str, index_col: str) -> DataFrame:
    return with_dense_index(df.select(id_col).distinct(), [], [id_col]).toDF(
        id_col, index_col
    )


def _add_wide_groups(
    narrow: DataFrame, entries: DataFrame, k: int, decimals: int | None, tile_side: int
) -> DataFrame:
    """Add the contributions of the wide groups' ``entries`` to the ``narrow`` pair totals.

    Each tile holds the complete totals for its pairs, so pairs outside a product's top ``k`` within
    the tile can safely be pruned.
    """
    row_index, metrics = checkpoint_with_metrics(
        _build_id_index(entries, "product_id", "row"), last=F.max("row")
    )
    col_index = row_index.toDF("partner_id", "column")
    indexed = lookup(
        lookup(narrow, row_index, ["product_id"], "left"),
        col_index,
        ["partner_id"],
        "left",
    )
    is_tiled = F.isnotnull("row") & F.isnotnull("column")

    cell_expr = (
        f"struct(group % {tile_side} AS group, row % {tile_side} AS place, weight)"
    )
    blocks = (
        lookup(entries, row_index, ["product_id"])
        .groupBy(
            F.expr(f"group div {tile_side} AS slab"),
            F.expr(f"row div {tile_side} AS block"),
        )
        .agg(F.expr(f"collect_list({cell_expr}) AS cells"))
    )
    block_ids_expr = f"explode(sequence(0L, {metrics['last'] // tile_side}))"
    left = blocks.selectExpr(
        "slab", "block AS i", f"{block_ids_expr} AS j", "cells AS own"
    )
    right = blocks.selectExpr(
        "slab", f"{block_ids_expr} AS i", "block AS j", "cells AS other"
    )
    narrow_sums = indexed.filter(is_tiled).selectExpr(
        f"row div {tile_side} AS i",
        f"column div {tile_side} AS j",
        f"struct(row % {tile_side}, column % {tile_side}, strength, shared) AS sum",
    )

    def to_dense(cells: pa.ListScalar) -> np.ndarray:
        groups, products, weights = (
            field.to_numpy() for field in cells.values.flatten()
        )
        matrix = np.zeros((groups.max() + 1, tile_side))
        matrix[groups, products] = weights
        return matrix

    def compute_tile_top_k(
        tile_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        strength, shared = np.zeros((2, tile_side, tile_side))
        for batch in batches:
            *idx, sums, counts = (
                field.to_numpy() for field in batch["sum"].drop_null().flatten()
            )
            strength[*idx] += sums
            shared[*idx] += counts
            for pair in zip(
                batch["own"].drop_null(), batch["other"].drop_null(), strict=True
            ):
                lhs, rhs = map(to_dense, pair)
                lhs, rhs = lhs[: len(rhs)], rhs[: len(lhs)]
                strength += lhs.T @ rhs
                shared += np.sign(lhs).T @ np.sign(rhs)
        row_start, col_start = (block_id.as_py() * tile_side for block_id in tile_key)
        if row_start == col_start:
            np.fill_diagonal(shared, 0)
        scores = np.where(
            shared, strength if decimals is None else strength.round(decimals), -1
        )
        partners = (-scores).argsort(stable=True)[:, :k]
        idx = np.array(
            [np.arange(tile_side).repeat(partners.shape[1]), partners.ravel()]
        )
        idx = idx[:, shared[*idx] > 0]
        arrays = [
            idx[0] + row_start,
            idx[1] + col_start,
            strength[*idx],
            shared[*idx].astype(int),
        ]
        yield pa.record_batch(arrays, ["row", "column", "strength", "shared"])

    tile_top_k = (
        left.join(right, ["slab", "i", "j"])
        .unionByName(narrow_sums, allowMissingColumns=True)
        .groupBy("i", "j")
        .applyInArrow(
            compute_tile_top_k, "row long, column long, strength double, shared long"
        )
        .selectExpr("int(row)", "int(column)", "strength", "shared")
    )
    top_pairs = lookup(lookup(tile_top_k, row_index, ["row"]), col_index, ["column"])
    return (
        indexed.filter(~is_tiled)
        .select(*narrow.columns)
        .union(top_pairs.select(*narrow.columns))
    )
