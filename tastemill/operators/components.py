"""Connected components of the bipartite consumer-product graph, where each rating is an edge.

Each consumer is first merged into its lowest-id product, leaving a much smaller product graph. That
graph is contracted by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014), which shrink long paths geometrically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.joins import lookup
from tastemill.sources.workspace import checkpoint, checkpoint_with_metrics


def find_rating_components(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each component's ``min_consumer_id`` and its consumer, product and rating counts."""
    pairs = checkpoint(pairs)
    consumer_keys = [*keys, "consumer_id"]
    consumers = checkpoint(
        pairs.groupBy(*consumer_keys).agg(
            F.min("product_id").alias("lower"),
            F.sum("rating_rows").alias("rating_rows"),
        )
    )
    edges = checkpoint(
        lookup(pairs, consumers.drop("rating_rows"), consumer_keys)
        .select(*keys, F.col("product_id").alias("node"), "lower")
        .distinct()
    )
    roots = contract_to_stars(edges.filter("node > lower"), keys)
    members = consumers.withColumnRenamed("lower", "node").unionByName(
        edges.select(*keys, "node").distinct(), allowMissingColumns=True
    )
    return (
        lookup(members, roots, [*keys, "node"], "left")
        .groupBy(*keys, F.coalesce("lower", "node").alias("_root"))
        .agg(
            F.min("consumer_id").alias("min_consumer_id"),
            F.count("consumer_id").alias("consumers"),
            F.count_if(F.col("consumer_id").isNull()).alias("products"),
            F.sum("rating_rows").alias("rating_rows"),
        )
        .drop("_root")
    )


def contract_to_stars(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rewire ``node`` -> ``lower`` edges until each points to its component's minimum node."""
    node_keys = [*keys, "node"]
    while True:
        adjacency = edges.selectExpr(
            *keys, "stack(2, node, lower, lower, node) AS (node, other)"
        )
        min_neighbours, metrics = checkpoint_with_metrics(
            adjacency.groupBy(*node_keys)
            .agg(F.min("other").alias("lowest"), F.count("*").alias("degree"))
            .filter("lowest < node"),
            unsettled=F.count_if(F.col("degree") > 1),
        )
        if not metrics["unsettled"]:
            return edges
        # Large-star: redirect each edge from its lower endpoint to that node's minimum neighbour.
        parents = min_neighbours.select(*keys, F.col("node").alias("lower"), "lowest")
        rewired_edges = lookup(edges, parents, [*keys, "lower"], "left").select(
            *node_keys, F.coalesce("lowest", "lower").alias("lower")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        centres = rewired_edges.groupBy(*node_keys).agg(F.min("lower").alias("centre"))
        edges = checkpoint(
            lookup(rewired_edges, centres, node_keys)
            .selectExpr(
                *keys, "IF(lower = centre, node, lower) AS node", "centre AS lower"
            )
            .distinct()
        )
