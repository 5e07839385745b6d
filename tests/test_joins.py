"""Tests for join and ordering operators: edge-case keys and parallelism under data skew."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tastemill.operators.as_of import lookup_as_of
from tastemill.operators.components import find_rating_components
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.least_squares import fit_side
from tastemill.operators.model import ModelSettings
from tastemill.operators.ordering import top_k, with_preceding_sum
from tastemill.operators.rating import rate_events
from tastemill.plans import ratings, stored_lists, training_data
from tests.support.compare import assert_same_rows, get_physical_plan, read_table_rows
from tests.support.plain_models import group_by_segment, pair_of

# Thresholds are scaled down so Spark plans a few megabytes as it would terabytes.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
}


def max_partition_share(df):
    partition_counts_df = df.checkpoint().groupBy(F.spark_partition_id()).count()
    counts = [row["count"] for row in partition_counts_df.collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_lookup_handles_join_key_hash_collisions(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = spark.createDataFrame([(None, 1), (1, None), (None, None)], "a long, b long")
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 2
    lookup_df = spark.createDataFrame(
        [(None, 1, "x"), (None, None, "y")], "a long, b long, c string"
    )
    joined_df = lookup(df, lookup_df, ["a", "b"], "left")
    assert_same_rows(joined_df, [(None, 1, "x"), (1, None, None), (None, None, "y")])
    assert_same_rows(lookup(df, lookup_df, ["a", "b"], "left_anti"), [(1, None)])


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_rate_events_distributes_skewed_pair_across_partitions(spark, configure):
    configure(CLUSTER_LIKE_SETTINGS)
    events_df = spark.range(0, 120_000, numPartitions=16).selectExpr(
        "md5(string(id)) AS event_id",
        "struct(IF(id % 3 = 0, 0, id % 5000) AS consumer_id, 0 AS rating) AS base_consumer",
        "struct(id AS epoch_milli, 1 AS week_day, '' AS time_of_day) AS event_date_block",
        "IF(id % 3 = 0, 1, 1 + id % 7) AS product_id",
        "'' AS order_element_change_type",
    )
    assert max_partition_share(rate_events(events_df)) < 0.1


@pytest.mark.parametrize("limit_bytes", [0, 1000])
def test_lookup_on_constant_join_key_avoids_partition_skew(
    spark, configure, limit_bytes
):
    configure(CLUSTER_LIKE_SETTINGS)
    df = spark.range(0, 50_000, 1, 16).selectExpr(
        "id < 0 AS key", "md5(string(id)) AS text"
    )
    joined_df = lookup(
        df, broadcast_if_small(df.groupBy("key").count(), limit_bytes), ["key"]
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == bool(limit_bytes)
    assert max_partition_share(joined_df) < 0.2


def test_fit_side_splits_skewed_product_across_tasks(spark, configure):
    configure(CLUSTER_LIKE_SETTINGS)
    ids_df = spark.range(0, 90_000, 1, 16).toDF("consumer_id")
    product_expr = "IF(consumer_id % 3 = 0, -1, consumer_id % 500) AS product_id"
    pairs_df = ids_df.selectExpr(
        "*", product_expr, "1 AS rating_rows", "3 AS rating_sum"
    )
    consumers_df = ids_df.selectExpr(
        "*", "array(sin(consumer_id), cos(consumer_id)) AS features"
    )
    products_df = fit_side(pairs_df, "product_id", consumers_df, ModelSettings(rank=2))
    assert sum(row.rating_rows for row in products_df.collect()) == 90_000
    assert "skewed" in get_physical_plan(products_df)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id", "id % 2 AS half"), ["half"], ["id"], 3
    )
    assert "3, Partial" in get_physical_plan(top_df)


def test_rating_prunes_columns_and_pushes_down_filter(spark, awkward_dir):
    plan = get_physical_plan(ratings.rate_with_running_max(spark, awkward_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    assert not any(
        "_name" in schema or "consumer_phase" in schema for schema in schemas
    )
    assert "Not(EqualTo(product_id,0))" in plan


@pytest.mark.parametrize("short_history", [0, 5, 1000])
def test_as_of_join_result_is_independent_of_search_strategy(
    spark, configure, short_history
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    keys = [None, 0, 0, 0, 0, *range(1, 12)]
    versions = [
        (rng.choice(keys), rng.randrange(5, 25), rng.randrange(99)) for _ in range(80)
    ]
    rows = [
        (rng.choice([*keys, 77]), rng.choice([None, *range(30)])) for _ in range(400)
    ]

    def get_value_as_of(key, at):
        candidates = [
            (t, v) for k, t, v in versions if k == key and at is not None and t <= at
        ]
        return max(candidates, default=(None, None))[1]

    joined_df = lookup_as_of(
        spark.createDataFrame(rows, "key long, seen long"),
        spark.createDataFrame(versions, "key long, written long, value long"),
        ["key"],
        at="seen",
        since="written",
        short_history=short_history,
    )
    expected = [(key, at, get_value_as_of(key, at)) for key, at in rows]
    assert sorted(map(tuple, joined_df.collect()), key=str) == sorted(expected, key=str)


def test_running_total_continues_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("id >= 490 AS is_late", "id").repartition(3)
    totals_df = with_preceding_sum(df, ["is_late"], ["id"], F.col("id"), "total")
    expected = [
        (is_late, row_id, total)
        for is_late, ids in ((False, range(490)), (True, range(490, 500)))
        for row_id, total in zip(ids, accumulate(ids, initial=0), strict=False)
    ]
    assert_same_rows(totals_df, expected)


def test_connected_components_match_set_union_reference(spark, data_dir):
    expected = []
    for segment, events in group_by_segment(
        read_table_rows(data_dir, "rated_events")
    ).items():
        components = []
        for consumer, product in map(pair_of, events):
            connected = [c for c in components if consumer in c[0] or product in c[1]]
            consumers, products, counts = zip(
                ({consumer}, {product}, 1), *connected, strict=True
            )
            components = [
                component for component in components if component not in connected
            ]
            components.append(
                (set.union(*consumers), set.union(*products), sum(counts))
            )
        expected += [
            (*segment, min(cs), len(cs), len(ps), count) for cs, ps, count in components
        ]
    assert_same_rows(training_data.rating_graph_components(spark, data_dir), expected)


def test_long_chain_forms_single_connected_component(spark):
    products = random.Random(3).sample(range(10_000), 201)
    edges = [
        (consumer, products[consumer + step], 1)
        for consumer in range(200)
        for step in (0, 1)
    ]
    pairs_df = spark.createDataFrame(
        edges, "consumer_id long, product_id long, rating_rows long"
    )
    assert_same_rows(find_rating_components(pairs_df), [(0, 200, 201, 400)])


def test_serving_shuffles_events_only_twice(spark, configure, sample_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    served_df = stored_lists.serve_lists_as_of_event(spark, sample_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_physical_plan(served_df))
    assert sum("event_id" in columns for columns in shuffle_inputs) == 2
