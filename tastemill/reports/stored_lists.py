"""Metrics for stored recommendations: completeness, stability, diversity and hit rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.arrays import jaccard, same_first_product
from tastemill.functions.documents import run_date
from tastemill.functions.segments import (
    GENERAL,
    explode_segment_types,
    explode_segments,
)
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import order_keys_for_sort
from tastemill.operators.serving import get_current_products, lookup_list_as_of
from tastemill.schema import LIST_KEY, PAIR_KEY, SEGMENT_KEY


def audit_runs(documents: DataFrame) -> DataFrame:
    """Report document counts, write times and duplicate writes per run date and collection."""
    products = F.col("recommendations.product_id")
    count_cols = ["documents", "segments", "distinct_lists", "conflicting_lists"]
    write_stats = (
        documents.groupBy(*order_keys_for_sort(LIST_KEY), run_date().alias("run_date"))
        .agg(
            F.count("*").alias("copies"),
            (F.min(products) != F.max(products)).alias("conflicts"),
            F.min("written_at").alias("first"),
            F.max("written_at").alias("last"),
        )
        .groupBy("run_date", "segment_type")
        .agg(
            F.struct(
                F.sum("copies").alias("documents"),
                F.count_distinct("segment_value").alias("segments"),
                F.count("*").alias("distinct_lists"),
                F.count_if("conflicts").alias("conflicting_lists"),
                F.min("first").alias("first_written_at"),
                F.max("last").alias("last_written_at"),
            ).alias("figures")
        )
    )
    stats_by_type = F.map_from_entries(
        F.collect_list(F.struct("segment_type", "figures"))
    )
    return (
        write_stats.groupBy("run_date")
        .agg(stats_by_type.alias("by_type"))
        .select("run_date", "by_type", explode_segment_types())
        .selectExpr("run_date", "segment_type", "by_type[segment_type] AS figures")
        .select("run_date", "segment_type", "figures.*")
        .fillna(0, count_cols)
    )


def compute_hit_rates(purchases: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute hit rate and mean reciprocal rank per segment, using lists as of purchase time."""
    products = F.col("recommendations.product_id").alias("products")
    position = F.array_position("products", F.col("product_id"))
    covered = F.count("document_id")
    hits = F.count_if(position > 0)
    reciprocal_rank_sum = F.sum(F.when(position > 0, 1 / position).otherwise(0))
    return (
        lookup_list_as_of(explode_segments(purchases), documents, products)
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.count("*").alias("purchases"),
            covered.alias("covered"),
            hits.alias("hits"),
            F.try_divide(hits, covered).alias("hit_rate"),
            F.try_divide(reciprocal_rank_sum, covered).alias("mean_reciprocal_rank"),
        )
    )


def compare_consecutive_runs(documents: DataFrame) -> DataFrame:
    """Measure the similarity of each consumer's consecutive lists, per segment and run date."""
    daily = get_current_products(
        documents.withColumn("run_date", run_date()), ["run_date", *LIST_KEY]
    )
    # Documents are already deduplicated, so the window sorts only one row per list and date.
    list_window = Window.partitionBy(*order_keys_for_sort(LIST_KEY)).orderBy("run_date")
    return (
        daily.withColumn("previous", F.lag("products").over(list_window))
        .filter("previous IS NOT NULL")
        .groupBy(*SEGMENT_KEY, "run_date")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(same_first_product("products", "previous")).alias("same_top"),
            F.count_if(F.col("products") == F.col("previous")).alias("unchanged"),
            F.avg(jaccard("products", "previous")).alias("mean_jaccard"),
        )
    )


def compute_overlap_with_general(documents: DataFrame) -> DataFrame:
    """Compare each context segment's current lists with the same consumers' general lists."""
    general_lists = get_current_products(
        documents.filter(GENERAL.matches()), ["consumer_id"]
    )
    context_lists = get_current_products(documents.filter(~GENERAL.matches()))
    joined = lookup(
        context_lists,
        general_lists.toDF("consumer_id", "general"),
        ["consumer_id"],
        "left",
    )
    similarity = F.when(F.col("general").isNotNull(), jaccard("products", "general"))
    return joined.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("consumers"),
        F.count("general").alias("compared"),
        F.count_if(same_first_product("products", "general")).alias("same_top"),
        F.count_if(similarity == 0).alias("no_overlap"),
        F.avg(similarity).alias("mean_jaccard"),
    )


def compute_novelty(purchases: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the share of current recommendations that are new to the consumer, per segment.

    An entry counts as bought if its consumer has purchased the product in any segment.
    """
    entries = get_current_products(documents).select(
        *LIST_KEY, F.posexplode("products").alias("place", "product_id")
    )
    purchased_pairs = (
        purchases.select(*PAIR_KEY).distinct().withColumn("is_bought", F.lit(True))
    )
    is_top = F.col("place") == 0
    return (
        lookup(entries, purchased_pairs, PAIR_KEY, "left")
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.count_if(is_top).alias("lists"),
            F.count_if(is_top & F.col("is_bought")).alias("bought_tops"),
            F.count("*").alias("entries"),
            F.count("is_bought").alias("bought_entries"),
            (1 - F.count("is_bought") / F.count("*")).alias("novelty"),
        )
    )


def compute_catalog_exposure(purchases: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the current lists' coverage of sold products and exposure Gini index, per segment.

    Products are not ranked individually. Those with equal exposure occupy consecutive ranks whose
    sum has a closed form, and t list entries allow only about sqrt(2t) distinct exposure values.
    """
    sold = explode_segments(purchases).selectExpr(
        *SEGMENT_KEY, "product_id", "true AS sold", "0 AS lists"
    )
    recommended = get_current_products(documents).selectExpr(
        *SEGMENT_KEY, "explode(products) AS product_id", "false AS sold", "1 AS lists"
    )
    exposure_window = Window.partitionBy(*SEGMENT_KEY).orderBy("lists")
    exposure_histogram = (
        sold.union(recommended)
        .groupBy(*SEGMENT_KEY, "product_id")
        .agg(F.max("sold").alias("sold"), F.sum("lists").cast("double").alias("lists"))
        .groupBy(*SEGMENT_KEY, "lists")
        .agg(
            F.count_if("sold").alias("products"),
            F.count_if(~F.col("sold")).alias("unsold"),
        )
        .withColumn("last_rank", F.sum("products").over(exposure_window))
    )
    entries = F.col("lists") * F.col("products")
    catalog_size = F.sum("products")
    total_entries = F.sum(entries)
    gini_numerator = (
        F.sum(entries * (2 * F.col("last_rank") - F.col("products")))
        - catalog_size * total_entries
    )
    return (
        exposure_histogram.groupBy(*SEGMENT_KEY)
        .agg(
            catalog_size.alias("catalog_products"),
            F.expr("sum(IF(lists > 0, products, 0)) AS exposed_products"),
            F.sum("unsold").alias("unsold_products"),
            F.try_divide(gini_numerator, catalog_size * total_entries).alias("gini"),
        )
        .filter("catalog_products > 0")
    )
