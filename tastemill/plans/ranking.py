"""Queries that rank products or consumers by model score, popularity or co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.events import purchases, with_flattened_fields
from tastemill.functions.segments import explode_segments
from tastemill.operators import cooccurrence, personal_lists
from tastemill.operators.pairs import aggregate_rating_pairs
from tastemill.operators.popularity import top_selling_products
from tastemill.schema import SEGMENT_KEY
from tastemill.sources.models import load_model
from tastemill.sources.tables import read_table


def score_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per consumer for each saved segment model."""
    recommendations = personal_lists.top_products(load_model(spark, data_dir))
    return recommendations.select(
        *SEGMENT_KEY, "consumer_id", "list_position", "product_id", "score"
    )


def score_unbought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's top 10 unpurchased products, scored by the general model."""
    model = load_model(spark, data_dir).general()
    return personal_lists.top_unbought_products(model, _read_purchases(spark, data_dir))


def score_store_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the general model's top 10 products sold at each consumer's most frequent store."""
    model = load_model(spark, data_dir).general()
    recommendations = personal_lists.top_menu_products(
        model, _read_purchases(spark, data_dir)
    )
    return recommendations.select(
        "consumer_id", "list_position", "store_id", "product_id", "score"
    )


def top_consumers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build campaign audiences from the 100 highest-scoring consumers for each product."""
    return personal_lists.top_consumers(load_model(spark, data_dir).general())


def popular_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per segment by distinct buyer count."""
    return top_selling_products(
        explode_segments(_read_purchases(spark, data_dir)), SEGMENT_KEY
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's 10 nearest neighbors by cosine similarity of consumer ratings."""
    ratings = with_flattened_fields(read_table(spark, data_dir, "rated_events"))
    return cooccurrence.find_similar_products(aggregate_rating_pairs(ratings))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 products most often ordered with each product, for add-on suggestions."""
    return cooccurrence.find_bought_together(_read_purchases(spark, data_dir))


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases(read_table(spark, data_dir, "order_events"))
