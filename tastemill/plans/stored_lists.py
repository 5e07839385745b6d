"""Queries that publish, serve and evaluate stored recommendation documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.documents import collection_name, document_json, with_run_id
from tastemill.functions.events import purchases, visits
from tastemill.functions.times import timestamp_text
from tastemill.jobs.merges import merge_current_lists
from tastemill.operators import serving, upkeep
from tastemill.reports import stored_lists
from tastemill.sources.collections import DATABASE, open_document_store
from tastemill.sources.models import load_model
from tastemill.sources.tables import read_table, write_table
from tastemill.sources.workspace import output_path


def publish_recommendation_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append lists as tagged JSON documents to MongoDB if configured, else to four directories."""
    documents = with_run_id(_documents(spark, data_dir))
    store = open_document_store(
        spark, output_path(spark, output_dir, DATABASE), keep_json=True
    )
    store.append(documents)
    return documents.select(
        "document_id",
        collection_name().alias("collection_name"),
        timestamp_text(F.col("written_at")).alias("timestamp_text"),
        document_json().alias("json_text"),
    )


def upsert_current_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the appended runs into a serving table with one list per consumer and segment."""
    path = output_path(spark, output_dir, "current_lists")
    return merge_current_lists(_documents(spark, data_dir), path)


def serve_lists_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the list that would have been served as of the time each event was received."""
    served = serving.resolve_served_lists(
        visits(_read_events(spark, data_dir)), _documents(spark, data_dir)
    )
    return served.select(
        "event_id",
        "consumer_id",
        "received_at",
        "source_type",
        "document_id",
        "top_product_id",
    )


def blend_context_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the four segment lists matching each consumer's latest visit into one ranking."""
    return serving.build_blended_lists(
        visits(_read_events(spark, data_dir)), _documents(spark, data_dir)
    )


def named_recommendation_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the display feed of current general lists, adding product names and prices."""
    feed = serving.build_enriched_feed(
        _documents(spark, data_dir), purchases(_read_events(spark, data_dir))
    )
    return write_table(feed, output_path(spark, output_dir, "named_feed"))


def cold_start_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an organization's best sellers to its visitors who have no stored list for it."""
    events = _read_events(spark, data_dir)
    return serving.build_cold_start_lists(
        visits(events), purchases(events), _documents(spark, data_dir)
    )


def withdraw_unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current lists, excluding products with no sales in the last 30 days."""
    purchase_events = purchases(_read_events(spark, data_dir))
    return upkeep.remove_unsold_products(_documents(spark, data_dir), purchase_events)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the past purchase to show as "because you ordered" for each general list entry."""
    model = load_model(spark, data_dir).general()
    documents = _documents(spark, data_dir)
    purchase_events = purchases(_read_events(spark, data_dir))
    return upkeep.explain_lists(
        documents, purchase_events, model.products, model.settings.rank
    )


def lists_due_for_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale or missing lists that have at least three new purchases."""
    return upkeep.build_refresh_queue(
        _documents(spark, data_dir), purchases(_read_events(spark, data_dir))
    )


def stored_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts per run and collection to detect partial, restarted and duplicate writes."""
    return stored_lists.audit_runs(_documents(spark, data_dir))


def stored_list_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate per segment against the list that was current at purchase time."""
    return stored_lists.compute_hit_rates(
        purchases(_read_events(spark, data_dir)), _documents(spark, data_dir)
    )


def list_change_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much consumers' lists change between consecutive runs."""
    return stored_lists.compare_consecutive_runs(_documents(spark, data_dir))


def context_versus_general_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overlap with the general lists to assess if each context model is worth its cost."""
    return stored_lists.compute_overlap_with_general(_documents(spark, data_dir))


def list_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of current list entries the consumer has not purchased, per segment."""
    return stored_lists.compute_novelty(
        purchases(_read_events(spark, data_dir)), _documents(spark, data_dir)
    )


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current lists' coverage of sold products and the Gini coefficient of exposure."""
    return stored_lists.compute_catalog_exposure(
        purchases(_read_events(spark, data_dir)), _documents(spark, data_dir)
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_recommendations")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")
