"""Check that every query expressible in SQL returns the same rows as its DuckDB reference."""

import re

import pytest

from tastemill.plans import (
    evaluation,
    evaluation_sql,
    events,
    events_sql,
    ranking,
    ranking_sql,
    ratings,
    ratings_sql,
    stored_lists,
    stored_lists_sql,
    streams,
    streams_sql,
    training_data,
    training_data_sql,
)
from tests.support.compare import assert_matches_sql, get_physical_plan

SQL_BY_QUERY = {
    events.merge_redelivered_events: events_sql.LATEST_DELIVERIES,
    events.date_block_audit: events_sql.DATE_BLOCK_FAULTS,
    events.repair_date_blocks: events_sql.REPAIRED_EVENTS,
    ratings.rate_typed_events: ratings_sql.RATED_EVENTS,
    ratings.rate_with_running_max: ratings_sql.RUNNING_RATINGS,
    ratings.consumer_product_preferences: ratings_sql.PAIR_PREFERENCES,
    ratings.product_preference_maxima: ratings_sql.PRODUCT_MAXIMA,
    ratings.compare_maximum_rules: ratings_sql.MAXIMUM_RULE_DIFFERENCES,
    ratings.merge_monthly_pair_ratings: ratings_sql.ALL_TIME_PAIR_RATINGS,
    ratings.rate_within_segments: ratings_sql.SEGMENT_PAIR_RATINGS,
    ratings.rating_shift_between_months: ratings_sql.MONTHLY_SHIFTS,
    ratings.audit_stored_ratings: ratings_sql.STORED_RATING_AUDIT,
    ratings.rate_against_regulars: ratings_sql.RATINGS_AGAINST_REGULARS,
    training_data.segment_rating_matrix: training_data_sql.RATING_MATRIX,
    training_data.segment_profile: training_data_sql.SEGMENT_PROFILES,
    training_data.model_run_report: training_data_sql.COLLECTION_COUNTS,
    training_data.dense_id_index: training_data_sql.ID_INDEX,
    training_data.holdout_split: training_data_sql.SPLIT_RATINGS,
    evaluation.saved_model_error: evaluation_sql.SAVED_MODEL_ERRORS,
    ranking.score_top_products: ranking_sql.TOP_PRODUCTS,
    ranking.score_unbought_products: ranking_sql.TOP_UNBOUGHT_PRODUCTS,
    ranking.score_store_menu: ranking_sql.TOP_MENU_PRODUCTS,
    ranking.top_consumers_per_product: ranking_sql.AUDIENCES,
    ranking.popular_products_by_segment: ranking_sql.BEST_SELLERS,
    ranking.similar_products: ranking_sql.SIMILAR_PRODUCTS,
    ranking.products_bought_together: ranking_sql.BOUGHT_TOGETHER,
    stored_lists.upsert_current_recommendations: stored_lists_sql.SERVING_TABLE,
    stored_lists.stored_run_audit: stored_lists_sql.RUN_AUDIT,
    stored_lists.serve_lists_as_of_event: stored_lists_sql.SERVED_LISTS,
    stored_lists.stored_list_hit_rate: stored_lists_sql.HIT_RATES,
    stored_lists.list_change_between_runs: stored_lists_sql.CHANGES_BETWEEN_RUNS,
    stored_lists.context_versus_general_overlap: stored_lists_sql.OVERLAP_WITH_GENERAL,
    stored_lists.catalog_exposure: stored_lists_sql.CATALOG_EXPOSURE,
    stored_lists.blend_context_lists: stored_lists_sql.BLENDED_LISTS,
    stored_lists.named_recommendation_feed: stored_lists_sql.ENRICHED_FEED,
    stored_lists.cold_start_lists: stored_lists_sql.COLD_START_LISTS,
    stored_lists.withdraw_unsold_products: stored_lists_sql.LISTS_OF_SELLING_PRODUCTS,
    stored_lists.explain_recommendations: stored_lists_sql.EXPLAINED_LISTS,
    stored_lists.lists_due_for_refresh: stored_lists_sql.REFRESH_QUEUE,
    stored_lists.list_novelty: stored_lists_sql.NOVELTY,
    streams.stream_distinct_events: streams_sql.DISTINCT_EVENTS,
    streams.stream_pair_ratings: streams_sql.MONTHLY_PAIR_RATINGS,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_trending_products: streams_sql.TRENDING_PRODUCTS,
    streams.stream_next_product_offers: streams_sql.NEXT_OFFERS,
    streams.stream_current_recommendations: streams_sql.COUNTED_CURRENT_LISTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", get_physical_plan(result_df)
    )
