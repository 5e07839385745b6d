"""Jobs that compute input statistics before planning must handle empty tables."""

import pytest

from tastemill.plans import evaluation, models, ranking, ratings, stored_lists, streams
from tastemill.schema import TABLE_SCHEMAS
from tests.support.rows import write_tables

QUERIES = [
    ratings.rerate_after_late_files,
    ratings.rating_shift_between_months,
    models.recommend_by_weekday,
    models.recommend_from_purchase_counts,
    models.resume_stopped_model_run,
    models.rating_bias_baseline,
    evaluation.next_month_ranking_backtest,
    ranking.products_bought_together,
    ranking.top_consumers_per_product,
    stored_lists.serve_lists_as_of_event,
    stored_lists.upsert_current_recommendations,
    streams.stream_pair_ratings,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    data_dir = write_tables(tmp_path, **{name: [] for name in TABLE_SCHEMAS})
    assert query(spark, data_dir).collect() == []
