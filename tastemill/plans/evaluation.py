"""Model evaluation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.events import with_flattened_fields
from tastemill.operators.model import ModelSettings
from tastemill.operators.pairs import aggregate_rating_pairs
from tastemill.reports.evaluation import (
    backtest_next_month,
    compare_settings,
    compute_loss_by_iteration,
    compute_model_drift,
    predict_holdout,
    compute_segment_errors,
)
from tastemill.sources.models import load_model, save_settings
from tastemill.sources.tables import read_table
from tastemill.sources.workspace import output_path

TRACED_ITERATIONS = 15


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a 20% holdout of the ratings with a model trained on the rest."""
    return predict_holdout(_ratings(spark, data_dir))


def holdout_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment model's holdout error with the general model and a mean baseline."""
    return compute_segment_errors(_ratings(spark, data_dir))


def tune_model_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune rank and regularisation by holdout error, and save the best settings."""
    trials = compare_settings(_ratings(spark, data_dir))
    best_trial = trials.filter("is_best").first()
    best_settings = ModelSettings(
        rank=best_trial.model_rank, regularisation=best_trial.regularisation
    )
    save_settings(
        spark, best_settings, output_path(spark, output_dir, "model_settings.json")
    )
    return trials.withColumn(
        "regularisation", F.col("regularisation").cast("decimal(3, 2)")
    )


def next_month_ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly top-10 lists and a best-seller baseline on the next month's purchases."""
    return backtest_next_month(_ratings(spark, data_dir))


def saved_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved models' coverage and prediction error on each month's new ratings."""
    return compute_model_drift(load_model(spark, data_dir), _ratings(spark, data_dir))


def fit_loss_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the general model's training loss over 15 iterations to check convergence by five."""
    pairs = aggregate_rating_pairs(_ratings(spark, data_dir))
    return compute_loss_by_iteration(pairs, ModelSettings(iterations=TRACED_ITERATIONS))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_flattened_fields(read_table(spark, data_dir, "rated_events"))
