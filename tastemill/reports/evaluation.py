"""Model evaluation: holdout error, next-month backtests and training loss."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import dot
from tastemill.functions.segments import explode_segments
from tastemill.operators.holdout import IS_TEST, IS_TRAIN, with_split
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.least_squares import EQUATION_COLUMNS, gram_trace
from tastemill.operators.model import FactorModel, ModelSettings
from tastemill.operators.months import list_log_months, shifted_month
from tastemill.operators.pairs import aggregate_rating_pairs
from tastemill.operators.popularity import top_selling_products
from tastemill.operators.training import TrainingSet, fit
from tastemill.schema import MONTH_KEY, PAIR_KEY, SEGMENT_KEY
from tastemill.session import run_concurrently
from tastemill.sources.workspace import checkpoint, checkpoint_with_metrics

CANDIDATE_SETTINGS = tuple(
    ModelSettings(rank=rank, regularisation=regularisation)
    for rank in (5, 10)
    for regularisation in (0.01, 0.1, 0.3)
)

_IS_KNOWN = "knows_consumer AND knows_product"


def predict_holdout(
    ratings: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit on the training split and score each test row. ``prediction`` is null if ``is_cold``."""
    split = with_split(ratings)
    model = fit(aggregate_rating_pairs(split.filter(IS_TRAIN)), settings=settings)
    return model.predict(split.filter(IS_TEST)).select(
        "event_id",
        *PAIR_KEY,
        "rating",
        F.col("prediction").isNull().alias("is_cold"),
        "prediction",
    )


def compute_segment_errors(
    ratings: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute holdout RMSE per segment for its own model, the general model and a mean baseline."""
    pairs = checkpoint(
        aggregate_rating_pairs(
            explode_segments(with_split(ratings)), [*SEGMENT_KEY, "split_name"]
        )
    )
    model = fit(pairs.filter(IS_TRAIN), SEGMENT_KEY, settings)
    train_mean = F.try_divide(
        _sum_where(IS_TRAIN, "rating_sum"), _count_ratings_where(IS_TRAIN)
    )
    segment_stats = checkpoint(
        pairs.groupBy(*SEGMENT_KEY).agg(
            _count_ratings_where(IS_TRAIN).alias("train_rows"),
            _count_ratings_where(IS_TEST).alias("test_rows"),
            train_mean.alias("mean"),
        )
    )
    scored = model.predict(pairs.filter(IS_TEST), "segment").filter(_IS_KNOWN)
    scored = lookup(
        model.general().predict(scored, "general"),
        broadcast_if_small(segment_stats),
        SEGMENT_KEY,
    )
    errors = scored.groupBy(*SEGMENT_KEY).agg(
        F.sum("rating_rows").alias("scored_rows"),
        *(_rmse(name).alias(f"{name}_rmse") for name in ("segment", "general", "mean")),
    )
    return lookup(segment_stats.drop("mean"), errors, SEGMENT_KEY, "left").fillna(
        {"scored_rows": 0}
    )


def compare_settings(
    ratings: DataFrame, candidates: Sequence[ModelSettings] = CANDIDATE_SETTINGS
) -> DataFrame:
    """Compute train and test RMSE per candidate, flagging the lowest test RMSE as ``is_best``."""
    pairs = checkpoint(aggregate_rating_pairs(with_split(ratings), ["split_name"]))
    training_set = TrainingSet(pairs.filter(IS_TRAIN))
    is_scored = f"{IS_TEST} AND {_IS_KNOWN}"

    def evaluate(settings: ModelSettings) -> DataFrame:
        errors = (
            training_set.fit(settings)
            .predict(pairs)
            .agg(
                F.lit(settings.rank).alias("model_rank"),
                F.lit(settings.regularisation).alias("regularisation"),
                _count_ratings_where(is_scored).alias("scored_rows"),
                _rmse("prediction", IS_TRAIN).alias("train_rmse"),
                _rmse("prediction", is_scored).alias("test_rmse"),
            )
        )
        return checkpoint(errors)

    trials = reduce(
        DataFrame.union, run_concurrently(ratings.sparkSession, evaluate, candidates)
    )
    is_unscored = F.isnull("test_rmse").alias("is_unscored")
    sort_key = F.struct(is_unscored, "test_rmse", "model_rank", "regularisation")
    return trials.withColumn(
        "is_best", sort_key == trials.agg(F.min(sort_key)).scalar()
    )


def backtest_next_month(
    ratings: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Evaluate each month's recommendations and best sellers against the next month's purchases."""
    months = list_log_months(ratings)
    train_ratings = ratings.filter(F.col("log_month").isin(months[:-1]))
    model = fit(aggregate_rating_pairs(train_ratings, MONTH_KEY), MONTH_KEY, settings)
    consumer_key = [*MONTH_KEY, "consumer_id"]
    targets = (
        ratings.filter("NOT is_deletion")
        .select(shifted_month(months, -1).alias("log_month"), *PAIR_KEY)
        .filter("log_month IS NOT NULL")
        .distinct()
    )
    popular = top_selling_products(
        train_ratings.filter("NOT is_deletion"), MONTH_KEY, by=["purchases"]
    )
    recs = model.recommend().selectExpr(
        *consumer_key, "recommendations.product_id AS listed"
    )
    joined = lookup(
        lookup(targets, recs, consumer_key), popular, [*MONTH_KEY, "product_id"], "left"
    )
    hits = F.count_if(F.array_contains("listed", F.col("product_id")))
    results = joined.groupBy(*MONTH_KEY).agg(
        F.count_distinct("consumer_id").alias("consumers"),
        F.count("*").alias("targets"),
        hits.alias("model_hits"),
        (hits / F.count("*")).alias("model_recall"),
        F.count("list_position").alias("popular_hits"),
    )
    train_months = model.products.select(*MONTH_KEY).distinct()
    return lookup(train_months, results, MONTH_KEY, "left").fillna(
        0, ["consumers", "targets", "model_hits", "popular_hits"]
    )


def compute_model_drift(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute prediction coverage, RMSE and MAE per segment and month."""
    error = F.col("prediction") - F.col("rating")
    return (
        model.predict(explode_segments(ratings))
        .groupBy(*SEGMENT_KEY, *MONTH_KEY)
        .agg(
            F.count("*").alias("rating_rows"),
            F.count_if(~F.col("knows_consumer")).alias("unknown_consumer_rows"),
            F.count_if(~F.col("knows_product")).alias("unknown_product_rows"),
            F.count("prediction").alias("scored_rows"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def compute_loss_by_iteration(pairs: DataFrame, settings: ModelSettings) -> DataFrame:
    """Compute training RMSE and regularised loss per iteration of one randomly initialised fit.

    Both are derived from the normal equations just solved for the product factors, so they need
    no extra pass over the ratings. ``floor_rmse`` is the irreducible error of a perfect fit.
    """
    pairs, totals = checkpoint_with_metrics(
        pairs, squares=F.sum("rating_squares"), floor=_rmse("rating_sum / rating_rows")
    )
    reg_param = settings.regularisation
    explained = dot("features", "moment", settings.rank)
    weighted_squared_norm = F.col("rating_rows") * dot(
        "features", "features", settings.rank
    )
    reductions = {
        "error_saved": explained + reg_param * weighted_squared_norm,
        "loss_saved": explained - reg_param * gram_trace(settings.rank),
    }
    explicit_settings = replace(settings, implicit=False)
    training_set = TrainingSet(pairs)
    product_factors = training_set.random_start(explicit_settings)
    steps = []
    for iteration in range(1, settings.iterations + 1):
        fitted = training_set.iterate(
            product_factors, explicit_settings, with_equations=True
        )
        step = fitted.withColumns({"iteration": F.lit(iteration), **reductions})
        product_factors = checkpoint(step.drop(*EQUATION_COLUMNS))
        steps.append(product_factors)

    def mean_loss(reduction_col: str) -> Column:
        return (F.lit(totals["squares"]) - F.sum(reduction_col)) / F.sum("rating_rows")

    return (
        reduce(DataFrame.union, steps)
        .groupBy("iteration")
        .agg(
            F.sum("rating_rows").alias("rating_rows"),
            F.lit(totals["floor"]).cast("double").alias("floor_rmse"),
            F.sqrt(mean_loss("error_saved")).alias("train_rmse"),
            mean_loss("loss_saved").alias("loss"),
        )
    )


def _sum_where(condition: str, value: str) -> Column:
    return F.expr(f"coalesce(sum(IF({condition}, {value}, 0)), 0)")


def _count_ratings_where(condition: str) -> Column:
    return _sum_where(condition, "rating_rows")


def _rmse(prediction: str, condition: str = "true") -> Column:
    """Return an aggregate that computes RMSE over individual ratings from pre-aggregated pairs."""
    mean = "(rating_sum / rating_rows)"
    sse = f"rating_squares - rating_sum * {mean} + rating_rows * pow({prediction} - {mean}, 2)"
    return F.sqrt(
        F.try_divide(_sum_where(condition, sse), _count_ratings_where(condition))
    )
