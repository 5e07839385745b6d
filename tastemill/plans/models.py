"""Queries that fit models and produce top-10 lists or saved factor vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.documents import with_run_id
from tastemill.functions.events import purchases, with_flattened_fields
from tastemill.functions.segments import (
    GENERAL,
    ORGANIZATION,
    TIME_OF_DAY,
    WEEKDAY,
    SegmentType,
)
from tastemill.jobs.lists import resume_interrupted_run, write_recommendations
from tastemill.jobs.refit import fold_in, refit
from tastemill.operators.archive import parse_archived_events, build_history_pairs
from tastemill.operators.baseline import fit_baseline
from tastemill.operators.model import ModelSettings
from tastemill.operators.pairs import (
    aggregate_purchase_pairs,
    aggregate_rating_pairs,
    aggregate_segment_pairs,
)
from tastemill.operators.personal_lists import top_products
from tastemill.operators.training import fit
from tastemill.schema import SEGMENT_KEY
from tastemill.sources.collections import DATABASE, open_document_store
from tastemill.sources.files import generate_unique_name
from tastemill.sources.logs import decode_archived
from tastemill.sources.models import PRODUCT_TABLE, load_model, save_model
from tastemill.sources.tables import read_lines, read_table
from tastemill.sources.workspace import output_path


def recommend_general(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a top-10 list per consumer, using one model trained on all ratings."""
    return _recommend(spark, data_dir, output_dir, GENERAL)


def recommend_by_weekday(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a top-10 list per consumer from each weekday's model."""
    return _recommend(spark, data_dir, output_dir, WEEKDAY)


def recommend_by_time_of_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a top-10 list per consumer from each time-of-day model."""
    return _recommend(spark, data_dir, output_dir, TIME_OF_DAY)


def recommend_by_organization(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a top-10 list per consumer from each organization's model."""
    return _recommend(spark, data_dir, output_dir, ORGANIZATION)


def resume_stopped_model_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents missing from the latest stored run, and return the complete run."""
    store = open_document_store(spark, output_path(spark, output_dir, DATABASE))
    existing = with_run_id(read_table(spark, data_dir, "stored_recommendations"))
    documents = existing.unionByName(store.read().select(*existing.columns))
    return resume_interrupted_run(
        read_table(spark, data_dir, "rated_events"), documents, store
    )


def recommend_from_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-10 lists using purchase counts as implicit feedback instead of derived ratings."""
    purchase_events = purchases(read_table(spark, data_dir, "order_events"))
    model = fit(
        aggregate_purchase_pairs(purchase_events), settings=ModelSettings(implicit=True)
    )
    return top_products(model).select(
        "consumer_id", "list_position", "product_id", "score"
    )


def recommend_from_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return general top-10 lists from archived and current ratings, deduplicated by event."""
    line_text = decode_archived(F.col("line_bytes")).alias("line_text")
    archived = parse_archived_events(
        read_lines(spark, data_dir, "old_rated_lines").select(line_text)
    )
    model = fit(
        build_history_pairs(archived, read_table(spark, data_dir, "rated_events"))
    )
    return model.recommend().selectExpr(
        "consumer_id", "rating_rows AS observations", "list_size", "recommendations"
    )


def fit_segment_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save every segment's model, so that scoring can run without retraining."""
    model = fit(
        aggregate_segment_pairs(read_table(spark, data_dir, "rated_events")),
        SEGMENT_KEY,
    )
    saved_model = save_model(model, output_path(spark, output_dir, "segment_models"))
    return saved_model.vectors().select(
        *SEGMENT_KEY, "side", "entity_id", "rating_rows", "features"
    )


def fold_in_new_consumers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold new consumers into the saved general model, keeping the product vectors fixed."""
    return _fold_in(spark, data_dir, output_dir, "consumer")


def fold_in_new_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold new products into the saved general model, so that they can be recommended."""
    return _fold_in(spark, data_dir, output_dir, "product")


def warm_start_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the general model on new ratings, starting from the saved product vectors."""
    saved_products = read_table(spark, data_dir, PRODUCT_TABLE).filter(
        GENERAL.matches()
    )
    model = refit(
        _read_general_pairs(spark, data_dir),
        saved_products,
        output_path(spark, output_dir, "refit"),
    )
    return _explode_dimensions(model.vectors()).select(
        "side", "entity_id", "dimension", "factor"
    )


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline for model comparison: the mean rating plus consumer and product biases."""
    return fit_baseline(_read_general_pairs(spark, data_dir))


def _recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: SegmentType
) -> DataFrame:
    store = open_document_store(spark, output_path(spark, output_dir, DATABASE))
    run_id = generate_unique_name()
    write_recommendations(
        aggregate_segment_pairs(read_table(spark, data_dir, "rated_events"), [kind]),
        store,
        run_id,
    )
    segment_cols = [kind.typed_value().alias(kind.column)] if kind.column else []
    return store.read_runs([run_id]).select(
        *segment_cols,
        "consumer_id",
        F.size("recommendations").alias("list_size"),
        "recommendations",
    )


def _fold_in(
    spark: SparkSession, data_dir: str, output_dir: str | None, side: str
) -> DataFrame:
    rated_events = read_table(spark, data_dir, "rated_events")
    model_dir = output_path(spark, output_dir, "extended_models")
    new_vectors = fold_in(load_model(spark, data_dir), side, rated_events, model_dir)
    return _explode_dimensions(new_vectors).select(
        f"{side}_id", "dimension", "factor", "rating_rows"
    )


def _read_general_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_rating_pairs(
        with_flattened_fields(read_table(spark, data_dir, "rated_events"))
    )


def _explode_dimensions(vectors: DataFrame) -> DataFrame:
    exploded = vectors.select("*", F.posexplode("features").alias("place", "factor"))
    return exploded.withColumn("dimension", F.col("place") + 1)
