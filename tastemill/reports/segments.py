"""Reports on segment size and sparsity, and on the expected output volume of a model run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.segments import GENERAL, SEGMENT_TYPES, SegmentType
from tastemill.operators.model import ModelSettings
from tastemill.operators.pairs import aggregate_entity_totals
from tastemill.schema import LIST_SIZE, SEGMENT_KEY


def profile_segments(pairs: DataFrame, rank: int = ModelSettings.rank) -> DataFrame:
    """Compute size, density and rating statistics per segment.

    ``thin_consumers`` counts consumers who have rated fewer products than the model ``rank``.
    """
    entities = aggregate_entity_totals(pairs.withColumn("pairs", F.lit(1)), SEGMENT_KEY)
    # Use exact decimal arithmetic to avoid catastrophic cancellation in the variance.
    count, total, sum_squares = (
        _sum_over_consumers(name).cast("decimal(18, 0)")
        for name in ("rating_rows", "rating_sum", "rating_squares")
    )
    num_consumers = F.count_if(_is_consumer())
    num_products = F.count_if(~_is_consumer())
    return entities.groupBy(*SEGMENT_KEY).agg(
        _sum_over_consumers("rating_rows").alias("rating_rows"),
        num_consumers.alias("consumers"),
        num_products.alias("products"),
        _sum_over_consumers("pairs").alias("pairs"),
        (_sum_over_consumers("pairs") / num_consumers / num_products).alias("density"),
        (total.cast("double") / count).alias("mean_rating"),
        (F.sqrt(count * sum_squares - total * total) / count).alias("rating_stddev"),
        F.count_if(_is_consumer() & (F.col("pairs") < rank)).alias("thin_consumers"),
    )


def compute_collection_counts(
    entities: DataFrame,
    segment_types: Sequence[SegmentType] = SEGMENT_TYPES,
    total_rows: Column | None = None,
) -> DataFrame:
    """Count models, used and excluded rows, and expected documents and entries per segment type.

    ``entities`` holds the ``rating_rows`` of every consumer and product in every segment.
    ``total_rows`` defaults to the row count of the general segment.
    """
    segments = entities.groupBy(*SEGMENT_KEY).agg(
        _sum_over_consumers("rating_rows").alias("rows"),
        F.count_if(_is_consumer()).alias("documents"),
        F.least(F.count_if(~_is_consumer()), F.lit(LIST_SIZE)).alias("list_size"),
    )

    def sum_for_type(segment_type: SegmentType, expr: str) -> Column:
        return F.coalesce(F.sum(F.when(segment_type.matches(), F.expr(expr))), F.lit(0))

    total_rows = sum_for_type(GENERAL, "rows") if total_rows is None else total_rows

    def build_counts(segment_type: SegmentType) -> Column:
        return F.struct(
            F.lit(segment_type.name).alias("segment_type"),
            sum_for_type(segment_type, "1").alias("segments"),
            sum_for_type(segment_type, "rows").alias("rows_used"),
            (total_rows - sum_for_type(segment_type, "rows")).alias("rows_left_out"),
            sum_for_type(segment_type, "documents").alias("documents"),
            sum_for_type(segment_type, "documents * list_size").alias("list_entries"),
        )

    return segments.agg(F.array(*map(build_counts, segment_types)).alias("all")).select(
        F.inline("all")
    )


def _is_consumer() -> Column:
    return F.col("side") == "consumer"


def _sum_over_consumers(col_name: str) -> Column:
    return F.sum(F.when(_is_consumer(), F.col(col_name)))
