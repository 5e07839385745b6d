"""Recommendation documents: a consumer's recommendations with their segment and a timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.segments import SEGMENT_TYPES, SegmentType
from tastemill.functions.times import timestamp_text
from tastemill.schema import LIST_KEY, RECOMMENDATIONS_TYPE, to_camel_case

_JSON_LIST = "array<struct<productId: bigint, rating: float>>"


def to_documents(
    recommendations: DataFrame, run_id: str, written_at: Column
) -> DataFrame:
    """Convert recommendation lists to documents for storage.

    Document ids are derived from the run id and list key, so they are stable across retries.
    """
    return recommendations.select(
        F.concat(F.lit(id_prefix(run_id)), _list_key_hash()).alias("document_id"),
        *LIST_KEY,
        "recommendations",
        written_at.alias("written_at"),
        F.lit(run_id).alias("run_id"),
    )


def id_prefix(run_id: str) -> str:
    """Return a run's document id prefix, which allows indexed lookups by run."""
    return f"{run_id}/"


def run_date() -> Column:
    """Return the date of ``written_at``, the fallback run id for documents that lack one."""
    return F.col("written_at").cast("date")


def with_run_id(documents: DataFrame) -> DataFrame:
    """Add ``run_id`` if missing, parsed from the document id. Legacy documents use their date."""
    if "run_id" in documents.columns:
        return documents
    document_id = F.col("document_id")
    parsed_run_id = F.when(
        document_id.endswith(_list_key_hash()),
        F.regexp_substr(document_id, F.lit(".+(?=/)")),
    )
    return documents.withColumn(
        "run_id", F.coalesce(parsed_run_id, run_date().cast("string"))
    )


def collection_name() -> Column:
    """Return the collection name for a row's ``segment_type``."""
    return F.coalesce(
        *(
            F.when(segment_type.matches(), segment_type.collection)
            for segment_type in SEGMENT_TYPES
        )
    )


def document_fields(segment_type: SegmentType) -> list[Column]:
    """Return the ordered fields of a published document for the given segment type."""
    segment_cols = (
        [segment_type.typed_value().alias(to_camel_case(segment_type.column))]
        if segment_type.column
        else []
    )
    return [
        F.col("consumer_id").alias("consumerId"),
        F.col("recommendations").cast(_JSON_LIST).alias("recommendations"),
        *segment_cols,
        timestamp_text(F.col("written_at")).alias("timestamp"),
    ]


def document_fields_schema(segment_type: SegmentType) -> str:
    """Return the DDL schema of ``document_fields``, for reading published documents."""
    segment_ddl = (
        f"{to_camel_case(segment_type.column)} {segment_type.value_type}, "
        if segment_type.column
        else ""
    )
    return f"consumerId bigint, recommendations {_JSON_LIST}, {segment_ddl}timestamp string"


def parse_document_fields(segment_type: SegmentType) -> list[Column]:
    """Convert published document fields to typed columns; the inverse of ``document_fields``."""
    value = (
        F.col(to_camel_case(segment_type.column))
        if segment_type.column
        else F.expr(segment_type.value_sql)
    )
    return [
        F.lit(segment_type.name).alias("segment_type"),
        value.cast("string").alias("segment_value"),
        F.col("consumerId").alias("consumer_id"),
        F.col("recommendations").cast(RECOMMENDATIONS_TYPE).alias("recommendations"),
        F.col("timestamp").cast("timestamp_ntz").alias("written_at"),
    ]


def document_json() -> Column:
    """Serialize a row as JSON using its collection's document schema."""
    return F.coalesce(
        *(
            F.when(
                segment_type.matches(),
                F.to_json(F.struct(*document_fields(segment_type))),
            )
            for segment_type in SEGMENT_TYPES
        )
    )


def _list_key_hash() -> Column:
    return F.md5(F.to_json(F.struct(*LIST_KEY)))
