"""Builders for small test tables. All values are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tastemill.schema import EVENT_SCHEMA, to_camel_case

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_SEGMENT_FIELDS = [("segment_type", _TEXT), ("segment_value", _TEXT)]
_FEATURES_FIELD = ("features", pa.list_(pa.float32()))
_RECOMMENDATIONS_TYPE = pa.list_(
    pa.struct([("product_id", _LONG), ("rating", pa.float32())])
)
_RATED_EVENT_FIELDS = [*to_arrow_schema(EVENT_SCHEMA), ("log_month", _TEXT)]

TABLE_FIELDS = {
    "log_lines": [
        ("file_path", _TEXT),
        ("line_no", _LONG),
        ("delivered_at", _TIME),
        ("line_text", _TEXT),
    ],
    "edited_log_lines": [
        ("file_path", _TEXT),
        ("line_no", _LONG),
        ("line_text", _TEXT),
    ],
    "order_events": [*_RATED_EVENT_FIELDS, ("received_at", _TIME)],
    "rated_events": _RATED_EVENT_FIELDS,
    "old_rated_lines": [
        ("file_name", _TEXT),
        ("line_no", _LONG),
        ("line_bytes", pa.binary()),
    ],
    "stored_recommendations": [
        ("document_id", _TEXT),
        *_SEGMENT_FIELDS,
        ("consumer_id", _LONG),
        ("recommendations", _RECOMMENDATIONS_TYPE),
        ("written_at", _TIME),
    ],
    "consumer_factors": [("consumer_id", _LONG), *_SEGMENT_FIELDS, _FEATURES_FIELD],
    "product_factors": [("product_id", _LONG), *_SEGMENT_FIELDS, _FEATURES_FIELD],
}

START_TIME = datetime(2024, 3, 9, 22)


def make_event(
    consumer: int | None, product: int, rating: int = 0, **overrides
) -> dict:
    """Build an event for a consumer (None for a guest) and product, defaulting other fields."""
    numeric_fields = (
        "order_id",
        "organization_id",
        "store_id",
        "campaign_id",
        "price",
        "discount",
    )
    return {
        **dict.fromkeys((*numeric_fields, "product_option_group_id"), 0),
        "base_consumer": (
            None if consumer is None else {"consumer_id": consumer, "rating": rating}
        ),
        "product_id": product,
        "log_month": "2403",
        "received_at": START_TIME,
        **overrides,
    }


def make_deletion(consumer: int, product: int, **overrides) -> dict:
    return make_event(
        consumer, product, order_element_change_type="DELETION", **overrides
    )


def make_document(
    doc_id: str, consumer: int, product_ids: list[int], **overrides
) -> dict:
    return {
        "document_id": doc_id,
        "segment_type": "general",
        "segment_value": "all",
        "consumer_id": consumer,
        "recommendations": [
            {"product_id": p, "rating": 5.1 - i} for i, p in enumerate(product_ids)
        ],
        "written_at": START_TIME,
        **overrides,
    }


def to_json_line(event: dict, **json_options) -> str:
    """Serialize an event as a JSON log line with camelCase keys."""

    def camel_case_keys(value):
        if isinstance(value, dict):
            return {
                to_camel_case(name): camel_case_keys(member)
                for name, member in value.items()
            }
        return value

    return json.dumps(
        camel_case_keys({k: v for k, v in event.items() if k in EVENT_SCHEMA.names}),
        **json_options,
    )


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_FIELDS[table_name]))


def to_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    table = to_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)
