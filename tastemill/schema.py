"""Schemas for order events and the other tables.

Typed tables use snake_case names. JSON logs use the same names in camelCase.
"""

from collections.abc import Iterator

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()


def _build_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Order event fields, in the order they appear in the logs. All numeric ids are 64-bit.
CONSUMER_SCHEMA = _build_struct_type(
    consumer_id=_LONG,
    consumer_phase=_TEXT,
    consumer_loyalty_state=_TEXT,
    consumer_loyalty_change_state=_TEXT,
    rating=_INT,
)
DATE_BLOCK_SCHEMA = _build_struct_type(
    local_date_time=_TEXT,
    year=_INT,
    month=_INT,
    time_of_day=_TEXT,
    week=_INT,
    hour=_INT,
    epoch_milli=_LONG,
    quarter=_INT,
    week_day=_INT,
)
EVENT_SCHEMA = _build_struct_type(
    event_id=_TEXT,
    event_type=_TEXT,
    payment_type=_TEXT,
    order_id=_LONG,
    order_external_id=_TEXT,
    base_consumer=CONSUMER_SCHEMA,
    event_date_block=DATE_BLOCK_SCHEMA,
    organization_id=_LONG,
    organization_name=_TEXT,
    store_id=_LONG,
    store_name=_TEXT,
    store_location_city=_TEXT,
    campaign_id=_LONG,
    order_element_type=_TEXT,
    order_element_change_type=_TEXT,
    order_element_name=_TEXT,
    product_id=_LONG,
    product_option_group_id=_LONG,
    price=_INT,
    discount=_INT,
    currency=_TEXT,
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.fieldNames())

MONTH_KEY = ("log_month",)
PAIR_KEY = ("consumer_id", "product_id")
SEGMENT_KEY = ("segment_type", "segment_value")
LIST_KEY = (*SEGMENT_KEY, "consumer_id")

LIST_SIZE = 10
RECOMMENDATIONS_TYPE = "array<struct<product_id: bigint, rating: float>>"
DOCUMENT_SCHEMA = (
    "document_id string, segment_type string, segment_value string, consumer_id bigint, "
    f"recommendations {RECOMMENDATIONS_TYPE}, written_at timestamp_ntz"
)

_EVENT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in EVENT_SCHEMA
)
_SEGMENT_VECTOR_DDL = "segment_type string, segment_value string, features array<float>"

# Schemas of the tables in a data directory. Timestamps are timezone-naive and represent UTC.
TABLE_SCHEMAS = {
    "log_lines": "file_path string, line_no bigint, delivered_at timestamp_ntz, line_text string",
    "edited_log_lines": "file_path string, line_no bigint, line_text string",
    "order_events": f"{_EVENT_DDL}, log_month string, received_at timestamp_ntz",
    "rated_events": f"{_EVENT_DDL}, log_month string",
    "old_rated_lines": "file_name string, line_no bigint, line_bytes binary",
    "stored_recommendations": DOCUMENT_SCHEMA,
    "consumer_factors": f"consumer_id bigint, {_SEGMENT_VECTOR_DDL}",
    "product_factors": f"product_id bigint, {_SEGMENT_VECTOR_DDL}",
}


def to_camel_case(name: str) -> str:
    """Convert a column name to its JSON field name: ``base_consumer`` becomes ``baseConsumer``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def json_schema(
    schema: StructType = EVENT_SCHEMA, leaf_type: DataType | None = None
) -> StructType:
    """Return ``schema`` with camelCase names, optionally typing every leaf as ``leaf_type``."""
    fields = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            fields[to_camel_case(field.name)] = json_schema(field.dataType, leaf_type)
        else:
            fields[to_camel_case(field.name)] = leaf_type or field.dataType
    return _build_struct_type(**fields)


def field_paths(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and type of every field in ``schema``, including nested fields."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from field_paths(field.dataType, f"{prefix}{field.name}.")
