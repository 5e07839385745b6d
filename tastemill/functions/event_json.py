"""Convert between typed event columns and camelCase JSON log records."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from tastemill.schema import EVENT_SCHEMA, json_schema

LeafSql = Callable[[str, DataType], str]


def map_fields_sql(
    source: StructType, target: StructType, prefix: str, leaf_to_sql: LeafSql
) -> list[str]:
    """Build SQL expressions that map ``source`` fields to ``target`` fields by position.

    ``prefix`` is the path prefix of the source fields. ``leaf_to_sql`` builds the SQL for a leaf
    field from its path and target type. Null structs stay null.
    """
    field_exprs = []
    for source_field, target_field in zip(source, target, strict=True):
        path = prefix + source_field.name
        if isinstance(target_field.dataType, StructType):
            nested_sql = ", ".join(
                map_fields_sql(
                    source_field.dataType,
                    target_field.dataType,
                    f"{path}.",
                    leaf_to_sql,
                )
            )
            # The cast keeps nested fields nullable, which Arrow requires when the struct is null.
            struct_sql = (
                f"CAST(struct({nested_sql}) AS {target_field.dataType.simpleString()})"
            )
            value_sql = f"IF({path} IS NULL, NULL, {struct_sql})"
        else:
            value_sql = leaf_to_sql(path, target_field.dataType)
        field_exprs.append(f"{value_sql} AS {target_field.name}")
    return field_exprs


def event_fields_sql(prefix: str = "") -> list[str]:
    """Build SQL mapping a parsed JSON record to event columns. Missing integers default to 0."""

    def with_default(path: str, data_type: DataType) -> str:
        return f"coalesce({path}, 0)" if isinstance(data_type, IntegralType) else path

    return map_fields_sql(json_schema(), EVENT_SCHEMA, prefix, with_default)


def event_to_json(*, write_nulls: bool) -> Column:
    """Serialize a row's event columns as a JSON log line with camelCase field names."""
    fields_sql = ", ".join(
        map_fields_sql(EVENT_SCHEMA, json_schema(), "", lambda path, _: path)
    )
    return F.to_json(
        F.expr(f"struct({fields_sql})"), {"ignoreNullFields": not write_nulls}
    )


def extract_event_id(line: Column) -> Column:
    """Extract the event id from a line written by ``event_to_json``.

    The id is the first field, so unless it is missing or contains an escape sequence, it is the
    text between the third and fourth double quotes. Only the remaining lines need JSON parsing.
    """
    prefix = F.substring_index(line, '"', 4)
    has_plain_id = prefix.startswith('{"eventId":"') & ~prefix.contains("\\")
    parsed_id = F.from_json(line, "eventId string")["eventId"]
    return F.when(has_plain_id, F.substring_index(prefix, '"', -1)).otherwise(parsed_id)
