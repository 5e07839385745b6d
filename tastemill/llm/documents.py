"""Helpers for reading document tables and joining annotations back to their rows.

A ``doc_id`` may be null or duplicated, so rows are identified by ``DOCUMENT_KEY``: the id plus a
``content`` hash of the operator's inputs. Annotations carry this join key instead of the text.
"""

from collections.abc import Callable, Mapping
from posixpath import join
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.joins import broadcast_if_small

DOCUMENT_KEY = ("doc_id", "content")
KEY_SCHEMA = "doc_id long, content long"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def content_hash(*context: Column) -> Column:
    """Hash a row's text together with any ``context`` columns the operator reads."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")), *context)


def select_keyed_texts(docs: DataFrame, **context: Column) -> DataFrame:
    """Select the ``DOCUMENT_KEY``, ``text`` and named ``context`` columns of each document."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        content_hash(*context.values()).alias("content"),
        sanitize_text().alias("text"),
        *(column.alias(name) for name, column in context.items()),
    )


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    *context: Column,
) -> DataFrame:
    """Add or replace columns derived from each row's annotation struct (null if unmatched).

    ``annotations`` must be unique by ``DOCUMENT_KEY``. If small, it is broadcast to avoid a shuffle.
    """
    temp_col = f"found_{uuid4().hex}"
    annotation_structs = broadcast_if_small(annotations).select(
        F.struct("*").alias(temp_col)
    )
    joined = docs.join(
        annotation_structs, _key_join_condition(F.col(temp_col), context), "left"
    )
    return joined.withColumns(dict(build_columns(F.col(temp_col)))).drop(temp_col)


def exclude_by_key(docs: DataFrame, keys: DataFrame, *context: Column) -> DataFrame:
    """Anti-join ``docs`` with ``keys`` on ``DOCUMENT_KEY``, keeping all columns of ``docs``."""
    return _filter_by_key(
        docs, broadcast_if_small(keys.select(*DOCUMENT_KEY).distinct()), "anti", context
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_id`` and text, keeping the row whose JSON sorts first.

    Unlike ``dropDuplicates``, this shuffles only the texts of duplicated rows.
    """
    key_counts = select_keyed_texts(docs).groupBy(*DOCUMENT_KEY).count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter("count > 1").select(*DOCUMENT_KEY)
    )
    if duplicate_keys.isEmpty():
        return docs
    row = F.struct("*")
    deduplicated = (
        _filter_by_key(docs, duplicate_keys, "semi", ())
        .select("doc_id", content_hash().alias("content"), row.alias("row"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return _filter_by_key(docs, duplicate_keys, "anti", ()).union(
        deduplicated.select("row.*")
    )


def _filter_by_key(
    docs: DataFrame, keys: DataFrame, how: str, context: tuple
) -> DataFrame:
    temp_col = f"found_{uuid4().hex}"
    return docs.join(
        keys.select(F.struct(*DOCUMENT_KEY).alias(temp_col)),
        _key_join_condition(F.col(temp_col), context),
        how,
    )


def _key_join_condition(key: Column, context: tuple) -> Column:
    same_id = F.col("doc_id").cast("long").eqNullSafe(key["doc_id"])
    return (content_hash(*context) == key["content"]) & same_id
