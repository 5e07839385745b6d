"""Parquet and MongoDB stores for the four append-only collections of recommendation documents.

Both stores accept rows matching ``schema.DOCUMENT_SCHEMA`` plus a ``run_id``. Writes are
idempotent on ``document_id``.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from posixpath import join
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.documents import (
    collection_name,
    document_json,
    document_fields,
    parse_document_fields,
    id_prefix,
    document_fields_schema,
    with_run_id,
)
from tastemill.functions.segments import SEGMENT_TYPES, SegmentType
from tastemill.schema import DOCUMENT_SCHEMA
from tastemill.sources import files
from tastemill.sources.tables import append_table, empty_table
from tastemill.sources.workspace import checkpoint, checkpoint_with_metrics

# The database that holds the collections, and the config key for the MongoDB connection URI.
DATABASE = "recommendationDB"
MONGO_URI_SETTING = "spark.mongodb.write.connection.uri"


class DocumentStore(Protocol):
    """Storage interface for recommendation documents."""

    def append(self, documents: DataFrame) -> None:
        """Append each document to its segment type's collection, unless it is already stored."""

    def read(self) -> DataFrame:
        """Read the documents from all four collections, with their ``run_id``."""

    def read_runs(self, run_ids: Sequence[str]) -> DataFrame:
        """Read the documents of the given runs."""


class ParquetDocumentStore:
    """Document store with one Parquet directory per collection, partitioned by run.

    With ``keep_json``, each row also includes the serialised document as ``json_text``.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, keep_json: bool = False
    ) -> None:
        self._spark = spark
        self._path = path
        self._keep_json = keep_json

    def append(self, documents: DataFrame) -> None:
        """Append new documents, checking only their own run partitions for existing ids."""
        if files.list_children(self._spark, self._path):
            documents, metrics = checkpoint_with_metrics(
                documents, runs=F.collect_set("run_id")
            )
            existing = self.read_runs(metrics["runs"])
            documents = documents.join(existing, "document_id", "left_anti")
        if self._keep_json:
            documents = documents.withColumn("json_text", document_json())
        routed = documents.withColumn("collection_name", collection_name())
        append_table(routed, self._path, ["collection_name", "run_id"])

    def read(self) -> DataFrame:
        """Read the documents from all four collections, with ``collection_name`` and ``run_id``."""
        json_ddl = "json_text string, " if self._keep_json else ""
        schema = f"{DOCUMENT_SCHEMA}, {json_ddl}collection_name string, run_id string"
        if not files.list_children(self._spark, self._path):
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._path).drop("write_id")

    def read_runs(self, run_ids: Sequence[str]) -> DataFrame:
        """Read the documents of the given runs, pruning all other partitions."""
        return self.read().filter(F.col("run_id").isin(list(run_ids)))


class MongoDocumentStore:
    """MongoDB document store. Requires MongoDB Spark connector 10 or later on the classpath."""

    def __init__(self, spark: SparkSession, uri: str, database: str = DATABASE) -> None:
        self._spark = spark
        self._options = {"connection.uri": uri, "database": database}

    def append(self, documents: DataFrame) -> None:
        """Upsert by document id with majority write concern."""
        documents = checkpoint(documents)
        for segment_type in SEGMENT_TYPES:
            (
                documents.filter(segment_type.matches())
                .select(
                    F.col("document_id").alias("_id"), *document_fields(segment_type)
                )
                .write.format("mongodb")
                .options(**self._options, collection=segment_type.collection)
                .options(
                    operationType="replace", idFieldList="_id", upsertDocument=True
                )
                .option("writeConcern.w", "majority")
                .save(mode="append")
            )

    def read(self) -> DataFrame:
        """Read the documents from all four collections."""
        return self._read(F.lit(True))

    def read_runs(self, run_ids: Sequence[str]) -> DataFrame:
        """Read the given runs, pushing down a filter on id prefix, or date for legacy documents."""
        id_filters = (F.col("_id").startswith(id_prefix(run_id)) for run_id in run_ids)
        dates = (
            run_id for run_id in run_ids if re.fullmatch(r"\d{4}-\d\d-\d\d", run_id)
        )
        predicate = reduce(
            or_, [*id_filters, *map(F.col("timestamp").startswith, dates)], F.lit(False)
        )
        return self._read(predicate).filter(F.col("run_id").isin(list(run_ids)))

    def _read(self, predicate: Column) -> DataFrame:
        def read_collection(segment_type: SegmentType) -> DataFrame:
            reader = self._spark.read.format("mongodb").schema(
                _stored_schema(segment_type)
            )
            raw_documents = reader.load(
                **self._options, collection=segment_type.collection
            )
            return _to_typed_documents(raw_documents.filter(predicate), segment_type)

        return reduce(DataFrame.unionByName, map(read_collection, SEGMENT_TYPES))


def read_exported_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read documents from a directory of ``<collection>.json`` exports in JSON Lines format.

    A missing export is treated as empty. A malformed export fails instead of dropping records.
    """

    def read_collection(segment_type: SegmentType) -> DataFrame:
        path = join(export_dir, f"{segment_type.collection}.json")
        schema = _stored_schema(segment_type)
        if not files.exists(spark, path):
            return _to_typed_documents(empty_table(spark, schema), segment_type)
        return _to_typed_documents(
            spark.read.json(path, schema, mode="FAILFAST"), segment_type
        )

    return reduce(DataFrame.unionByName, map(read_collection, SEGMENT_TYPES))


def open_document_store(
    spark: SparkSession, path: str, *, keep_json: bool = False
) -> DocumentStore:
    """Return the store all jobs use: MongoDB if its URI is configured, else Parquet at ``path``."""
    if uri := spark.conf.get(MONGO_URI_SETTING, None):
        return MongoDocumentStore(spark, uri)
    return ParquetDocumentStore(spark, path, keep_json=keep_json)


def _stored_schema(segment_type: SegmentType) -> str:
    return f"_id string, {document_fields_schema(segment_type)}"


def _to_typed_documents(
    raw_documents: DataFrame, segment_type: SegmentType
) -> DataFrame:
    """Convert raw documents to typed rows. MongoDB-generated ids arrive as ``{"$oid": "..."}``."""
    document_id = F.coalesce(F.get_json_object("_id", "$['$oid']"), "_id")
    return with_run_id(
        raw_documents.select(
            document_id.alias("document_id"), *parse_document_fields(segment_type)
        )
    )
