"""Check that writes to tables and collections are idempotent and safe to interrupt."""

import json
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tastemill.cli import main
from tastemill.functions.segments import SEGMENT_TYPES
from tastemill.jobs import chain
from tastemill.jobs.merges import merge_current_lists, merge_deliveries
from tastemill.plans import (
    events,
    events_sql,
    models,
    ratings,
    ratings_sql,
    stored_lists,
    stored_lists_sql,
)
from tastemill.plans.training_data import segment_rating_matrix
from tastemill.sources import files, workspace
from tastemill.sources.collections import (
    DATABASE,
    MONGO_URI_SETTING,
    ParquetDocumentStore,
    MongoDocumentStore,
)
from tastemill.sources.logs import LogRoot
from tastemill.sources.merge_table import MergeTable, make_sum_combiner
from tastemill.sources.segment_tables import read_segment
from tastemill.sources.tables import read_table, write_table
from tests.support.awkward import TIMES_OF_DAY, make_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.support.plain_models import group_by, index_by_unique_key, segment_of
from tests.support.rows import (
    START_TIME,
    make_document,
    make_event,
    to_dataframe,
    write_tables,
)

COUNTS_SCHEMA = "name string, count bigint"
COLLECTIONS = {
    segment_type.name: segment_type.collection for segment_type in SEGMENT_TYPES
}
SQL_BY_MERGE_QUERY = {
    events.merge_redelivered_events: events_sql.LATEST_DELIVERIES,
    ratings.merge_monthly_pair_ratings: ratings_sql.ALL_TIME_PAIR_RATINGS,
    stored_lists.upsert_current_recommendations: stored_lists_sql.SERVING_TABLE,
}


class FolderPosingAsMongo(DataSource, DataSourceReader, DataSourceWriter):
    """Fake MongoDB connector that stores each document and its write concern as a JSON file."""

    @classmethod
    def name(cls):
        return "mongodb"

    def writer(self, schema, overwrite):
        return self

    def reader(self, schema):
        self.columns = schema.names
        return self

    def folder(self):
        return Path(
            *map(self.options.get, ("connection.uri", "database", "collection"))
        )

    def read(self, partition):
        for file in self.folder().glob("*"):
            yield tuple(map(json.loads(file.read_text()).get, self.columns))

    def write(self, rows):
        collection_dir = self.folder()
        collection_dir.mkdir(parents=True, exist_ok=True)
        for row in rows:
            document = row.asDict(recursive=True) | {
                "w": self.options["writeConcern.w"]
            }
            (collection_dir / row["_id"].encode().hex()).write_text(
                json.dumps(document)
            )
        return WriterCommitMessage()


def make_counts_table(spark, table_dir):
    return MergeTable(spark, str(table_dir), COUNTS_SCHEMA, make_sum_combiner("name"))


def expected_published_fields(document):
    segment_value = document["segment_value"]
    segment_fields = {
        "general": lambda: {},
        "weekday": lambda: {"weekDay": int(segment_value)},
        "time_of_day": lambda: {"timeOfDay": segment_value},
        "organization": lambda: {"organizationId": int(segment_value)},
    }[document["segment_type"]]()
    product_ratings = map(dict.values, document["recommendations"])
    entries = [
        {"productId": product_id, "rating": rating}
        for product_id, rating in product_ratings
    ]
    written_at = document["written_at"]
    timestamp = f"{written_at:%Y-%m-%d %H:%M:%S}.{f'{written_at:%f}'.rstrip('0') or 0}"
    consumer_id = document["consumer_id"]
    return {
        "consumerId": consumer_id,
        "recommendations": entries,
        **segment_fields,
        "timestamp": timestamp,
    }


@pytest.mark.parametrize("query", SQL_BY_MERGE_QUERY, ids=lambda query: query.__name__)
def test_merge_is_idempotent_and_handles_out_of_order_batches(spark, tmp_path, query):
    tables = make_edge_case_tables()
    months = group_by(tables["order_events"], lambda row: row["log_month"] == "2406")
    runs = group_by(
        tables["stored_recommendations"], lambda row: row["written_at"].day > 15
    )
    for is_latest in (True, False):
        data_dir = write_tables(
            tmp_path / "data",
            order_events=months[is_latest],
            stored_recommendations=runs[is_latest],
        )
        result_df = query(spark, data_dir, str(tmp_path / "output"))
    assert_matches_sql(result_df, SQL_BY_MERGE_QUERY[query], data_dir)
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_matches_sql(
        query(spark, data_dir, str(tmp_path / "output")),
        SQL_BY_MERGE_QUERY[query],
        data_dir,
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun


@pytest.mark.parametrize("query", SQL_BY_MERGE_QUERY, ids=lambda query: query.__name__)
def test_merge_reprocesses_batch_with_appended_rows(spark, tmp_path, query):
    tables = make_edge_case_tables()
    for offset in (0, 1):
        subsets = {
            name: tables[name][offset::2]
            for name in ("order_events", "stored_recommendations")
        }
        data_dir = write_tables(tmp_path / "data", **subsets)
        result_df = query(spark, data_dir, str(tmp_path / "output"))
    assert_matches_sql(result_df, SQL_BY_MERGE_QUERY[query], data_dir)


def test_resumed_run_recommendations_are_upserted_into_serving_table(
    spark, awkward_dir, tmp_path
):
    documents_df = read_table(spark, awkward_dir, "stored_recommendations")
    serving_dir = tmp_path / "s"
    merge_current_lists(documents_df, str(serving_dir))
    models.resume_stopped_model_run(spark, awkward_dir, str(tmp_path))
    added_df = (
        ParquetDocumentStore(spark, str(tmp_path / DATABASE))
        .read()
        .select(*documents_df.columns)
    )
    serving_df = merge_current_lists(documents_df.union(added_df), str(serving_dir))
    assert (
        not added_df.isEmpty()
        and added_df.join(serving_df, "document_id", "left_anti").isEmpty()
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def merge_and_list_files(merge_fn, table_name, rows):
        return set(
            merge_fn(
                to_dataframe(spark, table_name, rows), str(tmp_path / table_name)
            ).inputFiles()
        )

    events = [
        make_event(1, 2, event_id="a", log_month=month)
        for month in ("2401", "2402", "2402")
    ]
    documents = [
        make_document(name, 1, [2], segment_type=name)
        for name in ("general", "weekday")
    ]
    documents.append(
        make_document("later", 1, [3], written_at=START_TIME.replace(day=20))
    )
    for merge_fn, table_name, rows, affected_partition in (
        (merge_deliveries, "order_events", events, "/partition=2402/"),
        (merge_current_lists, "stored_recommendations", documents, "/partition=1/"),
    ):
        before, after = (
            merge_and_list_files(merge_fn, table_name, batch)
            for batch in (rows[:2], rows)
        )
        assert before & after and {
            affected_partition in file for file in before ^ after
        } == {True}


def test_interrupted_merge_preserves_previous_table(spark, tmp_path, monkeypatch):
    updates_df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)
    make_counts_table(spark, tmp_path).merge(updates_df, "first")

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "create_text", raise_connection_error)
        make_counts_table(spark, tmp_path).merge(updates_df, "second")
    table = make_counts_table(spark, tmp_path)
    assert_same_rows(table.read(), [("a", 1)])
    table.merge(updates_df, "second")
    assert_same_rows(table.read(), [("a", 2)])


def test_concurrent_writer_fails_on_commit_conflict(spark, tmp_path):
    updates_df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)
    first_writer = make_counts_table(spark, tmp_path)
    second_writer = make_counts_table(spark, tmp_path)
    first_writer.merge(updates_df, "first")
    with pytest.raises(FileExistsError):
        second_writer.merge(updates_df, "second")


def test_merge_batch_skips_replays_and_compacts_parts(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    for batch_id in [0, 1, 1, 2, 3, 4, 5]:
        table.merge_batch(
            spark.sql("SELECT 'a' AS name, 1 AS count"), "stream", batch_id
        )
    assert_same_rows(table.read(), [("a", 6)])
    assert len(table.superseded_parts()) == 4


def test_failed_write_preserves_previous_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="disk full"):
        write_table(
            spark.range(2).withColumn("id", F.raise_error("disk full").cast("long")),
            path,
        )
    assert_same_rows(spark.read.parquet(path), [(0,), (1,)])
    assert not list((tmp_path / files.STAGING_DIR).iterdir())


def test_read_segment_filters_any_value_and_prunes_partitions(
    spark, awkward_dir, tmp_path
):
    matrix_df = segment_rating_matrix(spark, awkward_dir, str(tmp_path))
    matrix_rows = collect_rows(matrix_df)
    for value in TIMES_OF_DAY:
        segment_df = read_segment(
            spark, str(tmp_path / "rating_matrix"), "time_of_day", value
        )
        expected = [
            row for row in matrix_rows if segment_of(row) == ("time_of_day", value)
        ]
        assert expected
        assert_same_rows(segment_df.select(*matrix_df.columns), expected)
    (partition_filters,) = (
        line
        for line in get_physical_plan(segment_df).splitlines()
        if "PartitionFilters" in line
    )
    assert "segment_type" in partition_filters and "value_bucket" in partition_filters


def test_publish_is_idempotent_and_writes_json_with_segment_fields(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        result_df = stored_lists.publish_recommendation_documents(
            spark, data_dir, str(tmp_path)
        )
    published_by_id = index_by_unique_key(
        collect_rows(result_df), lambda row: row["document_id"]
    )
    for document in read_table_rows(data_dir, "stored_recommendations"):
        row, expected = published_by_id.pop(
            document["document_id"]
        ), expected_published_fields(document)
        assert json.loads(row["json_text"], parse_float=np.float32) == expected
        assert row["collection_name"] == COLLECTIONS[document["segment_type"]]
        assert row["timestamp_text"] == expected["timestamp"]
    assert not published_by_id
    stored_df = ParquetDocumentStore(
        spark, str(tmp_path / DATABASE), keep_json=True
    ).read()
    columns = ["document_id", "collection_name", "json_text"]
    assert_same_rows(stored_df.select(*columns), result_df.select(*columns))


@pytest.fixture
def document_store(spark, configure, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FolderPosingAsMongo)
    configure({MONGO_URI_SETTING: str(tmp_path)})
    return MongoDocumentStore(spark, str(tmp_path))


def test_all_model_runs_use_configured_store(
    spark, document_store, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "output")
    first_df, second_df = (
        models.recommend_by_weekday(spark, awkward_dir, output_dir) for _ in range(2)
    )
    resumed_df = models.resume_stopped_model_run(spark, awkward_dir, output_dir).filter(
        "origin = 'added'"
    )
    root = LogRoot(spark, output_dir)
    root.write_rated_log("2403ratings", read_table(spark, awkward_dir, "rated_events"))
    (report,) = chain.run_month(root, "2403", "recommend")
    counts = [
        df.count()
        for df in (
            first_df,
            second_df,
            resumed_df,
            chain.read_latest_recommendations(root, ["2403"]),
        )
    ]
    # Resuming backfills the latest run (the second), so its count includes the added lists.
    assert (
        counts[1]
        == counts[0] + counts[2]
        == counts[3]
        == report.rows_out
        > counts[0]
        > 0
    )
    assert document_store.read().count() == counts[0] + counts[1] + counts[3]
    assert not (tmp_path / "output" / DATABASE).exists()


def test_publish_writes_to_configured_store(
    spark, document_store, awkward_dir, tmp_path
):
    stored_lists.publish_recommendation_documents(spark, awkward_dir)
    documents = read_table_rows(awkward_dir, "stored_recommendations")
    for document in documents:
        doc_id = document["document_id"]
        file = (
            tmp_path
            / DATABASE
            / COLLECTIONS[document["segment_type"]]
            / doc_id.encode().hex()
        )
        expected = {
            "_id": doc_id,
            "w": "majority",
            **expected_published_fields(document),
        }
        assert json.loads(file.read_text()) == expected
    assert_same_rows(document_store.read().select(*documents[0]), documents)


def test_document_import_is_idempotent(spark, awkward_dir, tmp_path):
    documents = read_table_rows(awkward_dir, "stored_recommendations")
    docs_by_type = group_by(documents, lambda document: document["segment_type"])
    del docs_by_type["weekday"]
    for segment_type, segment_docs in docs_by_type.items():
        ids = (d["document_id"] for d in segment_docs)
        mongo_ids = (
            {"$oid": doc_id} if segment_type == "general" else doc_id for doc_id in ids
        )
        records = (
            {"_id": mongo_id, **expected_published_fields(d)}
            for mongo_id, d in zip(mongo_ids, segment_docs, strict=True)
        )
        file = tmp_path / f"{COLLECTIONS[segment_type]}.json"
        file.write_text("\n".join(map(json.dumps, records)))
    for _ in range(2):
        main(["import-documents", str(tmp_path), str(tmp_path / "root")])
    stored_df = ParquetDocumentStore(spark, str(tmp_path / "root" / DATABASE)).read()
    assert_same_rows(
        stored_df.select(*documents[0]),
        [d for segment_docs in docs_by_type.values() for d in segment_docs],
    )


def test_output_path_defaults_to_shared_directory(spark):
    shared_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert workspace.output_path(spark, None, "result").startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_shared_directory_overrides_existing_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert (
        workspace.resolve_shared_folder(spark) in spark.sparkContext.getCheckpointDir()
    )
    assert not list(tmp_path.rglob("part-*"))
