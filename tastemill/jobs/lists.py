"""Fit per-segment models and write their recommendations, for a full or resumed run."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.documents import to_documents, with_run_id
from tastemill.functions.times import timestamp_literal, utc_now
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.model import FactorModel, ModelSettings
from tastemill.operators.ordering import max_row_per_group
from tastemill.operators.pairs import aggregate_segment_pairs
from tastemill.operators.serving import RECENCY_COLUMNS
from tastemill.operators.training import fit
from tastemill.schema import LIST_KEY, SEGMENT_KEY
from tastemill.session import releasing_broadcasts
from tastemill.sources.collections import DocumentStore
from tastemill.sources.files import generate_unique_name
from tastemill.sources.workspace import checkpoint


def write_recommendations(
    pairs: DataFrame,
    store: DocumentStore,
    run_id: str,
    settings: ModelSettings = ModelSettings(),
) -> FactorModel:
    """Fit on ``pairs``, append one document per consumer and segment, and return the models."""
    model = fit(pairs, SEGMENT_KEY, settings)
    with releasing_broadcasts():
        store.append(to_documents(model.recommend(), run_id, utc_now()))
    return model


def resume_interrupted_run(
    rated_events: DataFrame,
    documents: DataFrame,
    store: DocumentStore,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Append the recommendation lists missing from the latest run in ``documents``.

    Only incomplete segments are fitted, and only their missing consumers are scored. New documents
    reuse the run's id and latest timestamp, so they belong to the same run. Returns every list
    expected for ``rated_events``, with ``origin`` set to ``kept`` or ``added``.
    """
    documents = with_run_id(documents)
    latest_run = documents.agg(F.max(F.struct("written_at", "run_id"))).first()[0]
    run_id = latest_run.run_id if latest_run else generate_unique_name()
    written_at = timestamp_literal(latest_run.written_at) if latest_run else utc_now()

    pairs = checkpoint(aggregate_segment_pairs(rated_events))
    run_documents = documents.filter(F.col("run_id") == run_id)
    existing_lists = max_row_per_group(
        run_documents, LIST_KEY, [*RECENCY_COLUMNS, "recommendations"]
    ).drop(*RECENCY_COLUMNS)
    expected_lists = checkpoint(
        lookup(pairs.select(*LIST_KEY).distinct(), existing_lists, LIST_KEY, "left")
    )
    missing_keys = expected_lists.filter("recommendations IS NULL").select(*LIST_KEY)
    result = expected_lists.filter("recommendations IS NOT NULL").withColumn(
        "origin", F.lit("kept")
    )

    if not missing_keys.isEmpty():
        incomplete_segments = broadcast_if_small(
            missing_keys.select(*SEGMENT_KEY).distinct()
        )
        model = fit(
            lookup(pairs, incomplete_segments, SEGMENT_KEY, "left_semi"),
            SEGMENT_KEY,
            settings,
        )
        pending_consumers = lookup(model.consumers, missing_keys, LIST_KEY, "left_semi")
        with releasing_broadcasts():
            new_lists = checkpoint(
                replace(model, consumers=pending_consumers)
                .recommend()
                .select(*expected_lists.columns)
            )
        store.append(to_documents(new_lists, run_id, written_at))
        result = result.unionByName(new_lists.withColumn("origin", F.lit("added")))
    return result.select(
        *LIST_KEY,
        "origin",
        F.size("recommendations").alias("list_size"),
        "recommendations"
    )
