"""Select the recommendations to serve from the append-only document collections.

The latest document is the one with the greatest ``written_at``, with ties broken by the greatest
``document_id``. A consumer's current list in a segment is their latest document in that segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.segments import (
    GENERAL,
    ORGANIZATION,
    TIME_OF_DAY,
    WEEKDAY,
    SegmentType,
    explode_segments,
)
from tastemill.operators.as_of import lookup_as_of
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.ordering import max_row_per_group, collect_ranked_list, top_k
from tastemill.operators.popularity import top_selling_products
from tastemill.schema import LIST_KEY, LIST_SIZE
from tastemill.sources.workspace import checkpoint

RECENCY_COLUMNS = ("written_at", "document_id")
SEGMENT_PRIORITY = (ORGANIZATION, TIME_OF_DAY, WEEKDAY, GENERAL)
NO_SOURCE = "none"


def get_current_products(
    documents: DataFrame, keys: Sequence[str] = LIST_KEY
) -> DataFrame:
    """Return the ranked ``products`` from the latest document for each key."""
    with_products = documents.withColumn(
        "products", F.col("recommendations.product_id")
    )
    return max_row_per_group(with_products, keys, [*RECENCY_COLUMNS, "products"]).drop(
        *RECENCY_COLUMNS
    )


def lookup_list_as_of(
    df: DataFrame, documents: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Add the ``document_id`` and ``extra_cols`` of each row's list as of its ``received_at``."""
    versions = documents.select(*LIST_KEY, *RECENCY_COLUMNS, *extra_cols)
    return lookup_as_of(df, versions, LIST_KEY, at="received_at", since="written_at")


def resolve_served_lists(
    visits: DataFrame,
    documents: DataFrame,
    priority: Sequence[SegmentType] = SEGMENT_PRIORITY,
) -> DataFrame:
    """Add ``source_type``, ``document_id`` and ``top_product_id`` of the list served at each visit.

    Each visit uses its highest-priority segment that had a list at the time. The segment is chosen
    from each list's first write time, so the as-of join searches only one list's history.
    Visits are shuffled at most twice: for the join to first write times and for the as-of join.
    """
    *preferred_types, fallback_type = priority
    first_write_entry = F.struct("segment_value", "opened_at")
    first_writes = (
        documents.filter(
            F.col("segment_type").isin([kind.name for kind in preferred_types])
        )
        .groupBy(*LIST_KEY)
        .agg(F.min("written_at").alias("opened_at"))
        .groupBy("consumer_id")
        .agg(
            F.array(
                *(
                    _collect_segment_map(kind, first_write_entry)
                    for kind in preferred_types
                )
            ).alias("_opened")
        )
    )
    candidate_segments = (
        F.expr(
            f"IF(_opened[{i}][{kind.value_sql}] <= received_at, {kind.segment_sql}, NULL)"
        )
        for i, kind in enumerate(preferred_types)
    )
    segmented_visits = (
        lookup(visits, first_writes, ["consumer_id"], "left")
        .withColumn(
            "_segment",
            F.coalesce(*candidate_segments, F.expr(fallback_type.segment_sql)),
        )
        .select(*visits.columns, "_segment.*")
    )
    top_product = F.get("recommendations.product_id", 0).alias("top_product_id")
    source = F.when(F.isnull("document_id"), NO_SOURCE).otherwise(F.col("segment_type"))
    return lookup_list_as_of(segmented_visits, documents, top_product).select(
        *visits.columns, source.alias("source_type"), "document_id", "top_product_id"
    )


def build_blended_lists(
    visits: DataFrame, documents: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Merge each consumer's current lists for the segments of their latest visit into one list.

    Uses a Borda count: each list gives its first product 10 ``points``, its second 9, and so on.
    """
    context_cols = ["received_at", "organization_id", "week_day", "time_of_day"]
    latest_visits = max_row_per_group(visits, ["consumer_id"], context_cols)
    totals = (
        lookup(
            explode_segments(latest_visits), get_current_products(documents), LIST_KEY
        )
        .select("consumer_id", F.posexplode("products").alias("place", "product_id"))
        .groupBy("consumer_id", "product_id")
        .agg(
            F.sum(LIST_SIZE - F.col("place")).cast("int").alias("points"),
            F.count("*").cast("int").alias("list_count"),
        )
    )
    blended = top_k(totals, ["consumer_id"], [F.desc("points"), "product_id"], k)
    return blended.select(
        "consumer_id", "list_position", "product_id", "points", "list_count"
    )


def build_enriched_feed(documents: DataFrame, purchases: DataFrame) -> DataFrame:
    """Enrich each current general list entry with the name and price from its latest sale."""
    general_documents = documents.filter(GENERAL.matches())
    entries = (
        max_row_per_group(
            general_documents, ["consumer_id"], [*RECENCY_COLUMNS, "recommendations"]
        )
        .select("consumer_id", F.posexplode("recommendations"))
        .selectExpr(
            "consumer_id", "pos + 1 AS list_position", "col.product_id", "col.rating"
        )
    )
    product_details = max_row_per_group(
        purchases.filter("order_element_name IS NOT NULL"),
        ["product_id"],
        ["received_at", "price", "order_element_name", "currency"],
    ).selectExpr(
        "product_id", "order_element_name AS product_name", "price", "currency"
    )
    return lookup(entries, product_details, ["product_id"], "left")


def build_cold_start_lists(
    visits: DataFrame, purchases: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return an organization's top ``product_ids`` by buyers for visitors with no list there."""
    join_keys = ["organization_id", "consumer_id"]
    served_visitors = _get_organization_lists(documents).select(*join_keys).distinct()
    cold_start_visitors = lookup(
        visits.select(*join_keys).distinct(), served_visitors, join_keys, "left_anti"
    )
    known_consumers = (
        documents.filter(GENERAL.matches()).select("consumer_id").distinct()
    )
    flagged = lookup(
        cold_start_visitors,
        known_consumers.withColumn("_known", F.lit(True)),
        ["consumer_id"],
        "left",
    )
    best_sellers = (
        top_selling_products(purchases, ["organization_id"], by=["buyers"])
        .groupBy("organization_id")
        .agg(collect_ranked_list("product_id").alias("product_ids"))
    )
    return lookup(
        flagged, broadcast_if_small(best_sellers), ["organization_id"], "left"
    ).select(
        *join_keys,
        F.col("_known").isNotNull().alias("has_general_list"),
        F.coalesce("product_ids", F.array()).alias("product_ids"),
    )


def select_next_offers(purchases: DataFrame, documents: DataFrame) -> DataFrame:
    """Select one add-on per purchase: the first other product on the consumer's current lists.

    The list for the purchase's organization takes priority over the general one. ``purchases`` may
    be a stream; each list is truncated once to its top two products, as no others can be offered.
    """
    truncated_lists = checkpoint(
        get_current_products(
            documents.filter(ORGANIZATION.matches() | GENERAL.matches())
        ).withColumn("products", F.slice("products", 1, 2))
    )
    join_keys = ["organization_id", "consumer_id"]
    org_lists = _get_organization_lists(truncated_lists).select(
        *join_keys, F.col("products").alias("_local")
    )
    general_lists = truncated_lists.filter(GENERAL.matches()).selectExpr(
        "consumer_id", "products AS _general"
    )
    joined = lookup(
        lookup(purchases, org_lists, join_keys, "left"),
        general_lists,
        ["consumer_id"],
        "left",
    )
    org_offer, general_offer = (
        F.get(F.array_remove(products_col, F.col("product_id")), 0)
        for products_col in ("_local", "_general")
    )
    source = (
        F.when(org_offer.isNotNull(), ORGANIZATION.name)
        .when(general_offer.isNotNull(), GENERAL.name)
        .otherwise(NO_SOURCE)
    )
    return joined.select(
        "event_id",
        "consumer_id",
        "product_id",
        F.coalesce(org_offer, general_offer).alias("offer_product_id"),
        source.alias("source_type"),
    )


def _collect_segment_map(kind: SegmentType, entry: Column) -> Column:
    """Aggregate the segments of one type into a map. Assumes few segments per group."""
    return F.map_from_entries(F.collect_list(F.when(kind.matches(), entry)))


def _get_organization_lists(lists: DataFrame) -> DataFrame:
    org_lists = lists.filter(ORGANIZATION.matches())
    return org_lists.withColumn("organization_id", ORGANIZATION.typed_value())
