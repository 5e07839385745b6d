"""Streaming jobs that update recommendation lists and serve add-on offers for purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastemill.functions.events import purchases, with_flattened_fields
from tastemill.functions.segments import segment_type_ordinal
from tastemill.operators.joins import lookup, lookup_salted
from tastemill.operators.least_squares import build_normal_equations, solve
from tastemill.operators.model import ModelSettings
from tastemill.operators.ordering import max_row_per_group
from tastemill.operators.scoring import explode_matches, top_matches
from tastemill.operators.serving import RECENCY_COLUMNS, select_next_offers
from tastemill.schema import DOCUMENT_SCHEMA, LIST_KEY, LIST_SIZE, PAIR_KEY
from tastemill.session import releasing_broadcasts
from tastemill.sources.merge_table import MergeTable
from tastemill.sources.workspace import checkpoint_with_metrics
from tastemill.streaming.job import STREAM, StreamJob, keep_latest_batch

# Floating-point sums vary with arrival order, so round scores to keep ranks stable.
SCORE_DECIMALS = 6
# A million vectors of rank 10 take 80 MB.
MAX_BROADCAST_VECTORS = 1_000_000


class LatestRecommendationsJob(StreamJob):
    """Upserts the latest document per consumer and segment into a serving table."""

    _COLUMNS = (*LIST_KEY, "document_id", "written_at", "documents", "recommendations")

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        schema = f"{DOCUMENT_SCHEMA}, documents bigint"
        self._lists = MergeTable(
            spark, self._path("lists"), schema, self._newest, segment_type_ordinal()
        )

    def read(self) -> DataFrame:
        """Return the current lists, each with the number of ``documents`` seen for it."""
        return self._lists.read().select(*self._COLUMNS)

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        documents = source.withColumn("documents", F.lit(1)).select(*self._COLUMNS)
        return documents.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._lists.merge_batch(
                batch_df, STREAM, batch_id
            )
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        document_count = F.sum("documents")
        return max_row_per_group(
            df,
            LIST_KEY,
            [*RECENCY_COLUMNS, "recommendations"],
            documents=document_count,
        )


class AddOnOffersJob(StreamJob):
    """Appends an add-on offer for each purchase, using the recommendation lists as of job start."""

    def __init__(
        self, spark: SparkSession, base_dir: str, documents: DataFrame
    ) -> None:
        super().__init__(spark, base_dir)
        self._documents = documents

    def read(self) -> DataFrame:
        """Return the offers, one row per purchase."""
        schema = (
            "event_id string, consumer_id bigint, product_id bigint, "
            "offer_product_id bigint, source_type string"
        )
        return self.spark.read.schema(schema).parquet(self._path("offers"))

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        offers = select_next_offers(purchases(source), self._documents)
        return offers.writeStream.format("parquet").option("path", self._path("offers"))


class RecommendationRefreshJob(StreamJob):
    """Refits and rescores consumers as new ratings arrive, holding product vectors fixed.

    The streaming state is each consumer's normal equations, whose size is independent of rating count.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        products: DataFrame,
        settings: ModelSettings = ModelSettings(),
        max_broadcast_vectors: int = MAX_BROADCAST_VECTORS,
    ) -> None:
        super().__init__(spark, base_dir)
        self._products, metrics = checkpoint_with_metrics(
            products.select("product_id", "features"), vectors=F.count("*")
        )
        self._broadcasts = metrics["vectors"] <= max_broadcast_vectors
        self._settings = settings
        schema = "consumer_id long, batch_id long, matches array<struct<id: long, score: double>>"
        self._lists = MergeTable(
            spark, self._path("lists"), schema, keep_latest_batch("consumer_id")
        )

    def read(self) -> DataFrame:
        """Return the recommendation lists, one row per position."""
        return explode_matches(self._lists.read().drop("batch_id"), "product_id")

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        ratings = with_flattened_fields(source).selectExpr(
            *PAIR_KEY, "1 AS rating_rows", "rating AS rating_sum"
        )
        if self._broadcasts:
            joined = lookup(ratings, F.broadcast(self._products), ["product_id"])
        else:
            joined = lookup_salted(ratings, self._products, ["product_id"])
        equations = build_normal_equations(joined, ["consumer_id"], self._settings)
        return equations.writeStream.outputMode("update").foreachBatch(self._refresh)

    def _refresh(self, equations: DataFrame, batch_id: int) -> None:
        if self._lists.contains(STREAM, batch_id):
            # This batch was written before a restart, but must still be consumed to update the state store.
            equations.write.format("noop").save(mode="append")
            return
        consumers = solve(equations, self._settings).select("consumer_id", "features")
        with releasing_broadcasts():
            recommendations = top_matches(
                consumers,
                self._products,
                "product_id",
                LIST_SIZE,
                decimals=SCORE_DECIMALS,
            )
            self._lists.merge_batch(
                recommendations.withColumn("batch_id", F.lit(batch_id)),
                STREAM,
                batch_id,
            )
