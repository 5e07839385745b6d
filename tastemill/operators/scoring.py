"""Exact top-k search by dot product, without materializing a row per query-candidate pair.

Each task scores pairs by matrix multiplication and emits only the top matches per query. If one
side is small enough, it is broadcast to avoid shuffling the other. Otherwise both are split into
blocks and processed as tiles of one block per side, which bounds group size as the data grows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from tastemill.kernels.matching import index_candidates, match_queries, merge_matches
from tastemill.operators.joins import broadcast_if_small, lookup
from tastemill.operators.ordering import reduce_by_key, top_k
from tastemill.session import broadcast
from tastemill.sources.workspace import checkpoint, checkpoint_with_metrics

_MATCHES_TYPE = ArrayType(StructType().add("id", LongType()).add("score", DoubleType()))
_MAX_TILE_TASKS = 200_000
_MAX_BATCHES_PER_PASS = 10


@dataclass(frozen=True)
class ScoringLimits:
    """Broadcast threshold in vector elements, and the vectors per block when it is exceeded."""

    broadcast_numbers: int = 2_000_000
    block_vectors: int = 50_000


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    candidate_id: str,
    k: int,
    *,
    keys: Sequence[str] = (),
    by_cell: bool = False,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
    few_queries: bool = False,
    limits: ScoringLimits = ScoringLimits(),
) -> DataFrame:
    """Replace each query's ``features`` with ``matches``: its top ``k`` (``id``, ``score``).

    Scores are dot products in 64-bit floats. Matches are sorted by descending score, with ties
    broken by the lower id. Queries with no matches are dropped.

    Args:
        queries: ``features``, the query's key columns, and any array columns to pass through.
        candidates: ``features`` and ``candidate_id``.
        keys: join keys between queries and candidates.
        by_cell: only score candidates whose ``cell`` is in the query's ``cells``.
        excluded: query key columns and a ``candidate_id`` to exclude from that query's matches.
        decimals: rank by the score rounded to this many decimals.
        few_queries: try broadcasting the queries before the candidates.
    """
    if not by_cell:
        queries = queries.withColumn("cells", F.array(F.lit(0)))
    cell_expr = "cell" if by_cell else "0 AS cell"
    candidates = candidates.selectExpr(
        *keys, cell_expr, f"{candidate_id} AS _id", "features"
    )
    if excluded is not None:
        excluded = excluded.withColumnRenamed(candidate_id, "_id")
    id_cols = [name for name in queries.columns if name not in ("features", "cells")]
    search = _TopKSearch(id_cols, list(keys), k, decimals, excluded)

    # Exclusions are unbounded in size and would have to be broadcast along with the queries.
    matched = search.run(queries, candidates, limits, few_queries and excluded is None)
    return matched.filter(F.size("matches") > 0)


def explode_matches(
    matched: DataFrame, id_col: str, score_col: str = "score"
) -> DataFrame:
    """Return one row per match, with a 1-based ``list_position``."""
    id_cols = [name for name in matched.columns if name != "matches"]
    return matched.select(*id_cols, F.posexplode("matches")).selectExpr(
        *id_cols,
        "pos + 1 AS list_position",
        f"col.id AS {id_col}",
        f"col.score AS {score_col}",
    )


def limit_duplicate_vectors(
    candidates: DataFrame, candidate_id: str, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``k`` lowest ids per distinct vector, since the rest cannot reach a top ``k``."""
    hashed = candidates.withColumn("_hash", F.xxhash64("features"))
    limited = top_k(hashed, [*keys, "features", "_hash"], [candidate_id], k)
    return limited.select(*candidates.columns)


@dataclass(frozen=True)
class _TopKSearch:
    """The parameters of a ``top_matches`` call and its three execution strategies."""

    identity: list[str]
    keys: list[str]
    k: int
    decimals: int | None
    excluded: DataFrame | None

    def run(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        limits: ScoringLimits,
        few_queries: bool,
    ) -> DataFrame:
        """Run a broadcast search if one side is small enough, or fall back to a tiled search."""
        if few_queries:
            queries, num_elements = _materialize_vectors(queries)
            if num_elements <= limits.broadcast_numbers:
                return self._broadcasting_queries(queries, candidates)
        candidates, num_elements = _materialize_vectors(candidates)
        if num_elements <= limits.broadcast_numbers:
            return self._broadcasting_candidates(queries, candidates)
        return self._in_tiles(checkpoint(queries), candidates, limits.block_vectors)

    def _broadcasting_candidates(
        self, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Broadcast the candidates and score each query partition against them."""
        keys = self.keys
        k = self.k
        decimals = self.decimals
        index = broadcast(
            queries.sparkSession,
            index_candidates(candidates.toArrow(), [*keys, "cell"], "_id"),
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield match_queries(batch, index.value, keys, k, decimals)

        return self._with_exclusions(queries, candidates).mapInArrow(
            score_partition, self._schema(queries)
        )

    def _broadcasting_queries(
        self, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Broadcast the queries, score them against each candidate partition, then merge."""
        keys = self.keys
        k = self.k
        decimals = self.decimals
        broadcast_queries = broadcast(
            queries.sparkSession, self._with_exclusions(queries, candidates).toArrow()
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in batched(batches, _MAX_BATCHES_PER_PASS):
                index = index_candidates(
                    pa.Table.from_batches(block), [*keys, "cell"], "_id"
                )
                for batch in filter(len, broadcast_queries.value.to_batches()):
                    yield match_queries(batch, index, keys, k, decimals)

        return self._merge(
            candidates.mapInArrow(score_partition, self._schema(queries))
        )

    def _in_tiles(
        self, queries: DataFrame, candidates: DataFrame, block_size: int
    ) -> DataFrame:
        """Score each block of queries against each block of their candidates, then merge."""
        id_cols = self.identity
        keys = self.keys
        k = self.k
        decimals = self.decimals
        group_keys = [*keys, "cell"]
        tile_keys = ["cell", "_query_block", "_candidate_block", *keys]
        probes = queries.select(*id_cols, "features", F.explode("cells").alias("cell"))
        group_sizes = broadcast_if_small(
            lookup(
                _count_by_group(probes, group_keys, "_queries"),
                _count_by_group(candidates, group_keys, "_members"),
                group_keys,
            )
        )
        num_query_blocks = F.ceil(F.col("_queries") / block_size)
        num_candidate_blocks = F.ceil(F.col("_members") / block_size)
        blocked_candidates = lookup(candidates, group_sizes, group_keys).withColumn(
            "_candidate_block", F.pmod(F.xxhash64("_id"), num_candidate_blocks)
        )
        replicated_queries = (
            lookup(probes, group_sizes, group_keys)
            .withColumn("cells", F.array("cell"))
            .withColumn("_query_block", F.pmod(F.xxhash64(*id_cols), num_query_blocks))
            .withColumn("_candidate_block", _explode_block_ids(num_candidate_blocks))
        )
        sides = (
            self._with_exclusions(
                replicated_queries, blocked_candidates, ["cell", "_candidate_block"]
            ),
            blocked_candidates.withColumn(
                "_query_block", _explode_block_ids(num_query_blocks)
            ),
        )

        def score_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            if not query_table.num_rows or not candidate_table.num_rows:
                return pa.table({})
            index = index_candidates(candidate_table, group_keys, "_id")
            batches = query_table.select(
                [*id_cols, "features", "cells", "excluded"]
            ).to_batches()
            return pa.Table.from_batches(
                [match_queries(batch, index, keys, k, decimals) for batch in batches]
            )

        # Tiles are small but CPU-heavy, so partition by pair count instead of letting AQE coalesce.
        num_pairs = (
            group_sizes.selectExpr("sum(double(_queries) * _members)").first()[0] or 0
        )
        shuffle_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_tasks = max(
            shuffle_partitions, min(int(num_pairs / block_size**2), _MAX_TILE_TASKS)
        )
        # Both sides may share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
        left, right = (
            side.toDF(*side.columns)
            .repartition(num_tasks, *tile_keys)
            .groupBy(*tile_keys)
            for side in sides
        )
        return self._merge(
            left.cogroup(right).applyInArrow(score_tile, self._schema(queries))
        )

    def _merge(self, partial_matches: DataFrame) -> DataFrame:
        """Merge partial results from separate candidate sets into one top-k list per query."""
        dtypes = dict(partial_matches.dtypes)
        query_keys = [
            name for name in self.identity if not dtypes[name].startswith("array")
        ]
        return reduce_by_key(
            partial_matches,
            query_keys,
            partial(merge_matches, k=self.k, decimals=self.decimals),
        )

    def _with_exclusions(
        self, queries: DataFrame, candidates: DataFrame, block_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Add the ``excluded`` ids to each query row, limited to the candidates in its block."""
        empty_array = F.array().cast("array<bigint>")
        if self.excluded is None:
            return queries.withColumn("excluded", empty_array)
        candidate_keys = [*self.keys, "_id"]
        exclusions = (
            lookup(
                self.excluded,
                candidates.select(*candidate_keys, *block_keys),
                candidate_keys,
            )
            .groupBy(*self.identity, *block_keys)
            .agg(F.collect_set("_id").alias("excluded"))
        )
        joined = lookup(queries, exclusions, [*self.identity, *block_keys], "left")
        return joined.withColumn("excluded", F.coalesce("excluded", empty_array))

    def _schema(self, queries: DataFrame) -> StructType:
        return StructType([queries.schema[name] for name in self.identity]).add(
            "matches", _MATCHES_TYPE
        )


def _materialize_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``vectors`` and return them with their total element count."""
    checkpointed, metrics = checkpoint_with_metrics(
        vectors, numbers=F.sum(F.size("features"))
    )
    return checkpointed, metrics["numbers"] or 0


def _count_by_group(
    df: DataFrame, group_keys: Sequence[str], count_col: str
) -> DataFrame:
    return df.groupBy(*group_keys).agg(F.count("*").alias(count_col))


def _explode_block_ids(num_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_blocks - 1))
