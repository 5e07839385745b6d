"""Rating pairs partitioned once into consumer blocks and reused across training iterations.

In each iteration, a block receives the factors of only the products it has rated, fits its
consumers and emits one row of partial sums per product. Even a product with a third of all
ratings stays distributed across the blocks, and nothing is collected or broadcast.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.kernels.ratings import (
    FinalizeFn,
    Kernel,
    add_up,
    pack_rating_block,
    per_consumer,
    per_product,
)
from tastemill.operators.joins import lookup
from tastemill.operators.ordering import order_keys_for_sort
from tastemill.schema import PAIR_KEY
from tastemill.sources.workspace import checkpoint, checkpoint_with_metrics

PAIRS_PER_BLOCK = 250_000
# Maximum factor by which to shrink blocks when cores would otherwise be idle.
MAX_REFINEMENT = 10

_BLOCK_SCHEMA = (
    "block int, consumer_ids array<bigint>, consumer array<int>, product array<int>, "
    "counts array<double>, sums array<double>, products array<struct<{}>>"
)


class RatingBlocks:
    """Rating pairs in blocks of about ``block_pairs``, with one model per value of ``keys``.

    ``pairs`` is the output of ``aggregate_rating_pairs``. A consumer's pairs are co-located in
    one block, and their count is bounded by the number of products in the model.
    ``catalog`` has one row per product, listing the ``blocks`` that have rated it. ``requests``
    holds the same mapping with one row per product and block, and requires no shuffle.
    """

    def __init__(
        self,
        pairs: DataFrame,
        keys: Sequence[str] = (),
        block_pairs: int = PAIRS_PER_BLOCK,
    ) -> None:
        pairs, metrics = checkpoint_with_metrics(
            pairs.select(*keys, *PAIR_KEY, "rating_rows", "rating_sum"),
            pairs=F.count("*"),
        )
        min_blocks = metrics["pairs"] / block_pairs
        parallelism = pairs.sparkSession.sparkContext.defaultParallelism
        self._count = ceil(
            max(min_blocks, min(min_blocks * MAX_REFINEMENT, parallelism), 1)
        )
        self._keys = keys = list(keys)
        self._key_columns = [
            f"{name} {data_type}" for name, data_type in pairs.dtypes if name in keys
        ]

        block_schema = _BLOCK_SCHEMA.format(
            ", ".join([*self._key_columns, "product_id bigint"])
        )
        grouped = self._grouped(
            pairs.withColumn("block", self._place("consumer_id")), "block"
        )
        blocks = checkpoint(
            grouped.applyInArrow(
                lambda table: pack_rating_block(table, keys), block_schema
            )
        )
        # Both sides of a cogroup need distinct column references, so re-alias these with toDF.
        self._blocks = self._grouped(
            blocks.toDF(*blocks.columns).drop("products"), "block"
        )
        self.requests = blocks.selectExpr("inline(products)", "array(block) AS blocks")
        block_ids = F.expr("collect_list(blocks[0]) AS blocks")
        self.catalog = self.requests.groupBy(*keys, "product_id").agg(block_ids)

    def per_consumer(
        self, kernel: Kernel, products: DataFrame, output_ddl: str
    ) -> DataFrame:
        """Return each consumer's ``rating_rows`` and the single column computed by ``kernel``.

        ``products`` must contain ``features`` for exactly the products in the catalog.
        """
        return self._map(
            per_consumer, kernel, products, self._result("consumer_id", output_ddl)
        )

    def per_product(
        self, kernel: Kernel, finish: FinalizeFn, products: DataFrame, output_ddl: str
    ) -> DataFrame:
        """Return the catalog with the columns ``finish`` computes from summed ``kernel`` output.

        Spark sorts the blocks' partial sums by product, so they are reduced one batch at a time.
        """
        keys = self._keys
        partial_fields = self._result("product_id", "block int", "sums binary")
        partial_sums = (
            self._map(per_product, kernel, products, partial_fields)
            .repartitionById(self._count, self._place("product_id"))
            .sortWithinPartitions(*order_keys_for_sort([*keys, "product_id"]))
            .selectExpr(
                *keys, "product_id", "rating_rows", "array(block) AS blocks", "sums"
            )
        )
        output_fields = self._result("product_id", "blocks array<int>", output_ddl)
        return partial_sums.mapInArrow(
            partial(add_up, keys=keys, finish=finish), ", ".join(output_fields)
        )

    def _map(
        self,
        block_fn: Callable,
        kernel: Kernel,
        products: DataFrame,
        output_fields: list[str],
    ) -> DataFrame:
        keys = self._keys
        product_keys = [*self._keys, "product_id"]
        output_cols = [field.split()[0] for field in output_fields]
        if "blocks" not in products.columns:
            products = lookup(products, self.catalog, product_keys)
        block_factors = products.selectExpr(
            *product_keys, "features", "explode(blocks) AS block"
        )

        def process_block(block: pa.Table, factors: pa.Table) -> pa.Table:
            return block_fn(kernel, block, factors, keys).rename_columns(output_cols)

        cogrouped = self._blocks.cogroup(self._grouped(block_factors, "block"))
        return cogrouped.applyInArrow(process_block, ", ".join(output_fields))

    def _place(self, id_col: str) -> Column:
        hash_keys_sql = ", ".join([*self._keys, id_col])
        return F.expr(f"int(pmod(xxhash64({hash_keys_sql}), {self._count}))")

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        """Group with one partition per group; hash partitioning could put several in one task."""
        return df.repartitionById(self._count, partition_col).groupBy(partition_col)

    def _result(self, id_col: str, *extra_fields: str) -> list[str]:
        return [
            *self._key_columns,
            f"{id_col} bigint",
            "rating_rows bigint",
            *extra_fields,
        ]
