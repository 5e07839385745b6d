"""Pack blocks of rating pairs into sparse matrices, and convert kernel results to keyed rows."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.kernels.batches import (
    reduce_runs,
    consecutive_group_ids,
    to_matrix,
    append_array_columns,
)


class Ratings(NamedTuple):
    """Rating pairs with zero-based, block-local consumer and product indices."""

    consumer: np.ndarray
    product: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def first_products(self) -> np.ndarray:
        """Return each consumer's first product index, which identifies the consumer's model."""
        return self.product[np.flatnonzero(np.diff(self.consumer, prepend=-1))]

    def of_consumers(self, consumer_slice: slice) -> "Ratings":
        """Return the pairs for a range of consumers, with the consumers reindexed from 0."""
        pair_slice = slice(
            *np.searchsorted(self.consumer, [consumer_slice.start, consumer_slice.stop])
        )
        consumer_indices, *other_columns = (column[pair_slice] for column in self)
        return Ratings(consumer_indices - consumer_slice.start, *other_columns)


# Maps a block's ratings and one feature row per product to one result row per entity.
Kernel = Callable[[Ratings, np.ndarray], np.ndarray]
# Maps each product's rating count and row of sums to named result arrays.
FinalizeFn = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


def pack_rating_block(pairs: pa.Table, keys: list[str]) -> pa.Table:
    """Pack a block's pairs into one row, indexing consumers and products in key and id order."""
    pairs, product_indices = _assign_group_ids(pairs, [*keys, "product_id"])
    product_keys = pairs.select([*keys, "product_id"]).filter(
        np.diff(product_indices, prepend=-1) > 0
    )
    pairs, consumer_indices = _assign_group_ids(
        append_array_columns(pairs, product=product_indices), [*keys, "consumer_id"]
    )
    arrays = {
        "consumer_ids": pairs["consumer_id"].to_numpy()[
            np.diff(consumer_indices, prepend=-1) > 0
        ],
        "consumer": consumer_indices,
        "product": pairs["product"].to_numpy(),
        "counts": pairs["rating_rows"].to_numpy().astype(float),
        "sums": pairs["rating_sum"].to_numpy().astype(float),
        "products": pa.StructArray.from_arrays(
            [column.combine_chunks() for column in product_keys.columns],
            product_keys.column_names,
        ),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"block": pairs["block"][:1], **list_columns})


def per_consumer(
    kernel: Kernel, block: pa.Table, products: pa.Table, keys: list[str]
) -> pa.Table:
    """Apply a kernel that returns one row per consumer in the block."""
    ratings, product_keys, features = _unpack_rating_block(block, products, keys)
    return append_array_columns(
        product_keys.take(ratings.first_products()),
        consumer_id=block["consumer_ids"][0].values.to_numpy(),
        rating_rows=np.bincount(ratings.consumer, ratings.counts).astype(np.int64),
        result=kernel(ratings, features),
    ).drop_columns("product_id")


def per_product(
    kernel: Kernel, block: pa.Table, products: pa.Table, keys: list[str]
) -> pa.Table:
    """Apply a kernel that sums per product. Sums are binary so Spark moves them as one value."""
    ratings, product_keys, features = _unpack_rating_block(block, products, keys)
    return append_array_columns(
        product_keys,
        rating_rows=np.bincount(ratings.product, ratings.counts).astype(np.int64),
        block=products["block"].to_numpy(),
    ).append_column("sums", _to_bytes(kernel(ratings, features)))


def add_up(
    parts: Iterator[pa.RecordBatch], keys: list[str], finish: FinalizeFn
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent partial sums across ``blocks`` into one row per product; apply ``finish``."""
    for totals in reduce_runs(parts, [*keys, "product_id"], _merge_partial_sums):
        results = finish(totals["rating_rows"].to_numpy(), _from_bytes(totals["sums"]))
        yield append_array_columns(totals.drop_columns("sums"), **results)


def _merge_partial_sums(
    parts: pa.RecordBatch, starts: np.ndarray
) -> dict[str, pa.Array]:
    blocks = parts["blocks"]
    bounds = np.append(starts, len(parts))
    return {
        "rating_rows": pa.array(
            np.add.reduceat(parts["rating_rows"].to_numpy(), starts)
        ),
        "blocks": pa.ListArray.from_arrays(blocks.offsets.take(bounds), blocks.values),
        "sums": _to_bytes(np.add.reduceat(_from_bytes(parts["sums"]), starts)),
    }


def _to_bytes(sums: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(sums))]
    return pa.Array.from_buffers(pa.binary(sums[0].nbytes), len(sums), buffers).cast(
        pa.binary()
    )


def _from_bytes(sums: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(b"".join(sums.to_numpy(zero_copy_only=False))).reshape(
        len(sums), -1
    )


def _assign_group_ids(table: pa.Table, names: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = table.sort_by([(name, "ascending") for name in names])
    return table, consecutive_group_ids(table, names)


def _unpack_rating_block(
    block: pa.Table, products: pa.Table, keys: list[str]
) -> tuple[Ratings, pa.Table, np.ndarray]:
    """Return the block's ratings, and its product keys and features in block-local index order."""
    products, _ = _assign_group_ids(products, [*keys, "product_id"])
    consumer_indices, product_indices, *aggregates = (
        block[name][0].values.to_numpy() for name in Ratings._fields
    )
    ratings = Ratings(
        consumer_indices.astype(np.intp), product_indices.astype(np.intp), *aggregates
    )
    features = to_matrix(products["features"].combine_chunks())
    return ratings, products.select([*keys, "product_id"]), features
