"""Conversions between Arrow columns and NumPy matrices, and grouping helpers for Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps a batch and the start index of each run of equal keys to columns with one value per run.
CombineFn = Callable[[pa.RecordBatch, np.ndarray], dict[str, pa.Array]]


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. The inverse of ``to_matrix``."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * num_columns, matrix.ravel()
    )


def append_array_columns(table: pa.Table, **arrays: np.ndarray) -> pa.Table:
    """Append each 1-D array as a scalar column, and each 2-D array as a list column."""
    for name, values in arrays.items():
        table = table.append_column(
            name, to_list_array(values) if values.ndim > 1 else pa.array(values)
        )
    return table


def group_row_indices(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> Iterable[tuple[tuple, np.ndarray]]:
    """Return each distinct value of the ``keys`` columns with its ascending row indices."""
    row_indices = np.arange(table.num_rows)
    if not keys:
        return [((), row_indices)] if table.num_rows else []
    indexed = pa.table({**{name: table[name] for name in keys}, "_row": row_indices})
    groups = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    group_keys = zip(*(groups[name].to_pylist() for name in keys), strict=True)
    return zip(
        group_keys,
        (indices.values.to_numpy() for indices in groups["_row_list"]),
        strict=True,
    )


def consecutive_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a zero-based group id per row that increments whenever the ``keys`` change."""
    changes = np.zeros(table.num_rows, np.int32)
    for name in keys:
        changes[
            pc.run_end_encode(table[name].combine_chunks()).run_ends.to_numpy()[:-1]
        ] = 1
    return changes.cumsum(dtype=np.int32)


def reduce_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], combine: CombineFn
) -> Iterator[pa.RecordBatch]:
    """Reduce each run of equal ``keys`` to its first row, updated with columns from ``combine``."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        _, starts = np.unique(
            consecutive_group_ids(pa.table(rows), keys), return_index=True
        )
        combined = combine(rows, starts)
        columns = [
            combined[name] if name in combined else rows[name].take(starts)
            for name in rows.column_names
        ]
        reduced = pa.record_batch(columns, rows.column_names).cast(batch.schema)
        if len(reduced) > 1:
            yield reduced[:-1]
        pending = [reduced.take([len(reduced) - 1])]
    yield from pending
