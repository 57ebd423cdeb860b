"""NumPy and Arrow idioms for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_PER_BATCH = 2 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The values, cut into lists at the bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, and the bounds of the lists."""
    return np.asarray(pc.list_flatten(column)), lengths_to_offsets(
        np.asarray(pc.list_value_length(column))
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """A column of vectors as the rows of a matrix, each cut or filled up with zeros to ``width``."""
    values, bounds = flatten_list_array(vectors)
    lengths = np.diff(bounds)
    rows = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    return rows[:, :width]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose ``text`` takes at most ``limit`` bytes plus one text."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // limit))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        if len(starts) > 1:
            # A worker outlives its task, and would stay at its peak size unless freed memory is handed back.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
