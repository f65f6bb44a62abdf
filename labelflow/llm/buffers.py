"""Executor-side helpers for handling text as flat NumPy buffers and splitting it into bounded blocks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelflow.models.arrays import ArrowColumn, concat_ranges, find_runs

# The 64-bit golden ratio, an odd multiplier that mixes well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_view(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def hash_strings(words: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``n_bytes`` at each start, given the data's ``sliding_uint64_windows``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, n_bytes, 8):
        hashes = (
            hashes
            ^ words[starts + offset] & np.uint64(256 ** min(8, n_bytes - offset) - 1)
        ) * HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` split at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return the byte ranges ``data[start:stop]``, which may overlap."""
    # Arrow never releases a memoryview that it has converted, so slices of bytes are passed instead.
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)],
        pa.binary(),
    )


def group_values_by_row(
    values: pa.Array, row_ids: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list for each of ``n_rows`` rows. Values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32), values
    )


def mask_to_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the maximal runs of true values."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[::2], bounds[1::2]


def runs_to_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Build a boolean mask from sorted, disjoint runs. This is the inverse of ``mask_to_runs``."""
    bounds = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [length]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def split_ranges(
    starts: np.ndarray, stops: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length``, returning each chunk's range index, start and stop."""
    n_chunks = -((starts - stops) // max_length)
    range_ids = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_starts = starts[range_ids] + max_length * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return (
        range_ids,
        chunk_starts,
        np.minimum(chunk_starts + max_length, stops[range_ids]),
    )


def block_slices(texts: pa.Array, block_bytes: int) -> list[slice]:
    """Return slices that group whole texts into blocks exceeding ``block_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts, lengths = find_runs(lengths_to_offsets(sizes)[:-1] // block_bytes)
    return [
        slice(start, start + length)
        for start, length in zip(starts, lengths, strict=True)
    ]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def group_start_mask(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row of each group in a table sorted by numeric ``keys``."""
    is_first = np.arange(len(table)) == 0
    for key in keys:
        values = table[key].to_numpy()
        is_first[1:] |= values[1:] != values[:-1]
    return is_first


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    target_size: int,
    size_col: str | None = None,
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``keys`` into tables of whole groups that exceed ``target_size`` by at most one group.

    Size is measured in bytes of the ``size_col`` column if given, otherwise in rows.
    """
    buffered = None
    for batch in filter(len, batches):
        buffered = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        starts = np.flatnonzero(group_start_mask(buffered, keys))
        offsets = (
            lengths_to_offsets(pc.binary_length(buffered[size_col]).to_numpy())[starts]
            if size_col
            else starts
        )
        split_points = starts[find_runs(offsets // target_size)[0]]
        for start, stop in zip(split_points[:-1], split_points[1:], strict=True):
            yield buffered[start:stop]
        buffered = buffered[split_points[-1] :]
    if buffered:
        yield buffered
