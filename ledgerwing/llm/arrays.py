"""NumPy and Arrow helpers for the work inside a task.

Lists of lists are kept flat, with ``offsets``: list ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

ArrowArray = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def reduce_lists(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Each list reduced to one value, such as its sum; 0 for an empty list."""
    filled = offsets[:-1] < offsets[1:]
    reduced = operation.reduceat(values, offsets[:-1][filled])
    result = np.zeros((len(filled), *values.shape[1:]), reduced.dtype)
    result[filled] = reduced
    return result


def iter_bounded_slices(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose lengths add up to ``limit`` at most; a longer row stands alone."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, int(stop))
        start = int(stop)


def byte_lengths(texts: ArrowArray) -> np.ndarray:
    """The length of each text in bytes; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def to_byte_buffer(texts: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and their offsets. Null is empty."""
    texts = _combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(byte_lengths(texts))
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, bounds, data = texts.buffers()
    first = np.frombuffer(bounds, np.int64, texts.offset + 1)[-1]
    return np.frombuffer(data, np.uint8, offsets[-1], first), offsets


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Flat values as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: ArrowArray) -> tuple[pa.Array, np.ndarray]:
    """The reverse of :func:`lists`. Null is an empty list."""
    column = _combine_chunks(column)
    return column.flatten(), lengths_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def interleave_arrays(arrays: list[pa.Array]) -> pa.Array:
    """The first element of each of some equally long arrays, then the second of each, and so on."""
    joined = pa.concat_arrays(arrays)
    return joined.take(np.arange(len(joined)).reshape(len(arrays), -1).T.ravel())


def pack_by_key(
    name: str, addresses: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """One row per address, with its values as lists, so that a shuffle moves few and dense rows."""
    narrow = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(narrow, kind="stable")
    offsets = find_run_offsets(narrow[order])
    packed = {
        key: to_list_array(values.take(order), offsets)
        for key, values in columns.items()
    }
    return pa.table({name: addresses[order[offsets[:-1]]].astype(np.int64), **packed})


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """The eight bytes from each position on as a little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, "<u8", padded, strides=1)


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers: the SplitMix64 finalizer."""
    mixed = numbers.astype(np.uint64) + GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def hash_strings(strings: ArrowArray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each string."""
    data, offsets = to_byte_buffer(strings)
    lengths = np.diff(offsets)
    n_chunks = (lengths + 7) >> 3
    chunks = lengths_to_offsets(n_chunks)
    string = get_parent_indices(chunks)
    left = lengths[string] - 8 * concat_ranges(0, n_chunks)
    surplus_bits = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
    content = sliding_uint64(data)[offsets[1:][string] - left] << surplus_bits
    return reduce_lists(
        np.add, splitmix64(content + left.astype(np.uint64) * GOLDEN_RATIO), chunks
    )


def split_words(texts: ArrowArray) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, with A-Z in lower case, and their offsets by text."""
    words, offsets = flatten_list_array(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    is_word = byte_lengths(words) > 0
    if is_word.all():
        return words, offsets
    return words.filter(is_word), lengths_to_offsets(is_word)[offsets]


def _combine_chunks(values: ArrowArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
