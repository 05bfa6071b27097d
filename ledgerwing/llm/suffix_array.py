"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for a single block of bytes.

Suffixes are compared on their first ``depth`` bytes only, which is enough to find repeats of that
length. Reads past the end of the block are zero-padded.
"""

import numpy as np

from ledgerwing.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of ``data`` in lexicographic order.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They fill the
    end of each first-byte bucket, and a single scan over the buckets induces the order of the rest.
    """
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    run_offsets = find_run_offsets(data)
    run_bytes = data[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_lengths)
    s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type), depth)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes
    _induce_sort(
        data, suffix_array, bucket_offsets, place_in_run=concat_ranges(0, run_lengths)
    )
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one, capped at ``depth``."""
    words = sliding_uint64(data, depth).copy()
    lcp = np.zeros(len(suffix_array), np.int32)
    prefix_matches = np.ones(len(suffix_array), bool)[1:]
    for offset in range(0, depth, 8):
        word = words[offset:].take(suffix_array)
        diff_bits = word[1:] ^ word[:-1]
        n_equal_bits = np.bitwise_count(~diff_bits & (diff_bits - 1))
        lcp[1:] += (n_equal_bits >> 3) * prefix_matches
        prefix_matches &= n_equal_bits == 64
    return np.minimum(lcp, depth)


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only tie groups that are out of order."""
    words = sliding_uint64(data, depth).byteswap()

    def get_sort_keys(offset: int) -> np.ndarray:
        return words[offset:].take(suffixes) >> (8 * max(offset + 8 - depth, 0))

    suffixes = suffixes[np.argsort(get_sort_keys(0))]
    is_tied = np.ones(len(suffixes), bool)[1:]
    for offset in range(0, depth, 8):
        keys = get_sort_keys(offset)
        is_inversion = is_tied & (keys[1:] < keys[:-1])
        if is_inversion.any():
            group_ids = lengths_to_offsets(~is_tied)
            is_unsorted = np.zeros(group_ids[-1] + 1, bool)
            is_unsorted[group_ids[1:][is_inversion]] = True
            indices = np.flatnonzero(is_unsorted[group_ids])
            sorted_indices = indices[np.lexsort((keys[indices], group_ids[indices]))]
            suffixes[indices], keys[indices] = (
                suffixes[sorted_indices],
                keys[sorted_indices],
            )
        is_tied &= keys[1:] == keys[:-1]
    return suffixes


def _induce_sort(
    data: np.ndarray,
    suffix_array: np.ndarray,
    bucket_offsets: np.ndarray,
    place_in_run: np.ndarray,
) -> None:
    """Fill the front of each bucket with L-type suffixes, induced from their smaller successors."""
    prev_bytes = np.concatenate([np.zeros(1, np.uint8), data[:-1]])
    bucket_heads = bucket_offsets[:-1].copy()
    suffix_array[bucket_heads[data[-1]]] = len(data) - 1
    bucket_heads[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Scanning earlier buckets placed the last suffix of each run of this byte. The longer
        # suffixes of those runs belong in this bucket too, ordered by distance from the run's end.
        run_ends = suffix_array[bucket_offsets[byte] : bucket_heads[byte]]
        distances = concat_ranges(1, place_in_run[run_ends])
        run_suffixes = np.repeat(run_ends, place_in_run[run_ends]) - distances
        suffix_array[bucket_heads[byte] :][: len(run_suffixes)] = run_suffixes[
            np.argsort(distances, kind="stable")
        ]

        bucket = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        induced = bucket[prev_bytes[bucket] > byte] - 1
        first_bytes = data[induced]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = induced[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads += counts
