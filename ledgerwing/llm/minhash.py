"""Word shingling and one-permutation MinHash signatures for a batch of texts.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwing.llm.arrays import (
    GOLDEN_RATIO,
    hash_strings,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    split_words,
)

EMPTY_BIN = np.iinfo(np.uint64).max

_PROBE_BATCH_SIZE = 20_000


class Shingles:
    """All shingles of ``width`` consecutive words in a batch of texts.

    A non-empty text with fewer than ``width`` words has a single shingle containing all of them.
    """

    def __init__(self, texts: pa.Array, width: int):
        words, word_offsets = split_words(texts)
        encoded = pc.dictionary_encode(words)
        n_words = np.diff(word_offsets)
        padded_offsets = lengths_to_offsets(n_words + width - 1)
        n_shingles = np.minimum(n_words, np.maximum(n_words - width + 1, 1))
        self.offsets = lengths_to_offsets(n_shingles)
        self._width = width
        self._vocabulary = encoded.dictionary
        self._starts = concat_ranges(padded_offsets[:-1], n_shingles)
        # Word IDs start at 1; 0 is the padding after each text.
        self._words = np.zeros(padded_offsets[-1], np.int64)
        self._words[concat_ranges(padded_offsets[:-1], n_words)] = (
            encoded.indices.to_numpy() + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        word_hashes = np.concatenate(
            [np.zeros(1, np.uint64), hash_strings(self._vocabulary)]
        )
        combined = np.zeros(len(self._starts), np.uint64)
        for word_ids in self._columns():
            combined = combined * GOLDEN_RATIO + word_hashes.take(word_ids)
        return splitmix64(combined)

    def count_distinct(self, texts_per_set: int = 1) -> np.ndarray:
        """Return the exact distinct shingle count per set of ``texts_per_set`` consecutive texts."""
        offsets = self.offsets[::texts_per_set]
        keys = get_parent_indices(offsets)
        key_bound = len(offsets)
        base = len(self._vocabulary) + 1
        for word_ids in self._columns():
            if key_bound * base >= 2**63:
                # Re-encode to avoid overflow. Numbering by first appearance preserves set order.
                encoded = pc.dictionary_encode(pa.array(keys))
                keys = encoded.indices.to_numpy().astype(np.int64)
                key_bound = len(encoded.dictionary)
            keys = keys * base + word_ids
            key_bound = key_bound * base
        return np.diff(np.searchsorted(find_run_offsets(np.sort(keys)), offsets))

    def _columns(self) -> Iterator[np.ndarray]:
        return (
            self._words[position:].take(self._starts) for position in range(self._width)
        )


def signatures(hashes: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute one MinHash signature of ``n_bins`` bins per set.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.
    An empty bin probes other bins, in an order determined only by its own index, and copies the
    first non-empty one. ``EMPTY_BIN`` remains only in the signatures of empty sets.
    """
    bins = np.full((len(offsets) - 1) * n_bins, EMPTY_BIN, np.uint64)
    np.minimum.at(
        bins,
        get_parent_indices(offsets) * n_bins + (hashes % n_bins).astype(np.int64),
        hashes >> 1,
    )
    is_filled = bins != EMPTY_BIN
    empty_indices = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, n_bins))
    n_attempts = 0
    while len(empty_indices):
        attempts = n_attempts + np.arange(
            min(_PROBE_BATCH_SIZE // len(empty_indices) + 1, n_bins)
        )
        bin_ids = (empty_indices % n_bins)[:, None]
        probe_bin_ids = (splitmix64(attempts * n_bins + bin_ids) % n_bins).astype(
            np.int64
        )
        probe_indices = empty_indices[:, None] - bin_ids + probe_bin_ids
        source_indices = probe_indices[
            np.arange(len(empty_indices)), is_filled[probe_indices].argmax(axis=1)
        ]
        found = is_filled[source_indices]
        bins[empty_indices[found]] = bins[source_indices[found]]
        empty_indices = empty_indices[~found]
        n_attempts = n_attempts + len(attempts)
    return bins.reshape(-1, n_bins)


def band_keys(signature_matrix: np.ndarray, bins_per_band: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each signature, salted with the band index."""
    n_sets, n_bins = signature_matrix.shape
    keys = np.tile(splitmix64(np.arange(n_bins // bins_per_band)), (n_sets, 1))
    for position in range(bins_per_band):
        keys = splitmix64(keys + signature_matrix[:, position::bins_per_band])
    return keys.view(np.int64)
