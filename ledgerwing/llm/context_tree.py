"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted as eight binary decisions, and each of the 255 possible decisions has its own
context tree over the preceding bytes. A node computes the Krichevsky-Trofimov (KT) estimate from
its context's counts and mixes it with its children's, weighted by likelihood on the training text.

The model is derived entirely from byte n-gram counts. An n-gram is a byte and the ``depth`` bytes
before it, packed into one integer with the oldest byte least significant. Subtrees are partitioned
by the last two context bytes and weighted in separate tasks. The top two levels have a fixed size
and are shared by all tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import (
    ArrowArray,
    sliding_uint64,
    get_parent_indices,
    find_run_offsets,
    splitmix64,
    to_byte_buffer,
)
from ledgerwing.llm.frames import checkpoint
from ledgerwing.llm.tallies import Tokenizer, count_tokens, sum_over_tokens

# This byte never occurs in UTF-8, so it serves as both the end-of-text marker and left padding.
BOUNDARY = 0xFF

_SUBTREE_DEPTH = 2
_GRAMS_PER_TASK = 50_000


class _Nodes(NamedTuple):
    """The nodes at one tree depth, sorted by key.

    A key packs the decision followed by the context, most recent byte first. ``log_below`` is the
    log of the product of the children's weighted probabilities, or None for leaves.
    """

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_below: np.ndarray | None


class _LevelWeights(NamedTuple):
    """Each node's KT estimates for bits 0 and 1, and their mixing weight relative to its child."""

    estimates: np.ndarray
    own_weights: np.ndarray

    def mix(
        self, node_ids: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        weights = self.own_weights[node_ids]
        return weights * self.estimates[node_ids, bits] + (1 - weights) * child_probs


def context_tree_scores(
    documents: DataFrame, is_training: Column, depth: int = 4
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_bytes``, ``score`` and ``bits_per_byte``.

    The model is trained on the rows where ``is_training`` is true and then frozen. The score is the
    log10 probability of the text's UTF-8 bytes, with A-Z lowercased, followed by an end-of-text
    marker that counts as one byte in the code length. A null or empty text consists of the marker
    alone. Duplicate rows are counted separately. With no training rows, each byte costs eight bits.

    A subtree contains at most 256 ** (depth - 1) n-grams, regardless of corpus size.
    """
    if not _SUBTREE_DEPTH <= depth <= 6:
        raise ValueError("depth must lie in 2..6")
    tokenizer = Tokenizer(
        partial(cut_grams, depth=depth),
        lambda keys: splitmix64(keys.to_numpy()),
        "long",
    )
    counts_df = checkpoint(
        count_tokens(documents, tokenizer, is_training), "gram-counts"
    )
    subtree_key = (
        F.shiftright("token", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
    )
    bucket = F.pmod(
        F.xxhash64(subtree_key), F.lit(counts_df.count() // _GRAMS_PER_TASK + 1)
    )
    subtree_groups = counts_df.withColumn("forest", bucket).groupBy("forest")

    top_levels = _compute_top_levels(
        subtree_groups.applyInArrow(
            lambda table: _compute_subtree_totals(table, depth),
            "keys long, zeros long, ones long, log_below double",
        )
        .groupBy("keys")
        .agg(*(F.sum(name).alias(name) for name in _Nodes._fields[1:]))
        .toArrow()
    )
    scores_df = subtree_groups.applyInArrow(
        lambda table: _compute_log_probabilities(table, depth, top_levels),
        "token long, count long, score double",
    )
    scores_df = checkpoint(scores_df, "gram-scores")
    return sum_over_tokens(documents, tokenizer, scores_df, frequency="count").select(
        "doc_id",
        (F.col("n_tokens") - 1).alias("n_bytes"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_tokens")).alias("bits_per_byte"),
    )


def cut_grams(texts: ArrowArray, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the packed n-gram for each byte and end-of-text marker, plus per-text offsets."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    padded = np.insert(
        data, np.concatenate([np.zeros(depth, np.int64), offsets[1:]]), BOUNDARY
    )
    offsets = offsets + np.arange(len(offsets))
    ngrams = sliding_uint64(padded)[: offsets[-1]] & np.uint64(256 ** (depth + 1) - 1)
    for position in range(depth):
        indices_to_pad = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[indices_to_pad] |= np.uint64(256 ** (depth - position) - 1)
    return pa.array(ngrams.view(np.int64)), offsets


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5.

    Uses a lookup table below 100 and Stirling's series otherwise.
    """
    lookup_table = np.array([math.lgamma(max(i, 1) / 2) for i in range(200)])
    result = lookup_table.take((2 * values).astype(np.int64), mode="clip")
    large_indices = np.flatnonzero(values >= 100)
    x = values[large_indices]
    series = 1 / (12 * x) - 1 / (360 * x**3)
    result[large_indices] = (
        (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + series
    )
    return result


def _compute_mixing_weights(nodes: _Nodes) -> tuple[_LevelWeights, _Nodes, np.ndarray]:
    """Return a level's mixing weights, its parent nodes and each node's parent index."""
    log_own = log_kt(nodes.zeros, nodes.ones)
    if nodes.log_below is None:
        log_weighted, own_weights = log_own, np.ones(len(log_own))
    else:
        log_total = np.logaddexp(log_own, nodes.log_below)
        log_weighted, own_weights = log_total - math.log(2), np.exp(log_own - log_total)
    bit_counts = np.column_stack([nodes.zeros, nodes.ones])
    level = _LevelWeights(
        (bit_counts + 0.5) / (nodes.zeros + nodes.ones + 1)[:, None], own_weights
    )
    child_offsets = find_run_offsets(nodes.keys >> 8)
    sums = (
        np.add.reduceat(x, child_offsets[:-1])
        for x in (nodes.zeros, nodes.ones, log_weighted)
    )
    return (
        level,
        _Nodes(nodes.keys[child_offsets[:-1]] >> 8, *sums),
        get_parent_indices(child_offsets),
    )


def _iter_subtree_weights(
    table: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _Nodes, np.ndarray]]:
    """Traverse the subtrees bottom-up to depth 1, once for each of a byte's eight decisions.

    Yields each n-gram's bit, that bit's probability under its subtree, the partial aggregates for
    the depth-1 nodes, and the index of each n-gram's depth-1 ancestor.
    """
    ngrams = table["token"].to_numpy()
    counts = table["count"].to_numpy()
    byte, context = np.divmod(ngrams, 256**depth)
    for shift in reversed(range(8)):
        decision, bits = np.divmod((256 + byte) >> shift, 2)
        keys, node_ids = np.unique(decision * 256**depth + context, return_inverse=True)
        bit_counts = np.bincount(2 * node_ids + bits, counts, 2 * len(keys)).astype(
            np.int64
        )
        nodes = _Nodes(keys, bit_counts[::2], bit_counts[1::2], None)
        probabilities = 0.0
        for _ in range(_SUBTREE_DEPTH, depth + 1):
            level, nodes, parent_ids = _compute_mixing_weights(nodes)
            probabilities = level.mix(node_ids, bits, probabilities)
            node_ids = parent_ids[node_ids]
        yield bits, probabilities, nodes, node_ids


def _compute_subtree_totals(table: pa.Table, depth: int) -> pa.Table:
    partial_totals = [
        pa.table(nodes._asdict())
        for _, _, nodes, _ in _iter_subtree_weights(table, depth)
    ]
    return pa.concat_tables(partial_totals)


def _compute_top_levels(totals: pa.Table) -> list[tuple[np.ndarray, _LevelWeights]]:
    """Return the keys and weights at depths 1 and 0. ``totals`` has at most 255 * 256 rows."""
    totals = totals.sort_by("keys")
    nodes = _Nodes(*(totals[name].to_numpy() for name in _Nodes._fields))
    levels = []
    for _ in range(_SUBTREE_DEPTH):
        keys = nodes.keys
        level, nodes, _ = _compute_mixing_weights(nodes)
        levels.append((keys, level))
    return levels


def _compute_log_probabilities(
    table: pa.Table, depth: int, top_levels: list[tuple[np.ndarray, _LevelWeights]]
) -> pa.Table:
    scores = np.zeros(len(table))
    for bits, probabilities, nodes, node_ids in _iter_subtree_weights(table, depth):
        for height, (keys, level) in enumerate(top_levels):
            ancestor_ids = np.searchsorted(keys, nodes.keys >> 8 * height)
            probabilities = level.mix(ancestor_ids[node_ids], bits, probabilities)
        scores += np.log10(probabilities)
    return pa.table({"token": table["token"], "count": table["count"], "score": scores})
