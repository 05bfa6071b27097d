"""SentencePiece n-best encoding of whole texts, and decoding.

A text's lattice is a chain of small lattices, roughly one per word. Each distinct span in a batch
is searched once, and a second search over those results ranks the segmentations of each text.
Neither encoding nor decoding requires a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.llm.arrays import (
    iter_bounded_slices,
    byte_lengths,
    flatten_list_array,
    interleave_arrays,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
)
from ledgerwing.llm.frames import apply_in_batches, with_struct_fields
from ledgerwing.llm.lattice import Lattices, iter_n_best_paths
from ledgerwing.llm.vocabulary import Vocabulary

_TEXT_BATCH_BYTES = 2_000_000
_SPAN_BATCH_BYTES = 100_000

_ENCODED_SCHEMA = """struct<
    piece_ids: array<int>,
    score: double,
    runners_up: array<struct<
        score: double, changes: array<struct<start: int, length: int, piece_ids: array<int>>>
    >>,
    round_trip: boolean
>"""


class _SpanCandidates(NamedTuple):
    """The n-best segmentations of each span: one row of scores and n consecutive id lists."""

    scores: np.ndarray
    ids: pa.ListArray


def encode(documents: DataFrame, vocabulary: Vocabulary, n_best: int = 3) -> DataFrame:
    """Add the best segmentation of ``text`` as ``piece_ids`` and ``score``, plus alternatives.

    ``runners_up`` lists up to ``n_best - 1`` alternatives by descending score, each as edits to the
    best one: replace ``length`` ids from the zero-based ``start`` with the edit's ``piece_ids``.
    ``round_trip`` is true if decoding the best one reproduces the text. Ties are deterministic.

    A null or empty text has no pieces, a score of 0 and no alternatives. Every input row is
    returned once, including duplicates. Control strings such as ``<s>`` are treated as plain text.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    text = F.coalesce("text", F.lit(""))
    encoded = apply_in_batches(
        lambda texts: _encode(texts, vocabulary, n_best),
        _ENCODED_SCHEMA,
        _TEXT_BATCH_BYTES,
        text,
    )
    return with_struct_fields(documents, encoded)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per segmentation from :func:`encode`, with its ``rank`` and full id list."""

    def apply_change(ids: Column, change: Column) -> Column:
        suffix = F.slice(ids, change["start"] + change["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, change["start"]), change["piece_ids"], suffix)

    def expand_alternative(alternative: Column, index: Column) -> Column:
        ids = F.aggregate(
            F.reverse(alternative["changes"]), F.col("piece_ids"), apply_change
        )
        rank = (index + 2).alias("rank")
        score = alternative["score"].alias("score")
        return F.struct(rank, ids.alias("piece_ids"), score)

    best = F.struct(F.lit(1).alias("rank"), "piece_ids", "score")
    segmentation = F.explode(
        F.array_prepend(F.transform("runners_up", expand_alternative), best)
    )
    return with_struct_fields(encoded, segmentation).drop("runners_up", "round_trip")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column.

    A null list decodes to an empty string, and control ids are skipped. A null or out-of-vocabulary
    id decodes to the model's unknown-token marker, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return encoded.withColumn(
        "text", F.make_valid_utf8(decode_ids("piece_ids").cast("string"))
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> pa.StructArray:
    spans, offsets = vocabulary.spans(texts)
    encoded_spans = pc.dictionary_encode(spans)
    span_indices = encoded_spans.indices.to_numpy()
    candidates = _segment_spans(encoded_spans.dictionary, vocabulary, n_best)
    ids, id_offsets = flatten_list_array(candidates.ids.take(span_indices * n_best))
    best_ids = to_list_array(ids, id_offsets[offsets])
    scores = reduce_lists(np.add, candidates.scores[span_indices, 0], offsets)
    alternatives = _find_alternative_segmentations(
        candidates, span_indices, offsets, id_offsets, scores
    )
    round_trip = pc.equal(vocabulary.decode(best_ids), texts.cast(pa.binary()))
    return pa.StructArray.from_arrays(
        [best_ids, scores, alternatives, round_trip],
        ["piece_ids", "score", "runners_up", "round_trip"],
    )


def _segment_spans(
    spans: pa.Array, vocabulary: Vocabulary, n_best: int
) -> _SpanCandidates:
    scores = [np.zeros((0, n_best))]
    ids = [pa.array([], pa.list_(pa.int32()))]
    for batch in iter_bounded_slices(byte_lengths(spans), _SPAN_BATCH_BYTES):
        lattices, piece_ids = vocabulary.lattices(spans[batch])
        ranked_paths = list(iter_n_best_paths(lattices, n_best))
        scores.append(np.column_stack([paths.scores for paths in ranked_paths]))
        ids_by_rank = [
            to_list_array(piece_ids[paths.edges].astype(np.int32), paths.offsets)
            for paths in ranked_paths
        ]
        ids.append(interleave_arrays(ids_by_rank))
    return _SpanCandidates(np.concatenate(scores), pa.concat_arrays(ids))


def _find_alternative_segmentations(
    candidates: _SpanCandidates,
    span_indices: np.ndarray,
    offsets: np.ndarray,
    id_offsets: np.ndarray,
    best_scores: np.ndarray,
) -> pa.ListArray:
    """Run an n-best search over each text's chain of spans, with one edge per span candidate."""
    n_best = candidates.scores.shape[1]
    score_deltas = candidates.scores - candidates.scores[:, :1]
    positions = _select_lowest_margin_spans(
        score_deltas[span_indices, min(1, n_best - 1)], offsets, n_best - 1
    )
    chain_offsets = np.searchsorted(positions, offsets)
    chain_idx, candidate_rank = np.nonzero(
        score_deltas[span_indices[positions]] > -np.inf
    )
    span_pos = positions[chain_idx]
    text_idx = get_parent_indices(chain_offsets)[chain_idx]
    lattices = Lattices(
        chain_offsets + np.arange(len(chain_offsets)),
        chain_idx + text_idx,
        chain_idx + text_idx + 1,
        score_deltas[span_indices[span_pos], candidate_rank],
    )
    changes = pa.StructArray.from_arrays(
        [
            (id_offsets[span_pos] - id_offsets[offsets[text_idx]]).astype(np.int32),
            (id_offsets[span_pos + 1] - id_offsets[span_pos]).astype(np.int32),
            candidates.ids.take(span_indices[span_pos] * n_best + candidate_rank),
        ],
        ["start", "length", "piece_ids"],
    )

    by_rank = []
    for paths in iter_n_best_paths(lattices, n_best):
        is_changed = candidate_rank[paths.edges] > 0
        path_changes = to_list_array(
            changes.take(paths.edges[is_changed]),
            lengths_to_offsets(is_changed)[paths.offsets],
        )
        scores = best_scores + paths.scores
        by_rank.append(
            pa.StructArray.from_arrays([scores, path_changes], ["score", "changes"])
        )
    ranked = interleave_arrays(by_rank)
    n_alternatives = (ranked.field("score").to_numpy() > -np.inf).reshape(
        -1, n_best
    ).sum(axis=1) - 1
    alternatives = ranked.take(
        concat_ranges(np.arange(len(best_scores)) * n_best + 1, n_alternatives)
    )
    return to_list_array(alternatives, lengths_to_offsets(n_alternatives))


def _select_lowest_margin_spans(
    score_deltas: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Select the ``count`` spans per text whose second-best candidate loses the least score.

    Changing any other span scores no better than changing one of these alone, so the other spans
    are not needed for the ``count`` next-best segmentations.
    """
    score_deltas = score_deltas.copy()
    selected = [np.zeros(0, np.int64)]
    for _ in range(count):
        max_deltas = reduce_lists(np.maximum, score_deltas, offsets)
        max_positions = np.flatnonzero(
            score_deltas == np.repeat(max_deltas, np.diff(offsets))
        )
        has_candidate = (max_deltas > -np.inf) & (np.diff(offsets) > 0)
        selected.append(
            max_positions[np.searchsorted(max_positions, offsets[:-1][has_candidate])]
        )
        score_deltas[selected[-1]] = -np.inf
    return np.sort(np.concatenate(selected))
