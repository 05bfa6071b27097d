"""SentencePiece vocabulary, indexed for building tokenization lattices over UTF-8 bytes."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ledgerwing.llm.arrays import (
    from_byte_buffer,
    flatten_list_array,
    get_parent_indices,
    concat_ranges,
    to_byte_buffer,
)
from ledgerwing.llm.lattice import Lattices

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_BYTE_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by ID, with a byte-level trie for matching them.

    ``transitions[i]`` encodes the edge into trie node ``i + 1`` as ``256 * parent_node + byte``.
    ``node_pieces[i]`` is the ID of the piece that ends at that node, or -1 if there is none.
    """

    surfaces: pa.Array
    scores: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    prefix: bytes
    transitions: pa.Array
    node_pieces: np.ndarray
    joined_pairs: np.ndarray

    def spans(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into spans between adjacent bytes that never occur as a pair in any piece.

        Every lattice path passes through these boundaries, so spans can be tokenized independently.
        """
        data, offsets = to_byte_buffer(texts)
        if self.prefix:
            starts = offsets[:-1][np.diff(offsets) > 0]
            data = np.insert(data, starts, ord(self.prefix))
            offsets = offsets + np.searchsorted(starts, offsets)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined_pairs.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffer(data, boundaries), np.searchsorted(boundaries, offsets)

    def lattices(self, spans: pa.Array) -> tuple[Lattices, np.ndarray]:
        """Build lattices with one edge per piece match, and return them with each edge's piece ID.

        Characters without a single-character piece also get byte-fallback edges.
        """
        data, offsets = to_byte_buffer(spans)
        span_indices = get_parent_indices(offsets)
        remaining_bytes = offsets[1:][span_indices] - np.arange(len(data))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        matches = [np.zeros((3, 0), np.int64)]
        while len(starts):
            transition_indices = pc.index_in(
                pa.array(nodes << 8 | data[starts + length]), self.transitions
            )
            nodes = transition_indices.fill_null(-1).to_numpy().astype(np.int64) + 1
            length = length + 1
            piece_ids = np.where(nodes > 0, self.node_pieces[nodes - 1], -1)
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                np.stack(
                    [starts[matched], np.full(len(matched), length), piece_ids[matched]]
                )
            )
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            starts, nodes = starts[active], nodes[active]

        edges = np.hstack(matches)
        is_unknown = np.ones(len(data), bool)
        char_indices = np.flatnonzero(self.is_character[edges[2]])
        is_unknown[concat_ranges(edges[0, char_indices], edges[1, char_indices])] = (
            False
        )
        unknown = np.flatnonzero(is_unknown)
        fallback_edges = np.stack(
            [unknown, np.ones_like(unknown), self.byte_ids[data[unknown]]]
        )
        starts, lengths, piece_ids = np.hstack([edges, fallback_edges])
        sources = starts + span_indices[starts]
        node_offsets = offsets + np.arange(len(offsets))
        return (
            Lattices(node_offsets, sources, sources + lengths, self.scores[piece_ids]),
            piece_ids,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of piece IDs to bytes. Null or out-of-range IDs map to the unknown piece."""
        ids, offsets = flatten_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, self.unknown_id)
        data, piece_offsets = to_byte_buffer(self.surfaces.take(ids))
        texts = from_byte_buffer(data, piece_offsets[offsets])
        stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model must be lossless: it needs byte fallback and its normalizer must not rewrite text.
    Unigram scores are used unchanged. BPE models store merge ranks instead, which are converted to
    log probabilities using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=str(path))
    piece_strings = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
    round_trip_text = " A  ﬁ\t"
    if (
        model.unk_id() in byte_ids
        or model.decode(model.encode(round_trip_text)) != round_trip_text
    ):
        raise ValueError(
            f"{path} is not lossless: it lacks byte fallback or normalizes text"
        )

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        i: piece.replace(_SPACE_MARKER, " ").encode()
        for i, piece in enumerate(piece_strings)
        if not any(is_special(i) for is_special in special_checks)
    }
    special_pieces = {i: bytes([byte]) for byte, i in enumerate(byte_ids.tolist())}
    special_pieces[model.unk_id()] = model.decode([model.unk_id()]).encode()
    transitions, node_pieces, joined_pairs = _build_trie(pieces)
    return Vocabulary(
        surfaces=pa.array(
            [
                pieces.get(i) or special_pieces.get(i, b"")
                for i in range(len(piece_strings))
            ]
        ),
        scores=_compute_log_probabilities(model, list(pieces)),
        is_character=np.array([len(piece) == 1 for piece in piece_strings]),
        byte_ids=byte_ids,
        unknown_id=model.unk_id(),
        prefix=b" " if model.normalize("a").startswith(_SPACE_MARKER) else b"",
        transitions=transitions,
        node_pieces=node_pieces,
        joined_pairs=joined_pairs,
    )


def _compute_log_probabilities(
    model: SentencePieceProcessor, piece_ids: list[int]
) -> np.ndarray:
    piece_scores = np.array([model.get_score(i) for i in piece_ids])
    if (piece_scores == np.rint(piece_scores)).all():
        weights = 1 / np.arange(1, len(piece_ids) + 1)
        piece_scores = np.log(weights / weights.sum())
    scores = np.full(
        model.get_piece_size(), piece_scores.min() - _BYTE_FALLBACK_PENALTY
    )
    scores[piece_ids] = piece_scores
    return scores


def _build_trie(pieces: dict[int, bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the trie transitions, each node's piece ID and a mask of byte pairs within pieces."""
    nodes = {}
    piece_id_by_node = {}
    joined_pairs = np.zeros((256, 256), bool)
    for piece_id, piece in pieces.items():
        node = 0
        for byte in piece:
            node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
        piece_id_by_node[node] = piece_id
        for pair in zip(piece, piece[1:]):
            joined_pairs[pair] = True
    node_pieces = np.array([piece_id_by_node.get(node, -1) for node in nodes.values()])
    return pa.array(list(nodes), pa.int64()), node_pieces, joined_pairs.ravel()
