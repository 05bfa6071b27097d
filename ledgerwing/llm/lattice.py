"""Batched n-best path search over lattices, using forward Viterbi followed by backward A*.

A backward hypothesis is a partial path from some node to the end. Its priority is its own score
plus that node's Viterbi score, which is an exact heuristic for the best completion. The top
hypothesis therefore stays on top while it follows the Viterbi backpointers, and can be extended to
the start without being requeued. Alternative incoming edges along the way are added to the agenda
as new hypotheses.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerwing.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)


class Lattices(NamedTuple):
    """A batch of lattices. Lattice ``i`` runs from node ``offsets[i]`` to ``offsets[i + 1] - 1``.

    Each edge connects a reachable node to a later node. A path's score is the sum of its edge scores.
    """

    offsets: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    scores: np.ndarray


class Paths(NamedTuple):
    """One path per lattice, as ordered edge indices. The score is -inf if no path exists."""

    scores: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray


def iter_n_best_paths(lattices: Lattices, n: int) -> Iterator[Paths]:
    """Yield the ``n`` best paths of every lattice in rank order. Ties favor earlier edges."""
    offsets, sources, targets, _ = lattices
    node_to_lattice = get_parent_indices(offsets)
    node_positions = concat_ranges(0, np.diff(offsets))
    forward_scores = _viterbi(lattices, node_positions)
    sidetrack_costs = forward_scores[targets] - (
        forward_scores[sources] + lattices.scores
    )
    backpointers = _first_match_per_group(
        targets, sidetrack_costs == 0, len(forward_scores)
    )

    def backtrack(in_edges: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """Fill ``in_edges`` by following backpointers from ``heads``; return the edges not taken."""
        is_visited = np.zeros(len(forward_scores), bool)
        while len(heads := heads[node_positions[heads] > 0]):
            is_visited[heads], in_edges[heads] = True, backpointers[heads]
            heads = sources[in_edges[heads]]
        candidates = np.flatnonzero(is_visited[targets])
        return candidates[in_edges[targets[candidates]] != candidates]

    # path_edges[rank, node] is the edge through which the path of that rank enters the node.
    path_edges = np.full((n, len(forward_scores)), -1)
    heads = offsets[1:] - 1
    path_scores = forward_scores[heads]
    # Each hypothesis is an edge followed by the suffix of a previously found parent path.
    priorities = np.zeros(0)
    edges = np.zeros(0, np.int64)
    parents = np.zeros(0, np.int64)
    for rank in range(n):
        sidetracks = backtrack(path_edges[rank], heads)
        path_nodes = np.flatnonzero(path_edges[rank] >= 0)
        yield Paths(
            path_scores,
            path_edges[rank, path_nodes],
            np.searchsorted(path_nodes, offsets),
        )
        if rank + 1 == n:
            return
        priorities = np.append(
            priorities,
            path_scores[node_to_lattice[targets[sidetracks]]]
            - sidetrack_costs[sidetracks],
        )
        edges = np.append(edges, sidetracks)
        parents = np.append(parents, np.full(len(sidetracks), rank))

        lattice_ids = node_to_lattice[targets[edges]]
        path_scores = np.full(len(path_scores), -np.inf)
        np.maximum.at(path_scores, lattice_ids, priorities)
        popped = _first_match_per_group(
            lattice_ids, priorities == path_scores[lattice_ids], len(path_scores)
        )[path_scores > -np.inf]
        priorities[popped] = -np.inf
        merge_nodes, heads = targets[edges[popped]], sources[edges[popped]]
        suffix_lengths = offsets[lattice_ids[popped] + 1] - merge_nodes
        suffix_nodes = concat_ranges(merge_nodes, suffix_lengths)
        path_edges[rank + 1, suffix_nodes] = path_edges[
            np.repeat(parents[popped], suffix_lengths), suffix_nodes
        ]
        path_edges[rank + 1, merge_nodes] = edges[popped]


def _viterbi(lattices: Lattices, node_positions: np.ndarray) -> np.ndarray:
    """Return the best score from the start to each node, processing all lattices in lockstep."""
    steps = node_positions.astype(np.min_scalar_type(node_positions.max(initial=0)))[
        lattices.targets
    ]
    order = np.argsort(steps, kind="stable")
    sources, targets, scores = (values[order] for values in lattices[1:])
    forward_scores = np.where(node_positions == 0, 0.0, -np.inf)
    bounds = find_run_offsets(steps[order]).tolist()
    for step in map(slice, bounds, bounds[1:]):
        np.maximum.at(
            forward_scores, targets[step], forward_scores[sources[step]] + scores[step]
        )
    return forward_scores


def _first_match_per_group(
    group_ids: np.ndarray, mask: np.ndarray, n_groups: int
) -> np.ndarray:
    first_indices = np.full(n_groups, len(group_ids))
    match_indices = np.flatnonzero(mask)
    np.minimum.at(first_indices, group_ids[match_indices], match_indices)
    return first_indices
