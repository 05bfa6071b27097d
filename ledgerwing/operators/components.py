"""Connected components of a graph with integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.operators.joins import join_summary
from ledgerwing.sources.scratch import materialize

LINKS_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node ID in its ``component``.

    ``edges`` must have two non-null bigint columns. Uses the alternating star contraction of
    Kiveris et al. (2014), with the small-star step extended to contract a whole chunk of edges
    at once. The number of iterations is logarithmic, rather than linear, in the path length.
    """
    links = materialize(edges.toDF("node", "parent"), "component-edges")
    # Coalesce into full chunks so that more edges are contracted before the first shuffle.
    coalesced = links.coalesce(links.count() // LINKS_PER_CHUNK + 1)
    links = materialize(_contract_edges_locally(coalesced), "component-links")
    while not _is_forest_of_stars(links):
        min_parents = (
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        reparented = join_summary(links, min_parents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        # Contract before the shuffle too, which reduces a high-degree node to one edge per chunk.
        by_node = (
            _contract_edges_locally(reparented)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        links = materialize(_contract_edges_locally(by_node), "component-links")
    roots = links.select(F.col("parent").alias("node"), "parent").distinct()
    return links.union(roots).withColumnRenamed("parent", "component")


def _contract_edges_locally(edges: DataFrame) -> DataFrame:
    """Link each node directly to the smallest node connected to it within a chunk of edges.

    The last node of a chunk is carried over to the next, which may contain more of its edges.
    """
    chunk_size = LINKS_PER_CHUNK

    def link_to_roots(pairs: np.ndarray) -> np.ndarray:
        nodes, endpoints = np.unique(pairs, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        return np.stack([nodes, nodes[root]])[:, nodes[root] != nodes]

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(pairs.shape[1] for pairs in buffer) >= chunk_size:
                contracted = link_to_roots(np.hstack(buffer))
                is_last_node = contracted[0] == buffer[-1][0, -1]
                yield pa.record_batch(
                    list(contracted[:, ~is_last_node]), ["node", "parent"]
                )
                buffer = [contracted[:, is_last_node]]
        if buffer:
            yield pa.record_batch(
                list(link_to_roots(np.hstack(buffer))), ["node", "parent"]
            )

    return edges.mapInArrow(contract_partition, "node long, parent long")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles = edges.select(F.posexplode(F.array("node", "parent")).alias("role", "id"))
    is_unresolved = (F.min("role") == 0) & (F.count("*") > 1)
    return (
        roles.groupBy("id")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
