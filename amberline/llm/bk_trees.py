"""BK-trees over 64-bit fingerprints, stored in flat arrays (Burkhard and Keller, CACM 1973).

Children are keyed by their Hamming distance to the parent. By the triangle inequality, a query at
distance d from a node can only match in child subtrees with keys from d - radius to d + radius.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from amberline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_VISIT_BATCH_SIZE = 1 << 15
# Entry k is the bitmask for child keys 1 through k.
_LOW_BIT_MASKS = np.array([(1 << k) - 1 for k in range(65)], np.uint64)


class Trees(NamedTuple):
    """One BK-tree per bucket, with nodes in breadth-first order so the roots come first.

    Bit k - 1 of a node's `child_keys` is set if it has a child at distance k. This bitmask is
    enough to locate the children because they are sorted by parent and key.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    child_keys: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "Trees":
        """Build all trees level by level. Fingerprints must be distinct within a bucket."""
        child_keys = np.zeros(len(buckets), np.uint64)
        pending = np.arange(len(buckets))
        slots = buckets
        levels = []
        n_inserted = 0
        while len(pending):
            # The first fingerprint in each slot becomes its node; the rest go into its subtree.
            _, first_indices, inverse = np.unique(
                slots, return_index=True, return_inverse=True
            )
            levels.append(pending[first_indices])
            keys = np.bitwise_count(
                fingerprints[pending] ^ fingerprints[levels[-1]][inverse]
            )
            pending = pending[keys > 0]
            parents = n_inserted + inverse[keys > 0]
            keys = keys[keys > 0]
            np.bitwise_or.at(child_keys, parents, np.uint64(1) << (keys - 1))
            slots = parents << 7 | keys
            n_inserted = n_inserted + len(first_indices)
        order = np.concatenate([pending, *levels])
        return cls(buckets[order], fingerprints[order], child_keys[:n_inserted])

    @property
    def n_roots(self) -> int:
        return len(self.buckets) - int(np.bitwise_count(self.child_keys).sum())

    def parents(self) -> np.ndarray:
        """Return the parent index of each node. A root is its own parent."""
        non_root_parents = offsets_to_row_indices(
            lengths_to_offsets(np.bitwise_count(self.child_keys))
        )
        return np.append(np.arange(self.n_roots), non_root_parents)

    def search(
        self,
        buckets: np.ndarray,
        fingerprints: np.ndarray,
        radius: int,
        should_visit: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, node) index pairs within `radius` in the same bucket.

        If given, `should_visit` prunes a node's subtree for a query by returning false for the pair.
        """
        root_buckets = self.buckets[: self.n_roots]
        child_offsets = len(root_buckets) + lengths_to_offsets(
            np.bitwise_count(self.child_keys)
        )
        queries = np.flatnonzero(np.isin(buckets, root_buckets))
        stack = [(queries, np.searchsorted(root_buckets, buckets[queries]))]
        while stack:
            queries, nodes = stack.pop()
            if should_visit:
                visit_mask = should_visit(queries, nodes)
                queries = queries[visit_mask]
                nodes = nodes[visit_mask]
            distances = np.bitwise_count(
                fingerprints[queries] ^ self.fingerprints[nodes]
            )
            yield queries[distances <= radius], nodes[distances <= radius]
            keys, distances = self.child_keys[nodes], distances.astype(np.int64)
            child_starts, child_ends = (
                np.bitwise_count(
                    keys & _LOW_BIT_MASKS.take(distances + delta, mode="clip")
                )
                for delta in (-radius - 1, radius)
            )
            queries = queries.repeat(child_ends - child_starts)
            nodes = concat_ranges(
                child_offsets[nodes] + child_starts, child_ends - child_starts
            )
            for start in range(0, len(nodes), _VISIT_BATCH_SIZE):
                stack.append(
                    (
                        queries[start:][:_VISIT_BATCH_SIZE],
                        nodes[start:][:_VISIT_BATCH_SIZE],
                    )
                )


def find_spanning_edges(
    trees: Trees, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges spanning the match graph's connected components, at most one per fingerprint.

    A query prunes any subtree that is already entirely in its component. This avoids an all-pairs
    comparison in large clusters of near-duplicates, where most pairs match.
    """
    vertices, vertex_ids = np.unique(
        np.append(fingerprints, trees.fingerprints), return_inverse=True
    )
    query_vertex_ids, node_vertex_ids = np.split(vertex_ids, [len(fingerprints)])
    component_ids = np.arange(len(vertices))
    parents = trees.parents()
    is_mixed = _flag_mixed_subtrees(parents, node_vertex_ids)

    def should_visit(queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return is_mixed[nodes] | (
            component_ids[query_vertex_ids[queries]]
            != component_ids[node_vertex_ids[nodes]]
        )

    for queries, nodes in trees.search(buckets, fingerprints, radius, should_visit):
        if _union_components(
            component_ids, query_vertex_ids[queries], node_vertex_ids[nodes]
        ):
            is_mixed = _flag_mixed_subtrees(parents, component_ids[node_vertex_ids])
    is_non_root = component_ids != np.arange(len(vertices))
    return vertices[component_ids[is_non_root]], vertices[is_non_root]


def _union_components(component_ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> bool:
    """Union each pair's components in place under the lowest ID; return whether any merged."""
    merged = False
    while (is_disjoint := component_ids[a] != component_ids[b]).any():
        a = component_ids[a[is_disjoint]]
        b = component_ids[b[is_disjoint]]
        merged = True
        np.minimum.at(component_ids, np.maximum(a, b), np.minimum(a, b))
        while ((compressed_ids := component_ids[component_ids]) != component_ids).any():
            component_ids[:] = compressed_ids
    return merged


def _flag_mixed_subtrees(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes whose subtree contains more than one distinct label."""
    is_mixed = np.zeros(len(parents), bool)
    nodes = parents[labels != labels[parents]]
    while len(nodes := nodes[~is_mixed[nodes]]):
        is_mixed[nodes] = True
        nodes = parents[nodes]
    return is_mixed
