"""K2-treap: a sparse weight matrix stored as a compressed quadtree with a maximum at each node.

Each node stores the maximum-weight point of its submatrix, which is then removed, and has a child
for every quadrant that is still non-empty (Brisaboa et al., SPIRE 2014). Nodes are numbered in level
order, so four bits per node encode the topology. A point's coordinates are stored relative to its
node, and its weight as a delta from the parent's rank among the distinct weights.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from amberline.llm import bundles
from amberline.llm.arrays import lengths_to_offsets

# Fraction and minimum number of each query's ranges to expand per search iteration.
_OPENED_SHARE, _OPENED_AT_LEAST = 1 / 3, 8


class K2Treap(NamedTuple):
    """Array representation of a K2-treap.

    `weights` holds the distinct weights in ascending order; the other arrays have one item per node.
    Bit `2 * lower + right` of `quadrants` is set if that quadrant has a child node.
    """

    height: int
    weights: np.ndarray
    quadrants: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    drops: np.ndarray

    @classmethod
    def build(
        cls, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> "K2Treap":
        """Build a treap from one or more points. Coordinates must be unique."""
        height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
        distinct_weights = np.unique(weights)
        morton_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(morton_codes)
        # Each key packs the weight rank (high bits) and the point index, which also breaks ties.
        morton_codes = morton_codes[order]
        keys = np.searchsorted(distinct_weights, weights)[order] << 32 | order
        levels = []
        parents = np.zeros(1, np.int64)
        parent_ranks = np.array([len(distinct_weights) - 1])
        for shift in range(height, -1, -1):
            prefixes = morton_codes >> 2 * shift
            starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
            nodes = prefixes[starts]
            max_keys = np.maximum.reduceat(keys, starts)
            ranks = max_keys >> 32
            points = max_keys & 0xFFFFFFFF
            coord_mask = (1 << shift) - 1
            parent_idx = np.searchsorted(parents, nodes >> 2)
            quadrants = np.bincount(parent_idx, 1 << (nodes & 3), len(parents)).astype(
                np.uint8
            )
            coords = (rows[points] & coord_mask, columns[points] & coord_mask)
            levels.append((quadrants, *coords, parent_ranks[parent_idx] - ranks))
            is_remaining = keys != max_keys.repeat(np.diff(starts, append=len(keys)))
            morton_codes = morton_codes[is_remaining]
            keys = keys[is_remaining]
            parents = nodes
            parent_ranks = ranks
        quadrants, *node_arrays = map(np.concatenate, zip(*levels))
        # Each level produced its parents' quadrant masks, so realign them by one level.
        quadrants = np.pad(quadrants[1:], (0, len(parents)))
        downcast_arrays = (
            array.astype(np.min_scalar_type(array.max())) for array in node_arrays
        )
        return cls(height, distinct_weights, quadrants, *downcast_arrays)

    def to_bytes(self) -> bytes:
        arrays = self._replace(height=np.array([self.height]))._asdict()
        return bundles.serialize_arrays(arrays, "zstd").to_pybytes()

    @classmethod
    def from_bytes(cls, content: bytes | pa.Buffer) -> "K2Treap":
        treap = cls(
            **{
                name: a.to_numpy()
                for name, a in bundles.deserialize_arrays(content).items()
            }
        )
        return treap._replace(height=int(treap.height[0]))


class TopK:
    """Running top-k per query, by descending score, then ascending label. Empty slots score 0."""

    def __init__(self, n_queries: int, places: int) -> None:
        self.scores = np.zeros((n_queries, places), np.int64)
        self.labels = np.full((n_queries, places), np.iinfo(np.int64).min)

    def would_admit(
        self, query: np.ndarray, score: np.ndarray, label: np.ndarray
    ) -> np.ndarray:
        threshold = self.scores[query, -1]
        return (score > threshold) | (
            (score == threshold) & (label < self.labels[query, -1])
        )

    def offer(self, query: np.ndarray, score: np.ndarray, label: np.ndarray) -> None:
        affected_queries = np.unique(query)
        k = self.scores.shape[1]
        query = np.append(affected_queries.repeat(k), query)
        score = np.append(self.scores[affected_queries], score)
        label = np.append(self.labels[affected_queries], label)
        order = np.lexsort((label, -score, query))
        top_idx = order[
            np.searchsorted(query[order], affected_queries)[:, None] + np.arange(k)
        ]
        self.scores[affected_queries], self.labels[affected_queries] = (
            score[top_idx],
            label[top_idx],
        )


class QueryTerms(NamedTuple):
    """Query terms as matrix rows. A query sums its rows, each multiplied by its factor."""

    query: np.ndarray
    row: np.ndarray
    factor: np.ndarray


class _Ranges(NamedTuple):
    """Ranges of `2 ** shift` columns from `first`, with an upper `bound` on scores for `query`."""

    query: np.ndarray
    first: np.ndarray
    shift: np.ndarray
    bound: np.ndarray


class _TermCursors(NamedTuple):
    """Each term's tree position within a range, and the rank of its maximum possible weight.

    `at` is a node intersecting the term's row, or `~column` for a point of that row stored in an
    ancestor.
    """

    range: np.ndarray
    term: np.ndarray
    at: np.ndarray
    rank: np.ndarray


class Search:
    """Top-k search over weighted column sums. `labels` identifies the columns and must ascend."""

    def __init__(self, treap: K2Treap, labels: np.ndarray) -> None:
        self._treap, self._labels = treap, labels
        self._first_children = (
            lengths_to_offsets(np.bitwise_count(treap.quadrants)) + 1
        ).astype(np.int32)

    def improve(self, top_k: TopK, terms: QueryTerms) -> None:
        """Update `top_k` with every column that can still qualify, using branch and bound.

        A query's term cursors descend together through column ranges. Ranges with the highest upper
        bounds are split first, and those that can't reach the top k are pruned. All queries advance
        in lockstep, so each iteration is vectorized over large arrays.
        """
        queries, range_idx = np.unique(terms.query, return_inverse=True)
        zeros = np.zeros(len(queries), np.int32)
        roots = np.zeros(len(range_idx), np.int32)
        term_idx = np.arange(len(range_idx), dtype=np.int32)
        cursors = _TermCursors(
            range_idx.astype(np.int32),
            term_idx,
            roots,
            roots + len(self._treap.weights) - 1,
        )
        bounds = self._bounds(cursors, terms, len(queries))
        ranges = _Ranges(queries, zeros, zeros + self._treap.height, bounds)
        while len(ranges.query):
            labels = self._labels.take(ranges.first, mode="clip")
            is_candidate = top_k.would_admit(ranges.query, ranges.bound, labels)
            # In a single-column range every cursor is at a point, so the bound is the exact score.
            is_hit = is_candidate & (ranges.shift == 0)
            top_k.offer(ranges.query[is_hit], ranges.bound[is_hit], labels[is_hit])
            is_open = is_candidate & ~is_hit
            is_best = _flag_best_ranges(ranges, is_open)
            halves = self._halve(*_filter_frontier(ranges, cursors, is_best), terms)
            ranges, cursors = _concat_frontiers(
                _filter_frontier(ranges, cursors, is_open & ~is_best), halves
            )

    def _halve(
        self, ranges: _Ranges, cursors: _TermCursors, terms: QueryTerms
    ) -> tuple[_Ranges, _TermCursors]:
        treap = self._treap
        nodes = _take(cursors, cursors.at >= 0)
        row = terms.row[nodes.term]
        shift = ranges.shift[nodes.range]
        matches = _take(nodes, treap.rows[nodes.at] == row & (1 << shift) - 1)
        matches = matches._replace(
            at=~(ranges.first[matches.range] + treap.columns[matches.at])
        )
        points = _concatenate(_take(cursors, cursors.at < 0), matches)
        half = ~points.at >> ranges.shift[points.range] - 1 & 1
        parts = [points._replace(range=2 * points.range + half)]

        quadrants = treap.quadrants[nodes.at]
        left_bit = (2 * (row >> shift - 1 & 1)).astype(np.uint8)
        children = self._first_children[nodes.at] + np.bitwise_count(
            quadrants & (1 << left_bit) - 1
        )
        for half in (0, 1):
            has_child = (quadrants >> left_bit + half & 1).view(bool)
            child_cursors = _take(nodes._replace(at=children), has_child)
            rank = (child_cursors.rank - treap.drops[child_cursors.at]).astype(np.int32)
            parts.append(
                child_cursors._replace(range=2 * child_cursors.range + half, rank=rank)
            )
            children = children + has_child

        cursors = _concatenate(*parts)
        shift = ranges.shift - 1
        starts = np.column_stack([ranges.first, ranges.first + (1 << shift)]).ravel()
        bounds = self._bounds(cursors, terms, len(starts))
        return _Ranges(ranges.query.repeat(2), starts, shift.repeat(2), bounds), cursors

    def _bounds(
        self, cursors: _TermCursors, terms: QueryTerms, n_ranges: int
    ) -> np.ndarray:
        bounds = np.zeros(n_ranges, np.int64)
        np.add.at(
            bounds,
            cursors.range,
            terms.factor[cursors.term] * self._treap.weights[cursors.rank],
        )
        return bounds


def _flag_best_ranges(ranges: _Ranges, is_open: np.ndarray) -> np.ndarray:
    order = np.flatnonzero(is_open)
    order = order[np.lexsort((-ranges.bound[order], ranges.query[order]))]
    starts = np.flatnonzero(np.diff(ranges.query[order], prepend=-1))
    counts = np.diff(starts, append=len(order))
    ends = starts + np.maximum(counts * _OPENED_SHARE, _OPENED_AT_LEAST)
    is_best = np.zeros(len(is_open), bool)
    is_best[order] = np.arange(len(order)) < ends.repeat(counts)
    return is_best


def _filter_frontier(
    ranges: _Ranges, cursors: _TermCursors, mask: np.ndarray
) -> tuple[_Ranges, _TermCursors]:
    new_indices = np.cumsum(mask, dtype=np.int32) - 1
    cursors = _take(cursors, mask[cursors.range])
    return _take(ranges, mask), cursors._replace(range=new_indices[cursors.range])


def _concat_frontiers(
    left: tuple[_Ranges, _TermCursors], right: tuple[_Ranges, _TermCursors]
) -> tuple[_Ranges, _TermCursors]:
    (left_ranges, left_cursors), (right_ranges, right_cursors) = left, right
    right_cursors = right_cursors._replace(
        range=right_cursors.range + len(left_ranges.query)
    )
    return _concatenate(left_ranges, right_ranges), _concatenate(
        left_cursors, right_cursors
    )


def _take[T: tuple](records: T, mask: np.ndarray) -> T:
    indices = np.flatnonzero(mask)
    return type(records)(*(field[indices] for field in records))


def _concatenate[T: tuple](*parts: T) -> T:
    return type(parts[0])(*map(np.concatenate, zip(*parts)))


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Interleave the bits of each value with zeros, for Morton (Z-order) encoding."""
    table = np.zeros(1, np.int64)
    for bit in range(int(values.max()).bit_length()):
        table = np.append(table, table | 1 << 2 * bit)
    return table[values]
