"""A vectorized Aho-Corasick automaton over integer symbols, stored in flat arrays."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

ROOT = 0
# Sentinel for any symbol that does not appear in a pattern.
UNKNOWN = 0

_LANE_SYMBOLS = 64


class Automaton(NamedTuple):
    """Finds all pattern matches in a single pass, using 16 bytes per node.

    Nodes are numbered in breadth-first order, and `levels` holds the first node at each depth.
    `edges` packs each node's parent and symbol into one integer and is therefore sorted. `outputs`
    holds the nearest terminal node along each node's failure links, including the node itself.
    `first_steps` is the root's transition table; its last entry covers all higher symbols.
    """

    edges: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray
    levels: np.ndarray
    first_steps: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Return the automaton and terminal nodes for patterns `symbols[start:start + length]`."""
        capacity, levels = 1 + lengths.sum(), [ROOT, 1]
        if capacity > np.iinfo(np.int32).max:
            raise ValueError("The patterns are too long in all for one automaton")
        edges, failures, outputs = (
            np.zeros(capacity, dtype) for dtype in (np.int64, np.int32, np.int32)
        )
        root_transitions = np.zeros(symbols.max(initial=UNKNOWN) + 2, np.int32)
        end_nodes = np.zeros(len(starts), np.int64)

        def get_current_automaton() -> "Automaton":
            populated = slice(levels[-1])
            return cls(
                edges[populated],
                failures[populated],
                outputs[populated],
                np.array(levels),
                root_transitions,
            )

        for depth in range(lengths.max(initial=0)):
            active_patterns = np.flatnonzero(lengths > depth)
            edge_keys = (
                end_nodes[active_patterns] << 32
                | symbols[starts[active_patterns] + depth]
            )
            new_edges, inverse = np.unique(edge_keys, return_inverse=True)
            nodes = levels[-1] + np.arange(len(new_edges))
            edge_symbols = new_edges & 0xFFFFFFFF
            # Failure links point to shallower nodes, whose edges have already been built.
            edges[nodes], failures[nodes] = new_edges, get_current_automaton()._step(
                failures[new_edges >> 32], edge_symbols
            )
            outputs[nodes] = outputs[failures[nodes]]
            terminal_nodes = nodes[inverse[lengths[active_patterns] == depth + 1]]
            outputs[terminal_nodes], end_nodes[active_patterns] = (
                terminal_nodes,
                nodes[inverse],
            )
            if not depth:
                root_transitions[edge_symbols] = nodes
            levels.append(levels[-1] + len(new_edges))
        return get_current_automaton(), end_nodes

    def depths(self, nodes: np.ndarray) -> np.ndarray:
        """Return the depth of each node in the trie."""
        return np.searchsorted(self.levels, nodes, "right") - 1

    def scan(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and the pattern's terminal node for each match."""
        nodes = self.outputs[self._states(symbols)]
        positions = np.flatnonzero(nodes)
        matches = [(positions, nodes := nodes[positions])]
        while len(positions):
            suffix_nodes = self.outputs[self.failures[nodes]]
            positions = positions[suffix_nodes != ROOT]
            nodes = suffix_nodes[suffix_nodes != ROOT]
            matches.append((positions, nodes))
        return tuple(map(np.concatenate, zip(*matches)))

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol, scanning in parallel lanes. Lookback is bounded by
        the longest pattern, so overlapping lanes by that much gives each the correct initial state.
        """
        overlap = max(int(self.depths(len(self.edges) - 1)) - 1, 0)
        padded = np.pad(symbols, (overlap, _LANE_SYMBOLS), constant_values=UNKNOWN)
        lanes = sliding_window_view(padded, overlap + _LANE_SYMBOLS)[::_LANE_SYMBOLS]
        states = [np.full(len(lanes), ROOT, np.int32)]
        for step_symbols in np.ascontiguousarray(lanes.T):
            states.append(self._step(states[-1], step_symbols))
        return np.column_stack(states[1 + overlap :]).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self.first_steps.take(symbols, mode="clip")
        active_lanes = np.flatnonzero((symbols != UNKNOWN) & (states != ROOT))
        states = states[active_lanes]
        while len(active_lanes):
            edge_keys = states.astype(np.int64) << 32 | symbols[active_lanes]
            nodes = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[nodes] == edge_keys
            states = self.failures[states]
            next_states[active_lanes[has_edge]] = nodes[has_edge]
            needs_fallback = ~has_edge & (states != ROOT)
            active_lanes = active_lanes[needs_fallback]
            states = states[needs_fallback]
        return next_states
