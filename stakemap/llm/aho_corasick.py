"""An array-backed Aho-Corasick automaton for vectorized matching across many strings."""

from collections.abc import Sequence

import numpy as np

NO_MATCH = -1


class Automaton:
    """Multi-pattern matcher that finds the patterns ending at each byte.

    ``longest`` maps each state to its longest match, and ``shorter`` is the output link from a
    pattern to the next-longest pattern that is its suffix. Each byte is consumed as two nibbles to
    keep the transition table narrow.
    """

    def __init__(self, patterns: Sequence[bytes]):
        pattern_bytes = np.frombuffer(b"".join(patterns), np.uint8)
        symbols = np.column_stack(_split_nibbles(pattern_bytes)).ravel()
        lengths = 2 * np.array([len(pattern) for pattern in patterns])
        offsets = np.cumsum(lengths) - lengths
        pattern_states = np.zeros(len(patterns), np.int64)

        self._moves = np.zeros((len(symbols) + 1, 32), np.int32)
        self.longest = np.full(len(symbols) + 1, NO_MATCH)
        self.shorter = np.full(len(patterns), NO_MATCH)
        failure_links = np.zeros(len(symbols) + 1, np.int32)
        num_states = 1
        for depth in range(lengths.max()):
            is_active = lengths > depth
            completed_ids = np.flatnonzero(lengths == depth + 1)
            edges = pattern_states[is_active] * 32 + symbols[offsets[is_active] + depth]
            unique_edges, edge_indices = np.unique(edges, return_inverse=True)
            (parents, edge_symbols), states = np.divmod(
                unique_edges, 32
            ), num_states + np.arange(len(unique_edges))
            pattern_states[is_active], num_states = states[
                edge_indices
            ], num_states + len(states)

            failure_links[states] = self._moves[failure_links[parents], edge_symbols]
            self._moves[parents, edge_symbols] = states
            self._moves[states] = self._moves[failure_links[states]]
            self.longest[states] = self.longest[failure_links[states]]
            self.shorter[completed_ids] = self.longest[pattern_states[completed_ids]]
            self.longest[pattern_states[completed_ids]] = completed_ids
        self._moves = self._moves[:num_states].copy()

    def step(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        """Return the next states after consuming one byte each. Every string starts in state 0."""
        high, low = _split_nibbles(input_bytes)
        return self._moves[self._moves[states, high], low]


def _split_nibbles(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data >> 4, data & 15 | 16
