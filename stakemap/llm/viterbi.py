"""Segment strings into vocabulary pieces in a single pass per string.

At each byte, the automaton's output links enumerate every piece that ends there, longest first,
and each piece relaxes the best score for that position.

For a unigram model, this is the standard Viterbi algorithm. A BPE model's scores only define merge
priority, but its encoding is the unique path on which every pair of adjacent pieces re-encodes to
itself. For BPE, a piece may therefore relax a position only if it forms such a pair with the
previous piece. In both cases, the segmentation matches the one the model was trained with.
"""

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa

from stakemap.llm.aho_corasick import NO_MATCH, Automaton

_MAX_VECTORIZED_LENGTH = 256
_PAIR_HASH_SLOTS = 1_048_573


class Segmenter:
    """A Viterbi segmenter. Piece ids follow the order of ``scores``, which must include every byte.

    ``merges`` maps each piece of a BPE model to its priority, and is empty for a unigram model.
    """

    def __init__(self, scores: Mapping[bytes, float], merges: Mapping[str, float]):
        self._automaton = Automaton(list(scores))
        self._scores = np.array(list(scores.values()))
        self._sizes = np.array([len(piece) for piece in scores])
        self._merges = merges
        pieces_by_bytes = {piece.encode(): piece for piece in merges}
        self._merged_names = [*(pieces_by_bytes.get(piece, "") for piece in scores), ""]
        self._known_pairs = np.full(_PAIR_HASH_SLOTS, NO_MATCH)
        self._may_follow = lru_cache(2**15)(self._merges_leave_apart)

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return piece ids for each chunk of an unsliced large_binary array with no empty values."""
        offsets = np.frombuffer(chunks.buffers()[1], np.int64, len(chunks) + 1)
        content = np.frombuffer(chunks.buffers()[2], np.uint8, offsets[-1])
        # Pad each chunk with a leading slot that serves as the start node for its paths.
        content = np.insert(content, offsets[:-1], 0)
        padded_offsets = offsets + np.arange(len(offsets))
        starts = padded_offsets[:-1]
        sizes = np.diff(offsets)
        best_score = np.full(len(content), -np.inf)
        last_piece = np.full(len(content), NO_MATCH)
        best_score[starts] = 0

        is_long = sizes > _MAX_VECTORIZED_LENGTH
        self._relax_side_by_side(
            content, starts[~is_long], sizes[~is_long], best_score, last_piece
        )
        for span in map(slice, starts[is_long], padded_offsets[1:][is_long]):
            self._relax_alone(content[span], best_score[span], last_piece[span])

        on_path = np.zeros(len(content), bool)
        pos = starts + sizes
        while len(pos := pos[last_piece[pos] != NO_MATCH]):
            on_path[pos] = True
            pos = pos - self._sizes[last_piece[pos]]
        ends = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, padded_offsets).astype(np.int32), last_piece[ends]
        )

    def _relax_side_by_side(
        self, content, cursors, sizes, best_score, last_piece
    ) -> None:
        states = np.zeros(len(cursors), np.int32)
        ends = cursors + sizes
        while len(cursors):
            pos = cursors = cursors + 1
            states = self._automaton.step(states, content[cursors])
            pieces = self._automaton.longest[states]
            while len(pos):
                prev_pos = pos - self._sizes[pieces]
                scores = best_score[prev_pos] + self._scores[pieces]
                improved = (scores > best_score[pos]) & self._allowed(
                    last_piece[prev_pos], pieces
                )
                best_score[pos[improved]], last_piece[pos[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = self._automaton.shorter[pieces]
                pending = (pieces != NO_MATCH) & ~(improved & bool(self._merges))
                pos, pieces = pos[pending], pieces[pending]
            active = cursors < ends
            cursors = cursors[active]
            states = states[active]
            ends = ends[active]

    def _relax_alone(self, content, best_score, last_piece) -> None:
        """Run a scalar forward pass on one long chunk, where vectorization only adds overhead."""
        state = 0
        for pos, byte in enumerate(content[1:].tolist(), 1):
            state = self._automaton.step(state, byte)
            piece = self._automaton.longest.item(state)
            while piece != NO_MATCH:
                prev_pos = pos - self._sizes.item(piece)
                score = best_score.item(prev_pos) + self._scores.item(piece)
                if score > best_score.item(pos) and self._may_follow(
                    last_piece.item(prev_pos), piece
                ):
                    best_score[pos], last_piece[pos] = score, piece
                piece = self._automaton.shorter.item(piece)

    def _allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray | bool:
        """Check whether each right piece may follow its left piece, caching recent pairs."""
        if not self._merges:
            return True
        pairs = (left - NO_MATCH) * len(self._sizes) + right
        entries = self._known_pairs[pairs % _PAIR_HASH_SLOTS]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, first_idx, inverse = np.unique(
                pairs[misses], return_index=True, return_inverse=True
            )
            sides = (side[misses[first_idx]].tolist() for side in (left, right))
            new_entries = new_pairs << 1 | np.fromiter(
                map(self._may_follow, *sides), bool
            )
            self._known_pairs[new_pairs % _PAIR_HASH_SLOTS], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _merges_leave_apart(self, left_id: int, right_id: int) -> bool:
        """Check whether BPE-encoding the concatenation of two pieces yields the same pieces."""
        left = self._merged_names[left_id]
        right = self._merged_names[right_id]
        symbols = list(left + right)
        while candidates := [
            (-self._merges[pair], pos)
            for pos, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in self._merges
        ]:
            _, pos = min(candidates)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == [piece for piece in (left, right) if piece]
