"""A suffix array over the word tokens of one shard, with batched pattern search."""

import numpy as np

from stakemap.llm.batches import expand_ranges

# Sentinel that matches no token, including itself. Every token sequence starts and ends with it.
STOP_TOKEN = 0

_MAX_COMPARISONS_PER_BATCH = 2**20


class SuffixArray:
    """The positions of all tokens except ``STOP_TOKEN``, sorted by the suffix starting at each."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` that matches each ``patterns[start:start + length]``."""
        offsets = np.searchsorted(
            self.tokens[self.order], np.arange(patterns.max() + 2)
        )
        low = offsets[patterns[starts]]
        high = offsets[patterns[starts] + 1]
        active, depth = np.arange(len(starts)), 1
        while len(
            active := active[(low[active] < high[active]) & (depth < lengths[active])]
        ):
            targets = patterns[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
            depth += 1
        return low, high

    def maximal_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, start in ``patterns`` and length of each maximal exact match.

        ``lengths`` gives the minimum match length for each start. If a start follows a token other
        than ``STOP_TOKEN``, that token's position must also be in ``starts``.
        """
        low, high = self.search(patterns, starts, lengths)
        matched = np.flatnonzero(low < high)
        match_idx, positions = self._occurrences_not_after(
            low[matched], high[matched], patterns[starts[matched] - 1]
        )
        starts = starts[matched[match_idx]]
        lengths = lengths[matched[match_idx]]
        return positions, starts, self._extended(positions, patterns, starts, lengths)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ):
        """Find the first index in each range whose token at ``depth`` is at least the target."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    def _occurrences_not_after(
        self, low: np.ndarray, high: np.ndarray, prev_tokens: np.ndarray
    ):
        """Return the left-maximal occurrences in each range: those not after its previous token.

        The others are skipped without being enumerated. Otherwise, a run of one repeated word in
        both texts would cost the product of the two run lengths.
        """
        ranges, inverse = np.unique(
            np.column_stack([low, high]), axis=0, return_inverse=True
        )
        range_ids, suffix_idx = expand_ranges(ranges[:, 0], ranges[:, 1])
        positions = self.order[suffix_idx]
        keys = (range_ids << 32) + self.tokens[positions - 1]
        sort_idx = np.argsort(keys)

        base = inverse.ravel() << 32
        bounds = [
            base,
            base + prev_tokens,
            base + prev_tokens + (prev_tokens != STOP_TOKEN),
            base + 2**32,
        ]
        start, skip_start, skip_end, end = np.searchsorted(keys[sort_idx], bounds)
        subrange_ids, selected = expand_ranges(
            np.r_[start, skip_end], np.r_[skip_start, end]
        )
        return subrange_ids % max(len(low), 1), positions[sort_idx[selected]]

    def _extended(
        self,
        positions: np.ndarray,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the full length of each match by comparing progressively larger windows."""
        active, step = np.arange(len(lengths)), 4
        while len(active):
            step = min(2 * step, _MAX_COMPARISONS_PER_BATCH // len(active) + 1)
            offsets = lengths[active, None] + np.arange(step)
            expected = patterns.take(starts[active, None] + offsets, mode="clip")
            actual = self.tokens.take(positions[active, None] + offsets, mode="clip")
            is_match = (expected == actual) & (expected != STOP_TOKEN)
            num_matched = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
            lengths[active] += num_matched
            active = active[num_matched == step]
        return lengths


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(tokens)
    order = np.flatnonzero(tokens != STOP_TOKEN)
    # Each sentinel keeps a unique rank below all words, so ties never extend past a sentinel.
    rank = np.arange(size)
    tied = np.arange(len(order))
    keys = tokens[order]
    prefix_length = 1
    while len(tied):
        sort_idx = np.argsort(keys)
        keys = keys[sort_idx]
        suffixes = order[tied[sort_idx]]
        order[tied] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffixes] = size + np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * (2 * size) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
