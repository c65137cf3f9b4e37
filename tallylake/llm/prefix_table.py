"""BPE encoding by dynamic programming over the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text yields the same two tokens. Of the tokens ending at a position, found with
an Aho-Corasick automaton, exactly one is therefore compatible with the last token of the preceding
prefix. The table stores that token for each position, and the ids are recovered by backtracking.
"""

import math
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np

from tallylake.llm.piece_model import NORMAL, PieceModel

NO_TOKEN = -1

# Below this many active segments, vectorized operations are slower than a plain loop.
_MIN_LANES = 24


class _VectorizedCache:
    """Applies a function of two small integers element-wise, using a fixed-size cache.

    Arguments must be in [-1, 2**21 - 2] and results in [0, 2**21 - 1], so an entry fits one int64.
    """

    _BITS, _SLOT_BITS = 21, 20

    def __init__(self, func: Callable[[int, int], int]):
        self.one = lru_cache(2**16)(func)
        self._entries = np.full(2**self._SLOT_BITS, -1, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> 64 - self._SLOT_BITS).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = 2**self._BITS - 1
        keys = (left << self._BITS) + right + (mask + 2)
        entries = self._entries[self._slots(keys)]
        misses = np.flatnonzero(entries >> self._BITS != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = map(
                self.one,
                ((new_keys >> self._BITS) - 1).tolist(),
                ((new_keys & mask) - 1).tolist(),
            )
            new_entries = (new_keys << self._BITS) + np.fromiter(
                results, np.int64, len(new_keys)
            )
            self._entries[self._slots(new_keys)], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & mask


class PrefixTable:
    """Encodes code points using a model's normal pieces."""

    def __init__(self, model: PieceModel):
        self._pieces = model.pieces
        self._scores = model.scores
        normal_ids = (
            piece_id for piece_id, kind in enumerate(model.kinds) if kind == NORMAL
        )
        self._ids = {model.pieces[piece_id]: piece_id for piece_id in normal_ids}
        # An automaton state is the longest suffix of the input so far that is a prefix of a piece.
        prefixes = (piece[:n] for piece in self._ids for n in range(len(piece) + 1))
        self._prefixes = list(dict.fromkeys(prefixes))
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self._longest = np.array(
            [self._longest_ending(prefix) for prefix in self._prefixes]
        )
        self._shorter = np.array(
            [self._longest_ending(piece[1:]) for piece in model.pieces]
        )
        self._lengths = np.array([*map(len, model.pieces), 1])
        bigrams = {pair for piece in self._ids for pair in pairwise(map(ord, piece))}
        self._may_join = _VectorizedCache(lambda left, right: (left, right) in bigrams)
        self._advance = _VectorizedCache(self._next_state)
        self._compatible = _VectorizedCache(self._stay_apart)
        self._history = cache(self._merge_history)

    def _longest_ending(self, text: str) -> int:
        while text and text not in self._ids:
            text = text[1:]
        return self._ids.get(text, NO_TOKEN)

    def _next_state(self, state: int, code_point: int) -> int:
        suffix = self._prefixes[state] + chr(code_point)
        while suffix not in self._states:
            suffix = suffix[1:]
        return self._states[suffix]

    def _merge_score(self, text: str) -> float:
        return self._scores[self._ids[text]] if text in self._ids else -math.inf

    def _merge_history(self, token: int) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) for each BPE merge step of a token."""
        parts, history = list(self._pieces[token]), []
        while True:
            scores = [
                self._merge_score(left + right) for left, right in pairwise(parts)
            ]
            best_score = max(scores, default=-math.inf)
            history.append((parts[0], parts[-1], best_score))
            if best_score == -math.inf:
                return history
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in order and check that no merge crosses their boundary.

        Ties go to the leftmost merge. `left` is NO_TOKEN at the start of a segment.
        """
        right_history = self._history(right)
        if right_history[-1][0] != self._pieces[right]:
            return False
        if left == NO_TOKEN:
            return True
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._merge_score(tail + head)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _fill_position(
        self, table: np.ndarray, positions: np.ndarray, states: np.ndarray, offset: int
    ):
        """Fill the table at one offset across many segments, trying the longest match first."""
        tokens = self._longest[states]
        while len(positions):
            lengths = self._lengths[tokens]
            prev_tokens = np.where(
                lengths > offset, NO_TOKEN, table[positions - lengths]
            )
            table[positions] = tokens
            incompatible = np.flatnonzero(self._compatible(prev_tokens, tokens) == 0)
            positions = positions[incompatible]
            tokens = self._shorter[tokens[incompatible]]

    def _fill_stretch(
        self, table: np.ndarray, text: np.ndarray, offset: int, state: int
    ):
        """Fill the table for one long segment from `offset` onwards, using a scalar loop."""
        for pos, code_point in enumerate(text[offset:].tolist(), offset):
            state = self._advance.one(state, code_point)
            token = self._longest.item(state)
            while True:
                prev_end = pos - self._lengths.item(token)
                if self._compatible.one(
                    table.item(prev_end) if prev_end >= 0 else NO_TOKEN, token
                ):
                    break
                token = self._shorter.item(token)
            table[pos] = token

    def encode(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their end positions for concatenated texts beginning at `starts`.

        Out-of-vocabulary characters map to NO_TOKEN. A token cannot span a character bigram that
        occurs in no piece, so the text splits into independent segments processed in lockstep.
        """
        is_boundary = np.ones(len(text) + 1, bool)
        is_boundary[1:-1] = self._may_join(text[:-1], text[1:]) == 0
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        table = np.full(len(text), NO_TOKEN)
        states = self._advance(np.zeros_like(segment_starts), text[segment_starts])
        table[segment_starts] = self._longest[states]
        lane_starts = segment_starts
        lane_sizes = sizes
        offset = 1
        while True:
            active = np.flatnonzero(lane_sizes > offset)
            lane_starts = lane_starts[active]
            lane_sizes = lane_sizes[active]
            states = states[active]
            if len(lane_starts) < _MIN_LANES:
                break
            states = self._advance(states, text[lane_starts + offset])
            self._fill_position(table, lane_starts + offset, states, offset)
            offset += 1
        for start, size, state in zip(
            lane_starts, lane_sizes, states.tolist(), strict=True
        ):
            segment = slice(start, start + size)
            self._fill_stretch(table[segment], text[segment], offset, state)
        ends = self._token_ends(table, segment_starts, boundaries[1:] - 1)
        return table[ends], ends

    def _token_ends(
        self, table: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return token end positions by backtracking from each segment's inclusive end."""
        is_end = np.zeros(len(table), bool)
        while len(ends) >= _MIN_LANES:
            is_end[ends] = True
            ends = ends - self._lengths[table[ends]]
            active = np.flatnonzero(ends >= starts)
            starts, ends = starts[active], ends[active]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            while end >= start:
                is_end[end] = True
                end -= self._lengths.item(table.item(end))
        return np.flatnonzero(is_end)
