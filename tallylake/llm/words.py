"""Cutting many texts into hashed words at once, for use inside tasks."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

# Which bytes belong to words. Every byte of a non-ASCII character does.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The golden ratio as a 64-bit fraction, and the two multipliers of the SplitMix64 finaliser.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of `range(start, start + count)` for each start and count."""
    bounds = lengths_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def _normalize_typography(data: bytes) -> bytes:
    """Blank typographic punctuation and lower Latin-1 capitals, leaving every offset as it is."""
    folded = np.frombuffer(data, np.uint8).copy()
    at = np.flatnonzero(folded >= 0xC2)
    lead, second = folded[at], folded[at + 1]
    folded[at[(lead == 0xC3) & (second <= 0x9E)] + 1] += 0x20
    for marks, width in (
        (at[lead == 0xC2], 2),
        (at[(lead == 0xE2) & (second == 0x80)], 3),
    ):
        folded[marks[:, None] + np.arange(width)] = ord(" ")
    return folded.tobytes()


class TokenizedTexts:
    """The words of some UTF-8 texts, with A-Z lowered, numbered through all of the texts.

    Text i has the words `bounds[i]` up to `bounds[i + 1]`. With `typography`, curly quotes, dashes
    and the like separate words too, and accented Latin capitals are lowered.
    """

    def __init__(self, texts: list[bytes], alphabet: bytes, typography: bool = False):
        self._raw = b" ".join([b"", *texts, b" " * 8])
        self._data = (
            _normalize_typography(self._raw.lower())
            if typography
            else self._raw.lower()
        )
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        inside = np.frombuffer(self._data.translate(alphabet), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self._starts = edges[0::2].copy()
        self._ends = edges[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time."""
        octets = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self._ends - self._starts
        heads = octets[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        owner = np.repeat(long, further)
        skipped = 8 * ranges(np.ones_like(long), further)
        tails = octets[self._starts[owner] + skipped]
        tails &= _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
        np.add.at(
            hashes, owner, mix64(tails + skipped.astype(np.uint64) * _MULTIPLIERS[0])
        )
        return hashes

    def window_hashes(self, width: int) -> np.ndarray:
        """A hash of the `width` words from each word on. Windows that leave a text mean nothing."""
        combined = self.hashes.copy()
        for step in range(1, width):
            combined *= _GOLDEN_RATIO_64
            combined[:-step] += self.hashes[step:]
        return mix64(combined)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and per-text bounds of all windows; a shorter text is one window."""
        per_text = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        bounds = lengths_to_offsets(per_text)
        firsts = ranges(self.bounds[:-1], per_text)
        hashes = self.window_hashes(width)[firsts]
        short = np.flatnonzero((self.counts > 0) & (self.counts < width))
        combined = np.zeros(len(short), np.uint64)
        for step in range(width - 1):
            going = self.counts[short] > step
            next_words = self.hashes[self.bounds[short[going]] + step]
            combined[going] = combined[going] * _GOLDEN_RATIO_64 + next_words
        hashes[bounds[short]] = mix64(combined)
        return hashes, firsts, bounds

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct window hashes as sorted signed integers, and their bounds."""
        hashes, _, bounds = self.windows(width)
        shingles = hashes.view(np.int64)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            shingles[start:end].sort()
        first = np.ones(len(shingles) + 1, bool)
        first[1:-1] = shingles[1:] != shingles[:-1]
        first[bounds] = True
        kept = np.flatnonzero(first[:-1])
        return shingles[kept], np.searchsorted(kept, bounds)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The number of the text that each of the given words is in."""
        return np.searchsorted(self.bounds, words, side="right") - 1

    def spelled(self, first: int, end: int) -> list[bytes]:
        """The folded words from `first` up to `end`."""
        places = zip(
            self._starts[first:end].tolist(),
            self._ends[first:end].tolist(),
            strict=True,
        )
        return [self._data[start:stop] for start, stop in places]

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self._raw, np.int8) < -64)

    def span(self, text: int, first: int, last: int) -> tuple[int, int]:
        """From the start of word `first` to the end of word `last`, in code points of the text."""
        offsets = np.array(
            [self._text_starts[text], self._starts[first], self._ends[last]]
        )
        origin, start, end = (
            offsets - self._continuation_bytes.searchsorted(offsets)
        ).tolist()
        return start - origin, end - origin


class HashSet:
    """Sorted 64-bit hashes behind a bitmap that turns nearly all absent values away at once."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        self._shift = 64 - min(len(sorted_hashes).bit_length() + 6, 25)
        self._occupied = np.zeros(2 ** (64 - self._shift), bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the values that are in the set, and their first places in the set."""
        likely = np.flatnonzero(self._occupied[(values >> self._shift).view(np.int64)])
        entries = np.searchsorted(self._hashes, values[likely])
        found = (
            self._hashes[np.minimum(entries, len(self._hashes) - 1)] == values[likely]
        )
        return likely[found], entries[found]
