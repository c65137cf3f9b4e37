"""Detect licence texts and notices in documents using patience alignment against templates.

The alignment tolerates substituted names, different line breaks, comment markers and missing
sentences, and reports the fraction of each template that matched. A word-count prefilter skips
windows that cannot reach the required coverage, so few alignments run and no match is lost.
"""

import tomllib
from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallylake.llm.batches import Fields, apply_text_udf
from tallylake.llm.expressions import with_struct_fields
from tallylake.llm.words import ALPHANUMERIC, HashSet, TokenizedTexts

_MIN_SLACK = 4
_SCHEMA = (
    "licenses array<struct<license: string, coverage: double, start: int, end: int>>"
)


class LicenseTemplate(NamedTuple):
    """One variant of a licence text. A match must align all of the `required` words.

    If `rest` is set, `text` is only a prefix. A prefix match is extended as far as possible into
    `rest`, and coverage is computed over both parts combined.
    """

    license: str
    text: str
    required: str = ""
    rest: str = ""


def standard_templates() -> list[LicenseTemplate]:
    """Load the full texts, prefixes and short notices of common software and content licences.

    AGPL-3.0 and the CC BY family are detected by their notices only, not by their legal texts.
    """
    catalogue, bodies = (
        tomllib.loads(Path(__file__).with_name(name).read_text("utf-8"))
        for name in ("licenses.toml", "license_bodies.toml")
    )
    base = [
        LicenseTemplate(**entry) for entry in catalogue["template"] + bodies["template"]
    ]
    full = [
        LicenseTemplate(t.license, f"{t.text}\n{t.rest}", t.required)
        for t in base
        if t.rest
    ]
    notices = [
        LicenseTemplate(
            license_id, f"under the {name}", name.lower().replace("version", "")
        )
        for license_id, names in catalogue["names"].items()
        for name in names
    ]
    return base + full + notices


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    tops, top_pairs, predecessors = [], [], {}
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        predecessors[pair] = top_pairs[pile - 1] if pile else None
        tops[pile : pile + 1], top_pairs[pile : pile + 1] = [pair[1]], [pair]
    subsequence = top_pairs[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return index pairs for words unique in both sequences, or else for the rarest shared word."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    positions = {
        word: j
        for j, word in enumerate(template)
        if template_counts[word] == text_counts[word] == 1
    }
    if positions:
        return [
            (i, positions[word]) for i, word in enumerate(text) if word in positions
        ]
    shared = [word for word in template_counts if word in text_counts]
    rarest = sorted(shared, key=lambda word: text_counts[word] * template_counts[word])[
        :1
    ]
    return [(text.index(word), template.index(word)) for word in rarest]


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the (text, template) index pairs of matching words, increasing in both sequences.

    The longest increasing subsequence of anchors is aligned first. The process then repeats within
    each gap between anchors, where previously ambiguous words may be unique. Matching words
    adjacent to an aligned pair are aligned immediately.
    """
    aligned = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, low, high = gaps.pop()
        while start and start < end and low < high and text[start] == template[low]:
            aligned.append((start, low))
            start, low = start + 1, low + 1
        while (
            start < end < len(text)
            and low < high
            and text[end - 1] == template[high - 1]
        ):
            end, high = end - 1, high - 1
            aligned.append((end, high))
        if start < end and low < high:
            offsets = _longest_increasing_subsequence(
                _find_anchors(text[start:end], template[low:high])
            )
            if anchors := [(start + i, low + j) for i, j in offsets]:
                aligned += anchors
                boundaries = pairwise([(start - 1, low - 1), *anchors, (end, high)])
                gaps += [(a + 1, c, b + 1, d) for (a, b), (c, d) in boundaries]
    return sorted(aligned)


class _Match(NamedTuple):
    """A match scored by `merit`: aligned words minus a small penalty per missing or extra word."""

    merit: float
    coverage: float
    license: str
    first: int
    last: int


class _LicenseScanner:
    """Matches texts against templates stored as shared-vocabulary word ids and word counts."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._licenses = [template.license for template in templates]
        texts = [t.text for t in templates] + [t.rest for t in templates]
        words = TokenizedTexts(
            [text.encode() for text in texts], ALPHANUMERIC, typography=True
        )
        lengths = words.counts[: len(templates)]
        if not lengths.all():
            raise ValueError("every template needs words")
        vocabulary, word_ids = np.unique(words.hashes, return_inverse=True)
        self._vocabulary = HashSet(vocabulary)
        self._size = len(vocabulary)
        sequences = [
            word_ids[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._wordings = sequences[: len(templates)]
        self._rests = sequences[len(templates) :]
        self._counts = np.zeros((len(templates), self._size), np.float32)
        template_ids = np.repeat(np.arange(len(templates)), lengths)
        np.add.at(self._counts, (template_ids, word_ids[: len(template_ids)]), 1)
        self._needed = np.ceil(np.round(min_coverage * lengths, 9)).clip(1).astype(int)
        required = TokenizedTexts(
            [t.required.encode() for t in templates], ALPHANUMERIC, typography=True
        )
        positions, required_ids = self._vocabulary.find(required.hashes)
        self._required = np.zeros_like(self._counts)
        self._required[required.text_of(positions), required_ids] = 1
        self._n_required = self._required.sum(axis=1)

    def _matches(
        self, template_id: int, positions: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[_Match]:
        """Align a template against overlapping windows of one text's in-vocabulary words.

        Windows fully contain any occurrence lengthened by up to 50% or by four inserted words.
        Both sides of a match are searched again. Positions are relative to the start of the text.
        """
        template = self._wordings[template_id]
        min_aligned = self._needed[template_id]
        required = set(np.flatnonzero(self._required[template_id]).tolist())
        in_template = self._counts[template_id, word_ids] > 0
        positions = positions[in_template]
        word_ids = word_ids[in_template]
        slack = max(len(template) // 2, _MIN_SLACK)
        starts = np.arange(0, positions[-1] + 1, slack)
        windows = positions.searchsorted(
            np.stack([starts, starts + len(template) + 2 * slack], 1)
        )
        pending = windows[windows[:, 1] - windows[:, 0] >= min_aligned].tolist()
        while pending:
            start, end = pending.pop()
            window = word_ids[start:end].tolist()
            if len(window) < min_aligned or not required.issubset(window):
                continue
            aligned = [i for i, _ in patience_alignment(window, template)]
            if len(aligned) >= min_aligned and required.issubset(
                window[i] for i in aligned
            ):
                first = positions[start + aligned[0]]
                last = positions[start + aligned[-1]]
                n_unaligned = len(template) + last - first + 1 - 2 * len(aligned)
                score = len(aligned) - n_unaligned / 4
                coverage = len(aligned) / len(template)
                yield _Match(score, coverage, self._licenses[template_id], first, last)
                pending += [(start, start + aligned[0]), (start + aligned[-1] + 1, end)]

    def _continued(
        self,
        match: _Match,
        template_id: int,
        positions: np.ndarray,
        word_ids: np.ndarray,
    ) -> _Match:
        """Extend a prefix match into the rest of the template, ending where its score peaks."""
        prefix = self._wordings[template_id]
        rest = self._rests[template_id]
        if not rest:
            return match
        lookahead = len(rest) + max(len(rest) // 2, _MIN_SLACK)
        start, end = positions.searchsorted(
            [match.last + 1, match.last + 1 + lookahead]
        )
        candidates = [(0.0, 0, match.last)]
        for count, pair in enumerate(
            patience_alignment(word_ids[start:end].tolist(), rest), 1
        ):
            last = positions[start + pair[0]]
            n_unaligned = last - match.last + pair[1] + 1 - 2 * count
            candidates.append((count - n_unaligned / 4, count, last))
        gain, count, last = max(candidates)
        coverage = (round(match.coverage * len(prefix)) + count) / (
            len(prefix) + len(rest)
        )
        return match._replace(merit=match.merit + gain, coverage=coverage, last=last)

    def _of_text(self, positions: np.ndarray, word_ids: np.ndarray) -> list[_Match]:
        """Return the best non-overlapping matches in one text, ordered by position."""
        unique_ids = np.unique(word_ids)
        is_candidate = self._counts[:, unique_ids].sum(axis=1) >= self._needed
        is_candidate &= self._required[:, unique_ids].sum(axis=1) == self._n_required
        matches = [
            self._continued(match, template_id, positions, word_ids)
            for template_id in np.flatnonzero(is_candidate)
            for match in set(self._matches(template_id, positions, word_ids))
        ]
        is_covered = np.zeros(positions[-1] + 1, bool)
        selected = []
        for match in sorted(matches, reverse=True):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)

    def __call__(self, texts: list[bytes]) -> Fields:
        words = TokenizedTexts(texts, ALPHANUMERIC, typography=True)
        positions, word_ids = self._vocabulary.find(words.hashes)
        licenses = [[] for _ in texts]
        for i, (start, end) in enumerate(
            pairwise(positions.searchsorted(words.bounds).tolist())
        ):
            if start < end:
                offset = words.bounds[i]
                licenses[i] = [
                    (
                        m.license,
                        m.coverage,
                        *words.span(i, offset + m.first, offset + m.last),
                    )
                    for m in self._of_text(
                        positions[start:end] - offset, word_ids[start:end]
                    )
                ]
        return {"licenses": licenses}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column listing every template match in the full `text`, ordered by position.

    Each match has the `license`, its `coverage` (the fraction of the full template's words that
    align), and `start` and `end` offsets in code points. `min_coverage` applies to either the full
    template or its prefix, so a truncated copy is reported with low coverage. Matching ignores case
    and punctuation. Overlaps are resolved by alignment score, with ties broken by higher coverage
    and then by the licence name that sorts last. `templates` defaults to `standard_templates`.

    Null and empty texts have no matches. All rows, including duplicates, and all other columns are
    preserved; an existing `licenses` column is overwritten. No shuffle is required.
    """
    scanner = _LicenseScanner(
        standard_templates() if templates is None else templates, min_coverage
    )
    return with_struct_fields(docs, apply_text_udf("text", _SCHEMA, lambda: scanner))
