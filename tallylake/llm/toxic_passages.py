"""Detect toxic passages as maximal-scoring segments of word log-odds.

A linear scan (Ruzzo and Tompa, 1999) finds every maximal segment of a text's word scores. The best
segment score in clean text follows an extreme-value distribution (Karlin and Altschul, 1990), which
converts each score to a length-adjusted p-value. The p-values are combined into a toxicity evidence
score for the text.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tallylake.llm.batches import Fields, apply_text_udf
from tallylake.llm.words import ALPHANUMERIC, HashSet, TokenizedTexts

# A passage is reported if its p-value against clean text of the same length is below the
# significance level and its words are at least ten times as likely in toxic text.
SIGNIFICANCE = 0.01
MIN_PASSAGE_LOG_ODDS = math.log(10)
# Scores are fixed-point log-odds in this unit, so sums don't depend on how texts are batched.
SCORE_UNIT = 1e-4

_SCAN_SCHEMA = (
    "n_words bigint, best double, evidence double, "
    "passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"
)


class Lexicon(NamedTuple):
    """Scores of words associated with toxicity, sorted by hash, and a default for all other words.

    An ambiguous (`doubtful`) word is scored once per text, since repeating it adds no evidence.
    """

    hashes: np.ndarray
    scores: np.ndarray
    doubtful: np.ndarray
    background: int


class GumbelParams(NamedTuple):
    """Null model: n clean words average `rate` * n * exp(-`decay` * s) segments scoring >= s."""

    rate: float = 1.0
    decay: float = 1.0

    def surprise(self, log_odds: float, n_words: int) -> float:
        """Return the negative log probability that a clean text has a segment scoring this high."""
        exponent = math.log(self.rate * n_words) - self.decay * log_odds
        return (
            -exponent if exponent < -30 else -math.log(-math.expm1(-math.exp(exponent)))
        )


def find_maximal_segments(
    score_bounds: Iterable[tuple[int, int]],
) -> list[tuple[int, int, int]]:
    """Return all maximal-scoring segments as (first index, last index, score), in linear time.

    Indexes refer to `score_bounds`: the running totals just before and after each positive score.
    """
    stack: list[tuple[int, int, int, int, int]] = []
    for last, (low, high) in enumerate(score_bounds):
        first, lower_idx = last, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= high:
                break
            merge_idx = lower_idx
            first, _, low, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, low, high, lower_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def tokenize_for_lexicon(texts: list[bytes]) -> TokenizedTexts:
    """Tokenize texts into words for lexicon lookup."""
    return TokenizedTexts(texts, ALPHANUMERIC, typography=True)


class _PassageScanner:
    def __init__(self, lexicon: Lexicon, gumbel_params: GumbelParams):
        self._lexicon = lexicon
        self._extremes = gumbel_params
        self._known = HashSet(lexicon.hashes)

    def _segments(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Yield the index and (first word, last word, log-odds) segments of each text with any."""
        positions, entries = self._known.find(words.window_hashes(1))
        is_scored = ~self._lexicon.doubtful[entries]
        dedup_keys = words.text_of(positions) * len(self._lexicon.hashes) + entries
        is_scored[np.unique(dedup_keys, return_index=True)[1]] = True
        positions = positions[is_scored]
        entries = entries[is_scored]
        scores = self._lexicon.scores[entries]
        background = self._lexicon.background
        running_totals = np.cumsum(scores - background) + (positions + 1) * background
        score_bounds = np.stack(
            [running_totals - scores, running_totals], axis=1
        ).tolist()
        offsets = np.searchsorted(positions, words.bounds).tolist()
        positions = positions.tolist()
        for text_idx, (start, end) in enumerate(
            zip(offsets[:-1], offsets[1:], strict=True)
        ):
            if segments := find_maximal_segments(score_bounds[start:end]):
                hits = positions[start:end]
                yield text_idx, [
                    (hits[a], hits[b], score * SCORE_UNIT) for a, b, score in segments
                ]

    def __call__(self, texts: list[bytes]) -> Fields:
        """Scan a batch of texts for toxic passages and compute each text's evidence score.

        Evidence is the total surprisal (-log p) of the reported passages, and at least that of the
        best segment. Each contribution is capped at its log-odds, even if weak segments are rare.
        """
        words = tokenize_for_lexicon(texts)
        best = np.zeros(len(texts))
        evidence = np.zeros(len(texts))
        passages = [[] for _ in texts]
        for text_idx, segments in self._segments(words):
            total_weight = max_weight = 0.0
            for first, last, log_odds in segments:
                surprisal = self._extremes.surprise(log_odds, words.counts[text_idx])
                p_value = math.exp(-surprisal)
                weight = min(surprisal, log_odds)
                max_weight, best[text_idx] = max(max_weight, weight), max(
                    best[text_idx], log_odds
                )
                if p_value < SIGNIFICANCE and log_odds >= MIN_PASSAGE_LOG_ODDS:
                    passages[text_idx].append(
                        (*words.span(text_idx, first, last), log_odds, p_value)
                    )
                    total_weight += weight
            evidence[text_idx] = max(total_weight, max_weight)
        return {
            "n_words": words.counts,
            "best": best,
            "evidence": evidence,
            "passages": passages,
        }


def scan_passages(
    docs: DataFrame, lexicon: Lexicon, gumbel_params: GumbelParams
) -> Column:
    """Scan `text` into a struct of `n_words`, `best` segment log-odds, `evidence`, `passages`."""
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(tuple(lexicon))
    return apply_text_udf(
        "text",
        _SCAN_SCHEMA,
        lambda: _PassageScanner(Lexicon(*lexicon_bc.value), gumbel_params),
    )
