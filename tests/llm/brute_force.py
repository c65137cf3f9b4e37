"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
import string
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def remove_repeated_windows(
    texts: dict[int, str | None], width: int = 3
) -> dict[int, str | None]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, lines_to_drop = (text or "").split("\n"), set()
        non_blank_lines = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\v\f"))
        ]
        for start in range(len(non_blank_lines) - width + 1):
            line_numbers, window = zip(
                *non_blank_lines[start : start + width], strict=True
            )
            if window in seen:
                lines_to_drop.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        result[doc_id] = text and "\n".join(
            line for n, line in enumerate(lines) if n not in lines_to_drop
        )
    return result


def _alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def contamination(texts: dict, items: list[tuple], width: int = 13) -> dict[int, tuple]:
    """Return each document's word count, matched word count and sorted matching item IDs."""
    ngram_index, result = defaultdict(set), {}
    for item_id, text in items:
        if words := _alphanumeric_words(text):
            for start in range(max(len(words) - width, 0) + 1):
                ngram_index[tuple(words[start : start + width])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts.items():
        words = _alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return result


def shingles(text: str | None, width: int) -> frozenset[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def similar_sets(
    sets: dict[int, frozenset], threshold: Fraction
) -> set[tuple[int, int, int, int]]:
    """Return all ID pairs meeting the Jaccard threshold, with their intersection and union sizes."""
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    pairs_with_sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return {pair for pair in pairs_with_sizes if pair[2] >= threshold * pair[3]}


def components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst, *_ in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and _passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def maximal_segments(scores: list[int], offset: int = 0) -> list[tuple[int, int, int]]:
    """Find the maximum-sum segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = offset + start, offset + end - 1, sum(scores[start:end])
    return [
        *maximal_segments(scores[:start], offset),
        best,
        *maximal_segments(scores[end:], offset + end),
    ]
