"""Document toxicity scoring based on passages matched by a learned lexicon.

Per-word log-odds (toxic vs. clean) are estimated from labelled documents. The clean documents are
then used to fit the extreme-value distribution that `toxic_passages` uses to test segments for
significance, and a logistic calibration maps each text's passage evidence to a probability.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode_outer,
    expr,
    log1p,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from tallylake.llm.batches import Fields, to_list_array, apply_text_udf
from tallylake.llm.expressions import let, with_struct_fields
from tallylake.llm.toxic_passages import (
    SCORE_UNIT,
    SIGNIFICANCE,
    GumbelParams,
    Lexicon,
    scan_passages,
    tokenize_for_lexicon,
)
from tallylake.llm.words import lengths_to_offsets, mix64
from tallylake.operators.reshape import named, union_all
from tallylake.runtime import materialise, scratch_scope

# Dirichlet pseudo-count added to each word's document frequency (split in proportion to the two
# classes' word totals), and the prior odds that a word is associated with toxicity.
_PRIOR_DOCUMENTS, _PRIOR_ODDS = 1.0, 3e-4
# Words scoring below this threshold get the background score instead.
_MIN_SCORE = 0.02
_FAMILY_HASHES, _FAMILY_SHINGLE = 8, 5
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model, where P(toxic) = logistic(intercept + slope * log(1 + evidence))."""

    lexicon: Lexicon
    extremes: GumbelParams
    intercept: float
    slope: float


def _minhash_signatures(texts: list[bytes]) -> Fields:
    """Compute a short MinHash signature for each text. Near-duplicates share most of its hashes."""
    hashes, _, offsets = tokenize_for_lexicon(texts).windows(_FAMILY_SHINGLE)
    non_empty = np.diff(offsets) > 0
    permutations = (mix64(hashes + np.uint64(seed)) for seed in range(_FAMILY_HASHES))
    signatures = np.stack(
        [
            np.minimum.reduceat(permuted, offsets[:-1][non_empty])
            for permuted in permutations
        ],
        axis=1,
    )
    return {
        "hashes": to_list_array(
            lengths_to_offsets(non_empty * _FAMILY_HASHES),
            signatures.ravel().view(np.int64),
        )
    }


def _distinct_word_hashes(texts: list[bytes]) -> Fields:
    hashes, offsets = tokenize_for_lexicon(texts).shingle_sets(1)
    return {"hashes": to_list_array(offsets, hashes)}


def _explode_hashes(hash_fn: Callable[[list[bytes]], Fields]) -> Column:
    return explode_outer(
        apply_text_udf("text", "hashes array<bigint>", lambda: hash_fn)["hashes"]
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled texts per class and remove most near-duplicates.

    Without deduplication, a heavily copied toxic text would make all of its words look toxic.
    A text is kept if it has the lowest example id in its class for at least half of its MinHashes.
    """
    shuffled = labels.orderBy(xxhash64("doc_id"), "doc_id")
    sampled_labels = union_all(
        shuffled.filter(class_filter).limit(max_examples)
        for class_filter in ("toxic", "NOT toxic")
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = materialise(
        texts.select(*named(example="xxhash64(text, toxic)"), "toxic", "text")
    )
    minhashes = texts.select(
        "example", "toxic", _explode_hashes(_minhash_signatures).alias("hash")
    )
    first_per_hash = minhashes.groupBy("hash", "toxic").agg(
        *named(example="min(example)")
    )
    representatives = (
        first_per_hash.groupBy("example")
        .count()
        .filter(col("count") * 2 >= _FAMILY_HASHES)
    )
    return materialise(
        texts.join(representatives, "example", "left_semi").dropDuplicates(["example"])
    )


def _lexicon(hashes: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> Lexicon:
    """Build a lexicon from each word's toxic and clean document frequencies.

    Some rare words skew toxic by chance, so the smoothed log-odds is weighted by the posterior
    probability that the word has its own toxic rate (under a flat Dirichlet prior) rather than
    the overall rate.
    """
    class_shares = totals / totals.sum()
    rates = (counts + _PRIOR_DOCUMENTS * class_shares) / (totals + 2 * _PRIOR_DOCUMENTS)
    log_odds = np.log(rates / (1 - rates)) @ [1, -1]
    doc_freq = counts.sum(axis=1)
    log_factorial = np.concatenate(
        [[0], np.log(np.arange(1, doc_freq.max(initial=0) + 2)).cumsum()]
    )
    log_marginal = log_factorial[counts].sum(axis=1) - log_factorial[doc_freq + 1]
    posterior = _logistic(
        log_marginal - counts @ np.log(class_shares) + math.log(_PRIOR_ODDS)
    )
    scores = posterior * log_odds
    selected = scores >= _MIN_SCORE
    background_rates = 1 - posterior[selected] @ counts[selected] / (totals + 1)
    background_score = min(
        round(math.log(background_rates[0] / background_rates[1]) / SCORE_UNIT), -1
    )
    quantised_scores = np.round(scores / SCORE_UNIT).astype(np.int64)
    return Lexicon(
        hashes[selected],
        quantised_scores[selected],
        posterior[selected] < 1 - SIGNIFICANCE,
        background_score,
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_gumbel(max_scores: np.ndarray, n_words: np.ndarray) -> GumbelParams:
    """Fit a Gumbel distribution to the upper tail of the clean texts' maximum scores.

    Scores are left-censored at the 95th percentile. For a given decay, the maximum-likelihood rate
    has a closed form. The decay is grid-searched up to 1, its value for exact log-odds.
    """
    cutoff = np.quantile(max_scores, 0.95) if len(max_scores) else 0
    in_tail = max_scores > cutoff
    if not in_tail.any():
        return GumbelParams(rate=1 / max(n_words.sum(), 1))
    decays = np.geomspace(0.01, 1, 200)
    censored = np.maximum(max_scores, cutoff)
    log_sizes = np.log(n_words)
    log_exposure = np.array(
        [np.logaddexp.reduce(log_sizes - decay * censored) for decay in decays]
    )
    best_idx = np.argmax(
        np.log(decays) - log_exposure - decays * max_scores[in_tail].mean()
    )
    return GumbelParams(
        in_tail.sum() * math.exp(-log_exposure[best_idx]), float(decays[best_idx])
    )


def _fit_platt_scaling(
    evidence: list[np.ndarray], class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to the toxic and clean examples' evidence and return (intercept, slope).

    Each class is reweighted to its share of all labels, regardless of its share of the sample.
    Soft targets keep the coefficients finite when the classes are perfectly separable.
    """
    sample_sizes = np.array([len(class_evidence) for class_evidence in evidence])
    weights = np.repeat(
        class_sizes / class_sizes.sum() * sample_sizes.sum() / sample_sizes,
        sample_sizes,
    )
    targets = np.repeat(
        [(sample_sizes[0] + 1) / (sample_sizes[0] + 2), 1 / (sample_sizes[1] + 2)],
        sample_sizes,
    )
    design = np.stack(
        [np.ones(sample_sizes.sum()), np.log1p(np.concatenate(evidence))], axis=1
    )
    ridge = np.diag([1e-6, 1e-2])

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + coefficients @ ridge @ coefficients / 2
        )

    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = _logistic(design @ coefficients)
        hessian = design.T * (weights * fitted * (1 - fitted)) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (weights * (targets - fitted)) - ridge @ coefficients
        )
        while loss(coefficients + step) > loss(coefficients):
            step /= 2
        if loss(coefficients) - loss(coefficients + step) < 1e-9:
            break
        coefficients += step
    return float(coefficients[0]), float(coefficients[1])


def _count_words_by_class(
    examples: DataFrame, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes and per-class counts of the top toxic-associated words, and all-word totals."""
    word_hashes = examples.select(
        "toxic", _explode_hashes(_distinct_word_hashes).alias("hash")
    )
    class_aggs = named(in_toxic="count_if(toxic)", in_clean="count_if(NOT toxic)")
    counts = materialise(word_hashes.groupBy("hash").agg(*class_aggs))
    totals = np.array(
        [n or 0 for n in counts.agg(F.sum("in_toxic"), F.sum("in_clean")).first()]
    )
    expected = expr("in_toxic + in_clean") * float(totals[0] / max(totals.sum(), 1))
    residual = try_divide(col("in_toxic") - expected, sqrt(expected))
    top_words = (
        counts.filter(residual > 0)
        .orderBy(residual.desc(), "hash")
        .limit(max_words)
        .toArrow()
    )
    hashes, *class_counts = (column.to_numpy() for column in top_words.columns)
    order = np.argsort(hashes.view(np.uint64))
    return hashes.view(np.uint64)[order], np.stack(class_counts, axis=1)[order], totals


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_000,
    max_words: int = 200_000,
) -> ToxicityModel:
    """Fit a model on the texts in `docs` that have a 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training uses at most `max_examples` ids per class, sampled by hash, and the lexicon holds at
    most `max_words` words. These limits bound all collected and broadcast data. Calibration uses
    leave-one-out counts, so each example is scored as if it were unseen.

    Null ids and null labels are ignored, and an id with conflicting labels is treated as toxic. If
    either class has no text, the model scores every text 0.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labels = valid_labels.groupBy("doc_id").agg(*named(toxic="max(int(toxic)) = 1"))
    with scratch_scope(docs.sparkSession):
        labels = materialise(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
        class_sizes = np.array(
            labels.selectExpr("count_if(toxic)", "count_if(NOT toxic)").first()
        )
        examples = _sample_training_examples(docs, labels, max_examples)
        hashes, counts, totals = _count_words_by_class(examples, max_words)
        if not totals.all():
            empty_lexicon = Lexicon(
                hashes[:0], np.zeros(0, np.int64), np.zeros(0, bool), -1
            )
            return ToxicityModel(
                empty_lexicon, GumbelParams(), intercept=-math.inf, slope=0
            )

        def scan_leave_one_out(
            toxic: bool, gumbel_params: GumbelParams, *fields: str
        ) -> np.ndarray:
            lexicon = _lexicon(
                hashes, np.maximum(counts - [toxic, not toxic], 0), totals
            )
            class_examples = examples.filter(col("toxic") == toxic)
            scans = class_examples.select(
                "example",
                scan_passages(class_examples, lexicon, gumbel_params).alias("scan"),
            )
            metrics = scans.select("example", *(f"scan.{field}" for field in fields))
            collected = metrics.orderBy("example").limit(max_examples).toArrow()
            return np.stack([collected[field].to_numpy() for field in fields])

        gumbel_params = _fit_gumbel(
            *scan_leave_one_out(False, GumbelParams(), "best", "n_words")
        )
        evidence = [
            scan_leave_one_out(toxic, gumbel_params, "evidence")[0]
            for toxic in (True, False)
        ]
    calibration = _fit_platt_scaling(evidence, class_sizes)
    return ToxicityModel(_lexicon(hashes, counts, totals), gumbel_params, *calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxicity probability (`score`) and its significant `passages`.

    Each passage has `start` and `end` offsets in code points, `log_odds` and `p_value`. Only `text`
    is read, with no shuffle. All rows are returned, including duplicates, and existing columns with
    the same names are overwritten. Null and empty texts have zero evidence and no passages.
    """

    def build_score_struct(scan: Column) -> Column:
        logit = model.intercept + model.slope * log1p(scan["evidence"])
        return struct(*named(score=1 / (1 + exp(-logit)), passages=scan["passages"]))

    return with_struct_fields(
        docs,
        let(scan_passages(docs, model.lexicon, model.extremes), build_score_struct),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop rows that score at or above `threshold`, preserving the input columns."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")
