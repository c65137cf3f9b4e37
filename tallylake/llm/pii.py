"""Detect and redact PII, along with the terms that could re-identify it after masking.

Regexes detect the protected entities: email addresses, IP addresses, card and phone numbers. Corpus
statistics then identify the terms that disclose them. If p(c) is the fraction of all words that
occur near entity c, its information content is IC(c) = -log p(c), of which a term t reveals
PMI(c; t) = log(p(c | t) / p(c)). A term above the disclosure threshold is generalised if its
generalised form passes the same check, and is removed otherwise. To catch long-range associations,
disclosure is also computed at document level, with p(c) the fraction of documents that mention c.

Uses only native Spark expressions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode,
    explode_outer,
    flatten,
    forall,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tallylake.llm.expressions import (
    find_all,
    let,
    group_overlapping_spans,
    split_around_spans,
    with_struct_fields,
)
from tallylake.operators.reshape import named, unique_column_name
from tallylake.operators.sparse_join import sparse_join
from tallylake.operators.versions import with_group_totals
from tallylake.runtime import materialise, scratch_scope

# Number of context words on each side of a mention. The window stops at the neighbouring mention.
CONTEXT_WINDOW_WORDS = 10

_TERM_PATTERN = r"[a-zA-Z\p{L}\p{M}\p{N}]++"
_SPANS_TYPE = (
    "array<struct<start int, end int, kind string, value string, replacement string>>"
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), apply_luhn_weight)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


class _EntityType(NamedTuple):
    """Detection rules for one type of PII.

    `sign` is a substring of every match, used as a prefilter. `identity` normalises a match so that
    mentions of the same entity compare equal.
    """

    pattern: str
    sign: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers don't affect what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
ENTITY_TYPES = {
    "email": _EntityType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
        lower,
    ),
    "ip": _EntityType(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip, lambda value: value
    ),
    "card": _EntityType(r"[0-9](?:[ -]?[0-9])++", "", _is_card, _extract_digits),
    "phone": _EntityType(r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone, _extract_digits),
}


def _make_span(match: Column, kind: str, value: Column, replacement: Column) -> Column:
    offsets = named(start=match["start"], end=match["end"])
    return struct(
        *offsets, *named(kind=lit(kind), value=value, replacement=replacement)
    )


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(_SPANS_TYPE))


def _find_entity_spans(text: Column) -> Column:
    """Return valid matches, ordered by entity type. Spans of different types may overlap."""

    def find_spans(name: str, spec: _EntityType) -> Column:
        valid = F.filter(
            find_all(text, spec.pattern), lambda match: spec.is_valid(match["value"])
        )
        mask = lit(f"[{name.upper()}]")
        spans = transform(
            valid, lambda m: _make_span(m, name, spec.identity(m["value"]), mask)
        )
        return _spans_or_empty(text.contains(spec.sign), spans)

    return _spans_or_empty(
        text.rlike("[0-9@]"),
        concat(*(find_spans(*item) for item in ENTITY_TYPES.items())),
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans, keeping the metadata of the first span in each group."""
    groups = group_overlapping_spans(spans)
    return transform(
        groups, lambda group: group[0].withField("end", array_max(group["end"]))
    )


def _text() -> Column:
    return coalesce(col("text"), lit(""))


def _row_hash() -> Column:
    """Build the row's join key. `doc_id` is included only to avoid skew from duplicate texts."""
    return xxhash64("doc_id", "text").alias("row_hash")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _extract_mentions(window: int) -> Column:
    """Return each mention's `entity` hash and context `terms`, or null if there are no mentions."""

    def build_mentions(spans: Column, segments: Column) -> Column:
        def build_mention(span: Column, index: Column) -> Column:
            sides = reverse(segments[index]), segments[index + 1]
            terms = concat(*(F.slice(side, 1, window) for side in sides))
            return struct(
                *named(entity=xxhash64(span["kind"], span["value"]), terms=terms)
            )

        return transform(spans, build_mention)

    def spans_to_mentions(spans: Column) -> Column:
        segments = transform(split_around_spans(_text(), spans), _extract_words)
        return when(
            size(spans) > 0, let(segments, lambda segs: build_mentions(spans, segs))
        )

    return let(_merge_overlapping_spans(_find_entity_spans(_text())), spans_to_mentions)


def _explode_context_terms(docs: DataFrame, window: int) -> DataFrame:
    """Return a row per `entity` mention and nearby `term`, with the window hashed as `context`."""
    mentions = docs.select(inline(_extract_mentions(window)))
    context_words = mentions.select(
        "*", *named(context="xxhash64(terms)", word="explode(terms)")
    )
    return context_words.select("entity", "context", *named(term="lower(word)"))


def _non_entity_text() -> Column:
    return let(
        _merge_overlapping_spans(_find_entity_spans(_text())),
        lambda spans: split_around_spans(_text(), spans),
    )


def _count_terms(docs: DataFrame) -> DataFrame:
    """Count each term's occurrences across the corpus, excluding text inside entity spans."""
    segments = docs.select(explode(_non_entity_text()).alias("stretch"))
    words = segments.select(explode(_extract_words(col("stretch"))).alias("word"))
    word_counts = words.groupBy("word").count()
    return word_counts.groupBy(*named(term="lower(word)")).agg(
        *named(occurrences="sum(count)")
    )


def initial_of(term: Column) -> Column:
    """Generalise a term to its first character plus an asterisk. Requires no taxonomy."""
    return concat(substring(term, 1, 1), lit("*"))


def _count_cooccurrences(
    docs: DataFrame, window: int, generalise: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Return document-level (entity, form) co-occurrence counts and each form's document frequency.

    Documents with identical mentions are pre-aggregated into a `group`. Entities unique to one
    group have identical counts and are collapsed before the join, so the cost stays linear even
    for long lists of entities.
    """

    def build_forms(terms: Column) -> Column:
        generalised = array_distinct(transform(terms, lambda term: generalise(term)))
        return create_map(lit(False), terms, lit(True), generalised)

    def hash_context(mention: Column) -> Column:
        return struct(
            *named(entity=mention["entity"], context=xxhash64(mention["terms"]))
        )

    mentions = sort_array(transform(_extract_mentions(window), hash_context))
    words = _extract_words(array_join(_non_entity_text(), " "))
    terms = array_distinct(transform(array_distinct(words), lambda word: lower(word)))
    group_key = let(mentions, lambda arr: when(arr.isNotNull(), xxhash64(arr)))
    doc_forms = docs.select(*named(group=group_key, forms=let(terms, build_forms)))
    doc_forms = doc_forms.select(
        "group", explode_outer("forms").alias("broad", "forms")
    )
    doc_forms = doc_forms.select("group", "broad", explode("forms").alias("form"))
    counts = materialise(doc_forms.groupBy("group", "broad", "form").count())

    doc_mentions = docs.select(explode(array(mentions)).alias("mentions"))
    doc_mentions = doc_mentions.select(*named(group="xxhash64(mentions)"), "mentions")
    first_mentions = (
        "filter(mentions, (m, at) -> NOT (m.entity <=> get(mentions, at - 1).entity))"
    )
    entities = doc_mentions.selectExpr("group", f"inline({first_mentions})").groupBy(
        "group", "entity", "context"
    )
    entities = materialise(entities.agg(*named(n_docs="count(*)")))
    entity_aggs = named(
        p_entity=f"sum(n_docs) / {docs.count() or 1}", n_groups="count(*)"
    )
    entities = with_group_totals(entities, ["entity"], entity_aggs, spread_by=["group"])
    collapsed_keys = named(
        **{name: f"IF(n_groups = 1, group, {name})" for name in ("entity", "context")}
    )
    entities = materialise(
        entities.select("group", "p_entity", *collapsed_keys).distinct()
    )
    pair_aggs = named(together="sum(count)", n_contexts="count(DISTINCT context)")
    pairs = counts.join(entities, "group").groupBy(
        "entity", "p_entity", "broad", "form"
    )
    totals = counts.groupBy("broad", "form").agg(*named(occurrences="sum(count)"))
    return pairs.agg(*pair_aggs), totals


def find_revealing_terms(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    window: int = CONTEXT_WINDOW_WORDS,
    min_contexts: int = 3,
    generalise: Callable[[Column], Column] = initial_of,
) -> DataFrame:
    """Return each lowercase `term` whose disclosure of any entity exceeds `max_disclosure`.

    `disclosure` is the term's PMI / IC for the entity it reveals most, measured within `window`
    words or at document level. `replacement` is `generalise(term)`, or empty if that form is null
    or also exceeds the threshold. `established` is true if the term co-occurs with the entity in at
    least `min_contexts` distinct contexts. A single passage, however often it is duplicated, is not
    evidence about the term's other occurrences.
    """
    forms = array(
        struct(*named(broad="false", form="term")),
        struct(*named(broad="true", form=generalise(col("term")))),
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        counts = materialise(_count_terms(docs))
        n_words = counts.agg(F.sum("occurrences")).first()[0] or 1
        totals = counts.select("occurrences", inline(forms)).groupBy("broad", "form")
        totals = materialise(totals.agg(*named(occurrences="sum(occurrences)")))
        context_forms = _explode_context_terms(docs, window).select(
            "entity", "context", inline(forms)
        )
        pair_aggs = named(together="count(*)", n_contexts="count(DISTINCT context)")
        pairs = materialise(
            context_forms.groupBy("entity", "broad", "form").agg(*pair_aggs)
        )
        entity_aggs = named(p_entity=f"least(sum(together) / {n_words}, 1D)")
        pairs = with_group_totals(
            pairs, ["entity", "broad"], entity_aggs, spread_by=["form"]
        )
        # A term exceeds the threshold for an entity if and only if its total count is below this.
        min_safe_count = f"together / pow(p_entity, {1 - max_disclosure:.17e})"
        exposure_aggs = named(
            closest=f"max(struct({min_safe_count}, together, p_entity))",
            proven_safe_count=f"max({min_safe_count}) FILTER (WHERE n_contexts >= {min_contexts:d})",
        )
        score_cols = named(
            disclosure="try_divide(ln(together / occurrences / p_entity), -ln(p_entity))",
            established="(occurrences < proven_safe_count) IS TRUE",
        )

        def find_risky_forms(pairs: DataFrame, totals: DataFrame) -> DataFrame:
            exposures = (
                pairs.groupBy("broad", "form")
                .agg(*exposure_aggs)
                .select("*", "closest.*")
            )
            scored = exposures.join(totals, ["broad", "form"]).select(
                "broad", "form", *score_cols
            )
            return scored.filter(col("disclosure") > max_disclosure)

        by_document = find_risky_forms(*_count_cooccurrences(docs, window, generalise))
        combined = (
            find_risky_forms(pairs, totals).union(by_document).groupBy("broad", "form")
        )
        max_risk_aggs = named(
            disclosure="max(disclosure)", established="bool_or(established)"
        )
        risky_forms = materialise(combined.agg(*max_risk_aggs))
        term_cols = named(
            term="form",
            disclosure="least(disclosure, 1D)",
            established="established",
            form=generalise(col("form")),
        )
        terms = risky_forms.filter("NOT broad").select(*term_cols)
        joined = terms.join(
            risky_forms.filter("broad").select("form", "broad"), "form", "left"
        )
        replacement = named(replacement="IF(broad OR form IS NULL, '', form)")
        return persist_result(
            joined.select("term", "disclosure", *replacement, "established")
        )


def _redact_text(replacements: Column) -> Column:
    """Return a struct of `spans` and `sanitised_text`, given a term-to-replacement map."""

    def make_term_span(word: Column) -> Column:
        term = lower(word["value"])
        replacement = try_element_at(replacements, term)
        return when(
            replacement.isNotNull(), _make_span(word, "term", term, replacement)
        )

    def add_term_spans(entity_spans: Column) -> Column:
        term_spans = array_compact(
            transform(find_all(_text(), _TERM_PATTERN), make_term_span)
        )
        groups = group_overlapping_spans(concat(entity_spans, term_spans))
        disjoint = F.filter(
            groups, lambda group: (size(group) == 1) & (group[0]["kind"] == "term")
        )
        return concat(
            entity_spans, _spans_or_empty(replacements.isNotNull(), flatten(disjoint))
        )

    def replace_spans(spans: Column) -> Column:
        segments = split_around_spans(_text(), spans)
        redacted = zip_with(
            segments, spans["replacement"], lambda a, b: concat_ws("", a, b)
        )
        return array_join(redacted, "")

    def build_result(spans: Column) -> Column:
        output_spans = transform(spans, lambda span: span.dropFields("value"))
        return struct(
            *named(
                spans=output_spans,
                sanitised_text=let(_merge_overlapping_spans(spans), replace_spans),
            )
        )

    return let(let(_find_entity_spans(_text()), add_term_spans), build_result)


def _revealing_terms_by_row(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Build a term-to-replacement map for each row that has revealing terms to redact."""

    def explode_terms(df: DataFrame) -> DataFrame:
        words = df.select(_row_hash(), _extract_words(_text()).alias("words"))
        words = words.select("row_hash", explode("words").alias("word"))
        return words.select("row_hash", *named(term="lower(word)"))

    docs_with_pii = docs.filter(size(_find_entity_spans(_text())) > 0)
    matched_terms = sparse_join(
        explode_terms(docs), terms.filter("established"), "term"
    ).union(
        sparse_join(
            explode_terms(docs_with_pii), terms.filter("NOT established"), "term"
        )
    )
    replacements = map_from_entries(collect_set(struct("term", "replacement")))
    return matched_terms.groupBy("row_hash").agg(replacements)


def sanitise(
    docs: DataFrame, terms: DataFrame | None = None, window: int = CONTEXT_WINDOW_WORDS
) -> DataFrame:
    """Mask the PII in `text`, and generalise or remove the terms that reveal it.

    `terms` is the output of `find_revealing_terms`, computed from `docs` by default. Established
    terms are redacted from every text; other terms only from texts that mention a protected entity.
    All rows, including duplicates, and all other columns are preserved. Adds or overwrites:

    - `spans`: `start`, `end` (code points, exclusive), `kind` and `replacement`, ordered by kind
      and then start. The `ENTITY_TYPES` come first, each matched leftmost without overlap and
      dropped if invalid, followed by `term` for revealing terms outside the entity spans.
    - `sanitised_text`: the text with its spans replaced. Overlapping spans use the first one's mask.

    Null text is treated as empty, and `doc_id` may be null or duplicated. Only texts that contain a
    revealing term are shuffled.
    """
    join_key = unique_column_name(docs, "_row_hash")
    replacements_col = unique_column_name(docs, "_replacements")
    with scratch_scope(docs.sparkSession) as persist_result:
        terms = find_revealing_terms(docs, window=window) if terms is None else terms
        replacements = persist_result(_revealing_terms_by_row(docs, terms)).toDF(
            join_key, replacements_col
        )
    joined = sparse_join(
        docs.withColumn(join_key, _row_hash()), replacements, join_key, "left"
    )
    return with_struct_fields(joined, _redact_text(col(replacements_col))).drop(
        join_key, replacements_col
    )
