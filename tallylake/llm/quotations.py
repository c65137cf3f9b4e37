"""Reconstruct conversations from email and forum threads by linking quotations to their sources.

A line's quote depth is its number of leading `>` markers. Quoted passages are normalised, hashed
and joined to the message where the text first appeared. A quotation identifies a reply's parent
and is then stripped from the reply's text. Only native Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    format_string,
    get,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallylake.llm.expressions import let, prefix_sums, split_into_runs
from tallylake.llm.reply_order import depth_first_positions
from tallylake.operators.numbering import with_running_total
from tallylake.operators.reshape import named
from tallylake.operators.sparse_join import split_by_bloom_filter
from tallylake.operators.versions import with_group_totals
from tallylake.runtime import materialise, scratch_scope

# ChatML message template, with placeholders for the role and the text.
CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

# Sentinel that makes null turns sort last.
_LAST_TURN = 2**63 - 1
_QUOTE_PREFIX = r"^(?:[ \t]*+>)++"
_CODE_FENCE = r"^[ \t]*+```[^`]*+$"
_ATTRIBUTION = r"(?:^|\n)[^\n]*\b(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*+\z"
_SENTENCE_END = r"[!?。！？]|\n(?=[\t\r]*+\n)"
_NON_CONTENT_CHARS = r"[^a-z.\n\p{L}\p{N}\p{So}]++"


def _split_by_quote_depth(text: Column) -> Column:
    """Split text into passages of equal quote `depth`, stripping quote markers from each `body`.

    Lines in fenced code blocks are not treated as quotations. An attribution line such as
    "Kim wrote:" is dropped when it introduces a deeper passage.
    """

    def parse_line(line: Column, fence_count: Column) -> Column:
        prefix = when(
            fence_count % 2 == 0, regexp_extract(line, _QUOTE_PREFIX, 0)
        ).otherwise("")
        body = substr(line, length(prefix) + 1)
        return struct(*named(depth=regexp_count(prefix, lit(">")), body=body))

    def group_lines(lines: Column) -> Column:
        is_fence = transform(lines, lambda line: line.rlike(_CODE_FENCE).cast("int"))
        fence_counts = prefix_sums(is_fence)
        return split_into_runs(
            zip_with(lines, fence_counts, parse_line),
            lambda a, b: a["depth"] != b["depth"],
        )

    def build_passages(runs: Column) -> Column:
        def build_passage(run: Column, index: Column) -> Column:
            depth = run[0]["depth"]
            body = array_join(run["body"], "\n")
            next_is_deeper = get(runs, index + 1)[0]["depth"] > depth
            body = when(
                next_is_deeper, regexp_replace(body, _ATTRIBUTION, "")
            ).otherwise(body)
            return struct(*named(depth=depth, body=body))

        return transform(runs, build_passage)

    single_passage = array(struct(*named(depth=lit(0), body=text)))
    parsed_passages = let(let(split(text, "\n"), group_lines), build_passages)
    return when(text.contains(">"), parsed_passages).otherwise(single_passage)


def _strip_quotations(passages: Column) -> Column:
    """Return a message's unquoted text. Messages without quotations are unchanged."""
    unquoted = F.filter(passages, lambda passage: passage["depth"] == 0)["body"]
    non_blank = F.filter(unquoted, lambda body: body.rlike(r"\S"))
    joined = array_join(
        transform(non_blank, lambda body: btrim(body, lit("\r\n"))), "\n"
    )
    return when(array_max(passages["depth"]) > 0, joined).otherwise(passages[0]["body"])


def _add_message_keys(rows: DataFrame) -> DataFrame:
    """Add a `thread` key and a `message` key that sorts in chronological order."""
    text = coalesce("text", lit(""))
    digest = xxhash64(isnull("turn"), isnull("role"), "role", text)
    message = struct(
        *named(turn=f"coalesce(bigint(turn), {_LAST_TURN})", digest=digest)
    )
    return rows.select(
        *named(thread="struct(conv_id)", message=message, text=text), "turn", "role"
    )


def _hash_text_units(messages: DataFrame) -> DataFrame:
    """Hash the sentences and lines of each passage, ignoring case, whitespace and punctuation.

    Sentences still match when a quotation is rewrapped, while lines cover lists and code.
    """

    def split_units(normalised: Column) -> Column:
        sentences = split(replace(normalised, lit("\n")), r"\.")
        return array_union(sentences, split(replace(normalised, lit(".")), "\n"))

    passages = messages.select(
        "thread", "message", posexplode(_split_by_quote_depth(col("text")))
    )
    delimited = regexp_replace(lower(replace("col.body", lit(" "))), _SENTENCE_END, ".")
    units = explode(
        let(regexp_replace(delimited, _NON_CONTENT_CHARS, ""), split_units)
    ).alias("unit")
    exploded = passages.select("thread", "message", "pos", "col.depth", units)
    unit_cols = {"size": length("unit"), "unit": xxhash64("thread", "unit")}
    return exploded.filter("unit <> ''").withColumns(unit_cols)


def _find_quotation_sources(messages: DataFrame) -> DataFrame:
    """Return the `depth` and `source` of each quoted passage that matches an earlier message."""
    units = materialise(_hash_text_units(messages))
    candidates, _ = split_by_bloom_filter(units, units.filter("depth > 0"), "unit")
    first_source = named(source="min(IF(depth = 0, message, NULL))")
    with_source = with_group_totals(
        candidates, ["unit", "thread"], first_source, spread_by=["message"]
    )
    passage_keys = ["thread", "message", "pos", "depth"]
    matches = with_source.filter("depth > 0 AND source < message").groupBy(
        *passage_keys, "source"
    )
    matches = matches.agg(*named(matched="sum(size)"))
    return matches.groupBy(*passage_keys).agg(
        *named(source="max(struct(matched, source)).source")
    )


def _build_reply_trees(messages: DataFrame) -> DataFrame:
    """Return each distinct message with its sequence `number`, `parent` number and `quotes`."""
    distinct_keys = materialise(messages.select("thread", "message").distinct())
    numbered = with_running_total(distinct_keys, ["thread"], ["message"])
    numbered = materialise(numbered.toDF("thread", "message", "number", "n_messages"))
    sources = numbered.select(
        "thread", *named(source="message", source_number="number")
    )
    quote_expr = f"struct(depth, nullif(source.turn, {_LAST_TURN}) AS turn)"
    link_aggs = named(
        quotes=f"sort_array(collect_set({quote_expr}))",
        answers="max(struct(-depth, source_number)).source_number",
    )
    quotations = materialise(_find_quotation_sources(messages)).join(
        sources, ["thread", "source"]
    )
    links = quotations.groupBy("thread", "message").agg(*link_aggs)
    parent = expr("coalesce(answers, number - 1)")
    return numbered.join(links, ["thread", "message"], "left").withColumn(
        "parent", parent
    )


def link_quotations(rows: DataFrame) -> DataFrame:
    """Deduplicate messages (`conv_id`, `turn`, `role`, `text`) and link them into reply trees.

    A quoted passage's source is the earlier message in the conversation where most of it first
    appeared. A message's parent is the latest source of its shallowest linked quotation, so a reply
    to a missing message attaches to whatever that message quoted. Without a linked quotation, the
    parent is the previous message. Output columns:

    - `conv_id`, `turn`, `role`, and `text` with quotations and attributions removed;
    - `number` and `position`: zero-based indexes in chronological order and in depth-first reply
      order, where replies follow their parent;
    - `reply_to`: the parent's number, and `quotes`: the `depth` and `turn` of each source;
    - `n_rows`: the number of identical input rows merged into this one.

    Null text is treated as empty, and rows with a null `conv_id` form one conversation. Null turns
    sort last, and ties on turn are broken by a content hash. Other columns are ignored.
    Text is shuffled only once, at the end; all linking and ordering is done on hashes.
    """
    messages = _add_message_keys(rows)
    keys = ["thread", "message"]
    with scratch_scope(rows.sparkSession) as keep:
        trees = materialise(_build_reply_trees(messages))
        positions = depth_first_positions(
            trees.select("thread", "n_messages", "number", "parent")
        )
        ranked = keep(trees.join(positions, ["thread", "number"]))
    unquoted = messages.withColumn(
        "text", let(_split_by_quote_depth(col("text")), _strip_quotations)
    )
    dedup_aggs = named(
        turn="first(turn)", role="first(role)", text="first(text)", n_rows="count(*)"
    )
    link_cols = named(reply_to="nullif(parent, -1)", quotes="coalesce(quotes, array())")
    threaded = unquoted.groupBy(*keys).agg(*dedup_aggs).join(ranked, keys)
    tree_cols = ("number", "position", *link_cols)
    return threaded.select(
        "thread.conv_id", "turn", "role", "text", *tree_cols, "n_rows"
    )


def format_conversations(
    linked: DataFrame, template: str = CHATML_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Aggregate `link_quotations` output into transcripts: `conv_id`, `part`, `messages`, `text`.

    Conversations are split into parts of at most `part_messages` messages, which bounds row size
    without truncating them. `template` formats a role and a text; a null role becomes `unknown`.
    """
    message = struct(
        "position", "number", "turn", "role", "text", "reply_to", "quotes", "n_rows"
    )
    parts = linked.groupBy("conv_id", *named(part=f"position DIV {int(part_messages)}"))
    transcripts = parts.agg(sort_array(collect_list(message)).alias("messages"))

    def format_message(msg: Column) -> Column:
        return format_string(
            template, coalesce(msg["role"], lit("unknown")), msg["text"]
        )

    formatted = transform("messages", format_message)
    return transcripts.withColumn("text", array_join(formatted, ""))
