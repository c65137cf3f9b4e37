"""Exact text deduplication, aggregated in three stages to avoid skew from large duplicate groups.

Uses only native Spark expressions. Texts with a unique digest have no duplicates and can skip the
shuffles. Digests can collide, so every stage also groups by the full content.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallylake.llm.expressions import with_struct_fields
from tallylake.operators.reshape import named
from tallylake.operators.sparse_join import split_by_bloom_filter
from tallylake.operators.versions import get_salt_count
from tallylake.runtime import materialise, scratch_scope


def _content() -> Column:
    """Collapse each run of ASCII whitespace in `text` to one space, skipping single spaces."""
    return regexp_replace(coalesce("text", lit("")), r"\s(?:\s++|(?<! ))", " ")


def _sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _dedup_within_salts(candidates: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per content and salt, with its member ids (stages one and two).

    Partial aggregation first combines identical contents within each task. Only those results are
    shuffled and merged by salted digest. The null salt is reserved for rows with a null id.
    """
    doc_id = col("doc_id")
    salt = when(doc_id.isNotNull(), pmod(xxhash64(doc_id), lit(salts))).alias("salt")
    members = sort_array(collect_list(struct(doc_id))).alias("members")
    salted_groups = candidates.groupBy("digest", salt, _content().alias("content")).agg(
        members
    )
    return salted_groups.withColumns(
        {
            "winner": col("members")[0]["doc_id"],
            "copies": size("members"),
            "entry": monotonically_increasing_id(),
        }
    )


def _dedup_across_salts(salted_groups: DataFrame) -> DataFrame:
    """Merge each content's groups, at most one per salt, and label their members (stage three)."""
    content_window = Window.partitionBy("digest", "content")
    row_number = F.row_number().over(content_window.orderBy(asc_nulls_last("winner")))
    group_stats = salted_groups.select(
        "entry",
        F.min("winner").over(content_window).alias("keep_id"),
        F.sum("copies").over(content_window).alias("group_size"),
        (row_number == 1).alias("leads"),
    )
    members = salted_groups.select("entry", "digest", "members").join(
        group_stats, "entry"
    )
    return members.select("*", posexplode("members")).select(
        "col.doc_id",
        "keep_id",
        "group_size",
        *named(kept="leads AND pos = 0"),
        "digest"
    )


def find_exact_duplicates(
    docs: DataFrame,
    salts: int | None = None,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the content `digest` for each input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space. Null is treated as empty. Exactly one row with the smallest id is kept per group, even if
    entire rows are duplicated. A null id is kept only if the group has no non-null id. Other
    columns are ignored.

    To avoid skew, each duplicate group is spread evenly across `salts` keys, by default one per
    shuffle partition. `digest` can be any hash function, as collisions do not affect correctness.
    """
    spark = docs.sparkSession
    digest_struct = struct(digest(_content()).alias("digest"))
    hashed = with_struct_fields(docs.select("doc_id", "text"), digest_struct)
    with scratch_scope(spark) as retain:
        digests = materialise(hashed.drop("text"))
        duplicate_digests = materialise(
            digests.groupBy("digest").count().filter("count > 1")
        )
        (candidates, _), (_, unique_docs) = (
            split_by_bloom_filter(df, duplicate_digests, "digest")
            for df in (hashed, digests)
        )
        salted_groups = materialise(
            _dedup_within_salts(candidates, salts or get_salt_count(spark))
        )
        singleton_cols = named(keep_id="doc_id", group_size="1L", kept="true")
        return retain(
            _dedup_across_salts(salted_groups).unionByName(
                unique_docs.select("*", *singleton_cols)
            )
        )
