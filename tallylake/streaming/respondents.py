"""Incrementally maintain respondents, quarantine and arrangement shares from streamed responses.

Each batch is appended raw, then compared with the current stored versions to produce a changelog.
The three outputs are catalog views over the changelogs, so they are complete after every batch
even though a batch writes only its own rows. A batch replayed after a crash reuses its existing
changelog and performs only the missing writes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from tallylake.answers.arrangements import arrangement_shares_sql
from tallylake.answers.populations import HAS_ARRANGEMENT
from tallylake.catalog.dictionary import get_annotations
from tallylake.load import Load
from tallylake.operators.reshape import named, union_all
from tallylake.operators.rules import Rules
from tallylake.operators.sparse_join import split_by_bloom_filter, sparse_join
from tallylake.operators.versions import latest_per_key_sql, with_group_totals
from tallylake.runtime import materialise, materialised
from tallylake.silver.crosswalk import build_crosswalk
from tallylake.silver.respondents import (
    OFFENDING_VALUE_SQL,
    RESPONDENT_COLUMNS,
    RESPONDENT_KEY,
    SUPERSEDED,
    VERSION_ORDER,
    harmonise,
    rejection_reason,
    cast_responses,
)
from tallylake.silver.store import report_unmapped
from tallylake.silver.tables import RESPONDENTS
from tallylake.storage.lakehouse import BATCH, Lakehouse
from tallylake.storage.table import Table
from tallylake.streaming.inbox import process_available_batches

_INSERT_RULES = {
    name: f"weight < 1 OR ({rule})"
    for name, rule in RESPONDENTS.rules.predicates.items()
}

ARRIVED_RESPONSES = Table("bronze", "arrived_sheets", batched=True)
RESPONSE_CHANGES = Table(
    "silver", "sheet_changes", rules=Rules(checks=_INSERT_RULES), batched=True
)
WORKER_CHANGES = Table("gold", "worker_changes", batched=True)
# These views have their own names but match the full-refresh tables given the same input.
LIVE_RESPONDENTS = Table("silver", "live_respondents")
LIVE_QUARANTINE = Table("silver", "live_quarantine")
LIVE_SHARES = Table("gold", "live_arrangement_shares")

DECIDES = "decides"
DISPLACED = "displaced"
REFUSED = "refused"


def _split_possible_duplicates(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses by respondent key into possible duplicates and definitely unique rows.

    Only the keys are shuffled. All responses for a respondent end up in the same DataFrame.
    """
    respondent_key = struct(*RESPONDENT_KEY).alias("respondent")
    version_counts = (
        responses.filter("response_id IS NOT NULL").groupBy(*RESPONDENT_KEY).count()
    )
    duplicate_keys = materialise(
        version_counts.filter("count > 1").select(respondent_key)
    )
    candidates_df, unique_df = split_by_bloom_filter(
        responses.select("*", respondent_key), duplicate_keys, "respondent"
    )
    return candidates_df.drop("respondent"), unique_df.drop("respondent")


def sheet_changes(incoming_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
    """Build the changelog for a batch of harmonised responses against their stored versions.

    `change` marks a new response that becomes the current version (DECIDES), a stored response
    that is superseded (DISPLACED), or a new response that is stale or has no ID (REFUSED).
    `reason` explains why a response is excluded from Silver. `weight` is +1 for an insert into
    Silver and -1 for a retraction. Responses with a unique key are evaluated without a shuffle.
    """
    responses = incoming_df.withColumn("_is_new", lit(True))
    if stored_df is not None:
        responses = union_all([responses, stored_df.withColumn("_is_new", lit(False))])
    version = f"struct({', '.join(VERSION_ORDER)})"
    aggregates = named(
        _newest=f"max({version})",
        _stored=f"max({version}) FILTER (WHERE NOT _is_new)",
        _versions="count(*)",
    )
    is_older = f"({version} < _newest) IS TRUE"
    change_sql = f"""CASE WHEN NOT _is_new AND {version} = _stored AND {is_older} THEN '{DISPLACED}'
                      WHEN NOT _is_new OR {version} = _stored THEN NULL
                      WHEN {is_older} OR response_id IS NULL THEN '{REFUSED}'
                      ELSE '{DECIDES}' END"""
    sign = expr(
        f"CASE change WHEN '{DECIDES}' THEN 1 WHEN '{DISPLACED}' THEN -1 ELSE 0 END"
    )
    weight = when(rejection_reason().isNull(), sign).otherwise(0)
    outcome_columns = named(reason=rejection_reason(superseded=is_older), weight=weight)
    candidates_df, unique_df = _split_possible_duplicates(responses)
    candidates_with_totals = with_group_totals(
        candidates_df, RESPONDENT_KEY, aggregates, VERSION_ORDER, having="_versions > 1"
    )
    return (
        union_all([candidates_with_totals, unique_df])
        .withColumn("change", expr(change_sql))
        .filter("change IS NOT NULL")
        .select(*incoming_df.columns, "change", *outcome_columns)
    )


def _read_prior_versions(lake: Lakehouse, responses: DataFrame) -> DataFrame | None:
    """Read the current and previously current versions for the respondents in a batch.

    Versions that failed validation are included so that they still supersede older ones.
    """
    if not lake.exists(RESPONSE_CHANGES):
        return None
    respondent_key = struct(*RESPONDENT_KEY).alias("respondent")
    stored_df = lake.read(RESPONSE_CHANGES).filter(col("change") == DECIDES)
    batch_keys = (
        responses.filter("response_id IS NOT NULL").select(respondent_key).distinct()
    )
    keyed_df = stored_df.select(*responses.columns, respondent_key)
    matched_df = sparse_join(keyed_df, batch_keys, "respondent", "left_semi")
    return materialise(matched_df.drop("respondent"))


def create_live_views(lake: Lakehouse) -> None:
    """Create any of the three live views that are missing from the catalog."""
    raw_table, changes_table, workers_table = map(
        lake.qualified, (ARRIVED_RESPONSES, RESPONSE_CHANGES, WORKER_CHANGES)
    )
    versions_sql = f"(SELECT * FROM {changes_table} WHERE change = '{DECIDES}')"
    rejected_sql = f"""(SELECT sheet.* EXCEPT ({BATCH}), reason
                    FROM {raw_table} sheet JOIN {changes_table} ON record_id = _record_id
                    WHERE reason IS NOT NULL)"""
    counts_sql = f"""(SELECT vintage, arrangement, sum(weight) AS respondents
                  FROM {workers_table} GROUP BY vintage, arrangement)"""
    shares_sql = arrangement_shares_sql(counts_sql, by="vintage")
    columns = ", ".join(RESPONDENT_COLUMNS)
    current_sql = latest_per_key_sql(versions_sql, RESPONDENT_KEY, VERSION_ORDER)
    latest_rejections_sql = latest_per_key_sql(
        rejected_sql, ["record_id"], [f"reason = '{SUPERSEDED}'"]
    )
    queries = {
        LIVE_RESPONDENTS: f"SELECT {columns} FROM ({current_sql}) WHERE reason IS NULL",
        LIVE_QUARANTINE: f"SELECT *, {OFFENDING_VALUE_SQL} AS offending FROM ({latest_rejections_sql})",
        LIVE_SHARES: f"SELECT * EXCEPT (pct_informed) FROM ({shares_sql})",
    }
    for view, query in queries.items():
        if not lake.is_listed(view):
            lake.define_view(view, query, get_annotations(view))


def apply_sheets(
    load: Load, crosswalk: DataFrame, responses: DataFrame, batch: int
) -> None:
    """Upsert a batch of raw responses. Strict runs fail on unmapped labels before applying changes."""
    lake = load.lake
    harmonised_df = harmonise(
        cast_responses(lake.append(ARRIVED_RESPONSES, responses, batch)), crosswalk
    )
    changes = sheet_changes(harmonised_df, _read_prior_versions(lake, harmonised_df))
    audit_unmapped = partial(report_unmapped, load, batch=batch)
    changes = lake.append(RESPONSE_CHANGES, changes, batch, audit=audit_unmapped)
    grouped_workers = changes.filter(f"working AND {HAS_ARRANGEMENT}").groupBy(
        "vintage", "arrangement"
    )
    lake.append(
        WORKER_CHANGES, grouped_workers.agg(*named(weight="sum(weight)")), batch
    )
    create_live_views(lake)


def follow_sheets(load: Load, responses: DataFrame) -> None:
    """Process all responses available on the stream. The crosswalk is read once."""
    with materialised(build_crosswalk(load.raw.arrangement_crosswalk)) as crosswalk:
        process_available_batches(
            load.lake,
            "answer_sheets",
            responses,
            partial(apply_sheets, load, crosswalk),
        )
    create_live_views(load.lake)
