"""Current check state, maintained by a merge in which each stage deletes its own stale checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallylake.monitoring.history import IS_UNRESOLVED
from tallylake.monitoring.results import FACTS_STAGE
from tallylake.operators.reshape import named, union_all
from tallylake.operators.versions import latest_per_key, with_group_totals

STATE_KEY = ("workspace_id", "check_id")
ATTEMPT_KEY = ("workspace_id", "attempt_id", "stage")
ATTEMPT_TIME = "_attempt_at"
_ATTEMPT_ORDER = (ATTEMPT_TIME, "attempt_id", "stage")
_ENTRIES_PER_BLOCK = 1024


def with_attempt_time(log_df: DataFrame) -> DataFrame:
    """Filter to log entries with a resolved run id and add the end time of their attempt."""
    end_time_aggs = named(**{ATTEMPT_TIME: "max(executed_at)"})
    # Salt by blocks of entry ids: large attempts are spread out, and typical ones use one salt.
    block_expr = f"entry_id DIV {_ENTRIES_PER_BLOCK}"
    return with_group_totals(
        log_df.filter(f"NOT {IS_UNRESOLVED}"), ATTEMPT_KEY, end_time_aggs, [block_expr]
    )


def merge_attempts(state_df: DataFrame | None, attempts_df: DataFrame) -> DataFrame:
    """Merge `attempts_df`, the output of `with_attempt_time`, into the state in attempt order.

    Each attempt upserts its checks and deletes all other checks in its scope: Gold for the facts
    stage, and the remaining non-null layers for any other stage. No sequential replay is needed,
    because a check's latest version is retained if and only if no later attempt covers its layer.
    State that predates `rule_type` gains the column, backfilled where the value can be inferred.
    """
    combined_df = (
        attempts_df if state_df is None else union_all([attempts_df, state_df])
    )
    sort_key = f"struct({', '.join(_ATTEMPT_ORDER)})"
    cutoffs_df = attempts_df.groupBy("workspace_id").agg(
        *named(
            _gold_sweep=f"max({sort_key}) FILTER (WHERE stage = '{FACTS_STAGE}')",
            _other_sweep=f"max({sort_key}) FILTER (WHERE stage <> '{FACTS_STAGE}')",
        )
    )
    delete_cutoff = """CASE WHEN layer = 'gold' THEN _gold_sweep
                       WHEN layer IS NOT NULL THEN _other_sweep END"""
    rule_type = "coalesce(rule_type, IF(check_id LIKE 'C15%', 'rule', NULL))"
    # Existing rows have a null attempt time, so they sort before all incoming attempts.
    # Deduplicating first limits the join to one row per check, regardless of a workspace's log size.
    return (
        latest_per_key(combined_df, STATE_KEY, (*_ATTEMPT_ORDER, "entry_id"))
        .join(cutoffs_df, "workspace_id", "left")
        .filter(f"({sort_key} < {delete_cutoff}) IS NOT TRUE")
        .withColumn("rule_type", expr(rule_type))
        .drop(ATTEMPT_TIME, "_gold_sweep", "_other_sweep")
    )
