"""Manually maintained rules mapping each vintage's work-arrangement labels to common categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from tallylake.codebook import ARRANGEMENTS, VINTAGES
from tallylake.functions.sqltext import literals
from tallylake.functions.text import fold_case
from tallylake.operators.reshape import explode_literals, named, union_all

VINTAGE_WILDCARD = "all"
_IS_VALID = f"""coalesce(vintage_text IN ({literals([*map(str, VINTAGES), VINTAGE_WILDCARD])})
                         AND arrangement IN ({literals(ARRANGEMENTS)})
                         AND in_series IS NOT NULL, false)"""


def _group_rules_by_label(rules: DataFrame) -> DataFrame:
    return (
        rules.filter(_IS_VALID)
        .withColumn("vintage", explode_literals(VINTAGES))
        .filter(f"vintage_text IN (string(vintage), '{VINTAGE_WILDCARD}')")
        .groupBy(
            "vintage", *named(source_label="IF(source_label = '', NULL, source_label)")
        )
        .agg(
            *named(
                arrangement="min(arrangement)",
                in_series=bool_and(fold_case("in_series") == "true"),
                agreed="min(arrangement) = max(arrangement)",
            )
        )
    )


def build_crosswalk(rules: DataFrame) -> DataFrame:
    """Build a lookup with one rule per vintage and label. A null label matches blank answers.

    Conflicts are detected after expanding 'all', since a wildcard rule can contradict a
    vintage-specific one. Labels with conflicting rules are dropped, so no answer matches twice.
    """
    return _group_rules_by_label(rules).filter("agreed").drop("agreed")


def find_rejected_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that `build_crosswalk` excludes, marked 'invalid' or 'conflicting'."""
    invalid = rules.filter(f"NOT {_IS_VALID}").withColumn("fault", lit("invalid"))
    conflicting = (
        _group_rules_by_label(rules)
        .filter("NOT agreed")
        .selectExpr(
            "'conflicting' AS fault", "string(vintage) AS vintage_text", "source_label"
        )
    )
    return union_all([invalid.select(*conflicting.columns), conflicting])
