"""Respondent population filters and groupings, as SQL expressions over Silver columns."""

from tallylake.codebook import (
    COMPARABLE_ARRANGEMENTS,
    HOME_COUNTRY,
    NOT_INFORMED,
    RECENT_VINTAGES,
)
from tallylake.functions.sqltext import literal, literals

HAS_ARRANGEMENT = f"arrangement <> '{NOT_INFORMED}'"
IS_COMPARABLE = f"arrangement IN ({literals(COMPARABLE_ARRANGEMENTS)})"
IS_REMOTE = "arrangement = 'Remote'"
IS_HYBRID = "arrangement = 'Hybrid'"
IS_NON_ONSITE = "arrangement IN ('Remote', 'Hybrid')"
IS_RECENT = f"vintage IN ({literals(RECENT_VINTAGES)})"
IS_HOME_COUNTRY = f"country = {literal(HOME_COUNTRY)}"
COUNTRY_GROUP = f"IF({IS_HOME_COUNTRY}, 'Home', 'Rest')"
