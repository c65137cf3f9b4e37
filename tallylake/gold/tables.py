"""Table definitions for the Gold star schema."""

from tallylake.operators.rules import Rules
from tallylake.silver.tables import (
    OCCUPATION_RANGES,
    RESPONDENT_RANGES,
    TELEWORK_RANGES,
)
from tallylake.storage.table import Table

DIM_PERIOD = Table("gold", "dim_period", ("period_key",))
DIM_GEOGRAPHY = Table("gold", "dim_geography", ("geo_key",))
DIM_ARRANGEMENT = Table("gold", "dim_arrangement", ("member_key",))
DIM_COMPANY_SIZE = Table("gold", "dim_company_size", ("member_key",))
DIM_PROFILE = Table("gold", "dim_profile", ("profile_key",))
DIM_MODE = Table("gold", "dim_mode", ("mode_key",))
DIM_ACTIVITY = Table("gold", "dim_activity", ("activity_key",))

# The natural key columns of each dimension, which identify a regular member in the sources.
NATURAL_KEYS = {
    DIM_PERIOD: ("ref_year", "ref_quarter"),
    DIM_GEOGRAPHY: ("geo_level", "geo_code"),
    DIM_ARRANGEMENT: ("member_name",),
    DIM_COMPANY_SIZE: ("member_name",),
    DIM_PROFILE: ("dev_role", "experience_band"),
    DIM_MODE: ("mode_code",),
    DIM_ACTIVITY: ("activity_code",),
}
DIMENSIONS = tuple(NATURAL_KEYS)

# Range checks are enforced on write. Fact keys are audited afterwards, and the result is recorded.
FACT_RESPONSE = Table(
    "gold",
    "fact_response",
    primary_key=("vintage", "response_id"),
    rules=Rules(checks=RESPONDENT_RANGES | {"counts_once": "respondents = 1"}),
    foreign_keys={
        "period_key": DIM_PERIOD,
        "geo_key": DIM_GEOGRAPHY,
        "arrangement_key": DIM_ARRANGEMENT,
        "size_key": DIM_COMPANY_SIZE,
        "profile_key": DIM_PROFILE,
    },
)
FACT_TELEWORK = Table(
    "gold",
    "fact_telework",
    primary_key=("period_key", "geo_key", "mode_key"),
    rules=Rules(checks=TELEWORK_RANGES),
    foreign_keys={
        "period_key": DIM_PERIOD,
        "geo_key": DIM_GEOGRAPHY,
        "mode_key": DIM_MODE,
    },
)
FACT_OCCUPATION = Table(
    "gold",
    "fact_occupation",
    primary_key=("period_key", "geo_key", "activity_key"),
    rules=Rules(checks=OCCUPATION_RANGES),
    foreign_keys={
        "period_key": DIM_PERIOD,
        "geo_key": DIM_GEOGRAPHY,
        "activity_key": DIM_ACTIVITY,
    },
)
FACTS = (FACT_RESPONSE, FACT_TELEWORK, FACT_OCCUPATION)
