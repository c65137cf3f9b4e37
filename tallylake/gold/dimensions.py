"""The seven dimensions. Each has an Unknown member; some also have one for a blank answer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring

from tallylake import codebook
from tallylake.codebook import NOT_INFORMED, NOT_INFORMED_KEY, UNKNOWN, UNKNOWN_KEY
from tallylake.functions.numbers import ordinal, recode
from tallylake.functions.sqltext import literal, literals
from tallylake.gold.keys import hash_key, fill_not_informed, period_key
from tallylake.operators.reshape import named, union_all
from tallylake.runtime import create_literal_df

# Special members sort last.
UNKNOWN_ORDER, NOT_INFORMED_ORDER = 99, 98
PERIOD_LABEL = "concat_ws('T', string(ref_year), string(ref_quarter))"


def _add_special_members(dimension: DataFrame, *members: dict) -> DataFrame:
    """Append special members, each given as a dict of its non-null attributes."""
    rows = [[member.get(name) for name in dimension.columns] for member in members]
    return dimension.union(
        create_literal_df(dimension.sparkSession, rows, dimension.schema)
    )


def macro_region(territory_code: str) -> Column:
    return recode(substring(territory_code, 1, 1), codebook.MACRO_REGIONS)


def build_periods(
    respondents: DataFrame, telework: DataFrame, occupation: DataFrame
) -> DataFrame:
    """Build the mixed-grain period dimension from the years and quarters that have data."""
    source_periods = [
        respondents.selectExpr("vintage AS ref_year"),
        telework.select("ref_year"),
        occupation.select("ref_year", "ref_quarter"),
    ]
    periods = (
        union_all(source_periods)
        .distinct()
        .selectExpr(
            f"{period_key('ref_year', 'ref_quarter')} AS period_key",
            "IF(ref_quarter IS NULL, 'year', 'quarter') AS period_type",
            "ref_year",
            "ref_quarter",
            f"{PERIOD_LABEL} AS period_label",
        )
    )
    unknown = {
        "period_key": UNKNOWN_KEY,
        "period_type": UNKNOWN,
        "period_label": UNKNOWN,
    }
    return _add_special_members(periods, unknown)


def build_geography(
    telework: DataFrame,
    occupation: DataFrame,
    territories: DataFrame,
    respondents: DataFrame | None = None,
) -> DataFrame:
    """Build the geography dimension from the home country and its territories.

    If `respondents` is given, their countries are included as well.
    """
    countries = create_literal_df(
        telework.sparkSession, [[codebook.HOME_COUNTRY]], "country string"
    )
    if respondents is not None:
        countries = countries.union(respondents.select("country").dropna()).distinct()
    country_members = countries.selectExpr(
        "'country' AS geo_level",
        "country AS geo_code",
        "country AS geo_name",
        "country",
    )
    territory_members = (
        union_all(
            df.select("territory_code", "territory_name")
            for df in (telework, occupation)
        )
        .filter(f"territory_code <> '{codebook.NATION_CODE}'")
        .groupBy("territory_code")
        .agg(*named(geo_name="min(territory_name)"))
        .join(territories, "territory_code", "left")
        .select(
            *named(
                geo_level="'territory'",
                geo_code="territory_code",
                geo_name="geo_name",
                country=literal(codebook.HOME_COUNTRY),
                abbreviation="abbreviation",
                macro_region=macro_region("territory_code"),
            )
        )
    )
    members = union_all([country_members, territory_members])
    keyed_members = members.selectExpr(
        f"{hash_key('geo_level', 'geo_code')} AS geo_key", "*"
    )

    def build_special_member(key: int, level: str, name: str) -> dict:
        return dict(
            geo_key=key, geo_level=level, geo_code=name, geo_name=name, country=name
        )

    return _add_special_members(
        keyed_members,
        build_special_member(UNKNOWN_KEY, UNKNOWN, UNKNOWN),
        build_special_member(NOT_INFORMED_KEY, "country", NOT_INFORMED),
    )


def build_arrangements(crosswalk: DataFrame) -> DataFrame:
    """Build the work-arrangement dimension from the crosswalk, keyed by sort order.

    An arrangement with no defined sort order gets a null key.
    """
    position = ordinal("arrangement", codebook.ARRANGEMENTS)
    members = (
        crosswalk.groupBy("arrangement")
        .agg(*named(in_series="bool_and(in_series)"))
        .select(
            *named(member_key=position, member_name="arrangement", sort_order=position),
            "in_series",
        )
    )
    unknown = dict(
        member_key=UNKNOWN_KEY, member_name=UNKNOWN, sort_order=UNKNOWN_ORDER
    )
    return _add_special_members(members, unknown | {"in_series": False})


def build_company_sizes(spark: SparkSession) -> DataFrame:
    """Build the static dimension of company-size bands, keyed by sort order."""
    members = [
        (band, name, band, low, high) for band, name, low, high in codebook.SIZE_BANDS
    ]
    members.append((NOT_INFORMED_KEY, NOT_INFORMED, NOT_INFORMED_ORDER, None, None))
    members.append((UNKNOWN_KEY, UNKNOWN, UNKNOWN_ORDER, None, None))
    schema = "member_key int, member_name string, sort_order int, staff_min int, staff_max int"
    return create_literal_df(spark, members, schema)


def build_profiles(respondents: DataFrame) -> DataFrame:
    """Build the profile dimension from the distinct pairs of role and experience band."""
    key_cols = ("dev_role", "experience_band")
    members = (
        respondents.selectExpr(
            *(f"{fill_not_informed(name)} AS {name}" for name in key_cols)
        )
        .distinct()
        .selectExpr(f"{hash_key(*key_cols)} AS profile_key", *key_cols)
    )
    return _add_special_members(
        members, {"profile_key": UNKNOWN_KEY} | dict.fromkeys(key_cols, UNKNOWN)
    )


def build_modes(telework: DataFrame) -> DataFrame:
    """Build the telework-mode dimension, including each mode's parent code."""
    members = (
        telework.groupBy("mode_code")
        .agg(*named(mode_name="min(mode_name)"))
        .select(
            *named(
                mode_key=hash_key("mode_code"),
                mode_code="mode_code",
                mode_name="mode_name",
                is_telework=f"mode_code IN ({literals(codebook.TELEWORK_MODES)})",
                parent_code=recode("mode_code", codebook.MODE_PARENTS),
            )
        )
    )
    unknown = dict(
        mode_key=UNKNOWN_KEY, mode_code=UNKNOWN, mode_name=UNKNOWN, is_telework=False
    )
    return _add_special_members(members, unknown)


def build_activities(occupation: DataFrame) -> DataFrame:
    """Build the economic-activity dimension.

    The total and the subgroup are flagged because they must be excluded from sums.
    """
    flags = {
        "tech_proxy": codebook.TECH_PROXY,
        "is_total": codebook.ALL_ACTIVITIES,
        "is_subgroup": codebook.INDUSTRY_SUBGROUP,
    }
    members = (
        occupation.groupBy("activity_code")
        .agg(*named(activity_name="min(activity_name)"))
        .selectExpr(
            f"{hash_key('activity_code')} AS activity_key",
            "*",
            *(f"activity_code = '{code}' AS {flag}" for flag, code in flags.items()),
        )
    )
    unknown = dict(
        activity_key=UNKNOWN_KEY, activity_code=UNKNOWN, activity_name=UNKNOWN
    )
    return _add_special_members(members, unknown | dict.fromkeys(flags, False))
