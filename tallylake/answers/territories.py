"""Official telework and technology employment statistics per territory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tallylake.codebook import TECH_PROXY
from tallylake.functions.formulas import cv_high, cv_low, cv_reliability_label, percent
from tallylake.gold.dimensions import PERIOD_LABEL, macro_region
from tallylake.operators.order_statistics import with_rank
from tallylake.operators.reshape import named
from tallylake.runtime import materialise

_QUARTER_NUMBER = "ref_year * 4 + ref_quarter"


def telework_estimates_sql(telework_fact: str, geography: str, modes: str) -> str:
    """Build SQL for available telework estimates with 95% intervals and reliability labels."""
    lower_bound = cv_low("share_pct", "share_cv")
    return f"""
        SELECT f.territory_code, f.mode_code, geo_level, geo_name, abbreviation, macro_region,
               mode_name, parent_code, is_telework,
               persons_k, persons_cv, {cv_reliability_label("persons_cv")} AS persons_reading,
               share_pct, share_cv, {cv_reliability_label("share_cv")} AS share_reading,
               IF({lower_bound} <= 0, 0D, {lower_bound}) AS ci_low,
               {cv_high("share_pct", "share_cv")} AS ci_high
        FROM {telework_fact} f
        JOIN {geography} USING (geo_key)
        JOIN {modes} USING (mode_key)
        WHERE available"""


def tech_growth_sql(occupation: str) -> str:
    """Build SQL for tech employment, its four-quarter moving average and year-over-year growth.

    Windows are partitioned by territory, so their size is bounded by the number of quarters. The
    prior-year lookup uses a range frame because a fixed lag would be wrong if a quarter is missing.
    """
    window_spec = f"PARTITION BY territory_code ORDER BY {_QUARTER_NUMBER}"
    return f"""
        WITH averaged AS (
            SELECT territory_code, ref_year, ref_quarter, persons_k,
                   IF(count(persons_k) OVER last_four = 4, avg(persons_k) OVER last_four, NULL)
                       AS moving_avg
            FROM {occupation}
            WHERE activity_code = '{TECH_PROXY}'
            WINDOW last_four AS ({window_spec} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
        ),
        compared AS (
            SELECT *, max(moving_avg) OVER ({window_spec} RANGE BETWEEN 4 PRECEDING AND 4 PRECEDING)
                       AS previous_avg
            FROM averaged
        )
        SELECT *, {percent("moving_avg - previous_avg", "previous_avg")} AS growth_pct
        FROM compared"""


def build_national_series(growth: DataFrame) -> DataFrame:
    """Sum the territory series per quarter; `complete` means every territory has an average."""
    growth = materialise(growth)
    territory_count = growth.select(count_distinct("territory_code")).scalar()
    agg_exprs = named(
        persons_k="sum(persons_k)",
        moving_avg="sum(moving_avg)",
        with_value="count(persons_k)",
        with_average="count(moving_avg)",
    )
    return (
        growth.groupBy("ref_year", "ref_quarter")
        .agg(*agg_exprs)
        .withColumn("all_territories", territory_count)
        .selectExpr("*", "with_average = all_territories AS complete")
    )


def rank_territories_in_latest_quarter(
    growth: DataFrame, territories: DataFrame
) -> DataFrame:
    """Rank the territories present in the latest quarter by technology employment."""
    growth = materialise(growth)
    quarter = expr(_QUARTER_NUMBER)
    latest = growth.filter(quarter == growth.select(F.max(quarter)).scalar())
    ranked = with_rank(latest, ["ref_year", "ref_quarter"], "persons_k", "size_rank")
    return ranked.join(territories, "territory_code", "left").select(
        "territory_code",
        *named(
            period_label=PERIOD_LABEL,
            abbreviation="abbreviation",
            macro_region=macro_region("territory_code"),
        ),
        "persons_k",
        "moving_avg",
        "growth_pct",
        "size_rank",
    )
