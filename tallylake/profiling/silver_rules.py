"""Profiling rules for Silver columns. Violations never fail a load."""

from collections.abc import Sequence

from tallylake import codebook
from tallylake.answers.populations import IS_COMPARABLE
from tallylake.functions.sqltext import literals
from tallylake.silver import tables

_SIGNS = literals(codebook.SYMBOL_MEANINGS)


def _build_rules(unchecked_columns: str, **rules: str) -> dict[str, str | None]:
    return dict.fromkeys(unchecked_columns.split()) | rules


# All columns of each table. A column has a rule only if the source data can violate it.
SOURCE_RULES = {
    tables.RESPONDENTS.name: _build_rules(
        """vintage professional employee self_employed working arrangement_source arrangement
        comparable country size_band dev_role years_coding experience_band pay pay_outlier""",
        response_id="response_id > 0",
        size_source="size_band IS NOT NULL",
        satisfaction=f"vintage >= {codebook.FIRST_SATISFACTION_VINTAGE}",
    ),
    tables.CROSSWALK.name: _build_rules(
        "vintage source_label arrangement",
        in_series=f"in_series = ({IS_COMPARABLE})",
    ),
    tables.QUESTION_GRID.name: _build_rules(
        "vintage question qtype asked", qname="qname NOT LIKE '% %'"
    ),
    tables.TELEWORK.name: _build_rules(
        """territory_code geo_level territory_name mode_name persons_k persons_k_sign persons_cv
        persons_cv_sign persons_cv_band share_pct share_pct_sign share_cv share_cv_sign
        share_cv_band reliable available""",
        mode_code=f"mode_code IN ({literals(codebook.MODES)})",
        ref_year=f"ref_year >= {codebook.FIRST_STATISTICS_YEAR}",
    ),
    tables.OCCUPATION.name: _build_rules(
        """territory_code period_code territory_name activity_name ref_quarter tech_proxy
        persons_k persons_k_sign""",
        activity_code=r"activity_code RLIKE '^[0-9]+\\z'",
        ref_year=f"ref_year >= {codebook.FIRST_STATISTICS_YEAR}",
    ),
}


def _band_rule_sql(
    band_col: str, value_col: str, limits: Sequence[int], labels: Sequence[str]
) -> str:
    bands = zip(limits, labels[:-1], strict=True)
    cases = (f"WHEN {value_col} <= {limit} THEN '{label}'" for limit, label in bands)
    return f"{band_col} = CASE {' '.join(cases)} WHEN {value_col} > {limits[-1]} THEN '{labels[-1]}' END"


# Consistency rules between each derived column and the other columns in its row.
DERIVATION_RULES = {
    tables.RESPONDENTS.name: {
        "working": "working = (employee OR self_employed)",
        "comparable": f"comparable = ({IS_COMPARABLE})",
        "experience_band": _band_rule_sql(
            "experience_band",
            "years_coding",
            codebook.EXPERIENCE_LIMITS,
            codebook.EXPERIENCE_BANDS,
        ),
        "pay_outlier": "pay_outlier = ((pay NOT BETWEEN {} AND {}) IS TRUE)".format(
            *codebook.PLAUSIBLE_PAY
        ),
    },
    tables.TELEWORK.name: {
        **{
            f"{cv}_band": _band_rule_sql(
                f"{cv}_band", cv, codebook.CV_LIMITS, codebook.CV_BANDS
            )
            for cv in ("persons_cv", "share_cv")
        },
        "reliable": f"reliable = (share_cv <= {codebook.RELIABLE_CV})",
        "available": "available = (geo_level = 'country' "
        f"OR mode_code NOT IN ({literals(codebook.NATION_ONLY_MODES)}))",
    },
    tables.OCCUPATION.name: {
        "period_code": "period_code = format_string('%04d%02d', ref_year, ref_quarter)",
        "tech_proxy": f"tech_proxy = (activity_code = '{codebook.TECH_PROXY}')",
    },
}

# Invariants that only a faulty load can violate. The full report also checks these.
LOAD_RULES = {
    tables.RESPONDENTS.name: {
        **DERIVATION_RULES[tables.RESPONDENTS.name],
        "vintage": tables.KNOWN_VINTAGE,
        "arrangement": tables.KNOWN_ARRANGEMENT,
        "country": "country = trim(country)",
        "size_band": f"size_band BETWEEN 1 AND {len(codebook.SIZE_BANDS)}",
        "dev_role": "dev_role <> ''",
        "years_coding": tables.RESPONDENT_RANGES["years_range"],
        "pay": tables.RESPONDENT_RANGES["pay_range"],
    },
    tables.CROSSWALK.name: {
        "vintage": tables.KNOWN_VINTAGE,
        "arrangement": tables.KNOWN_ARRANGEMENT,
    },
    tables.QUESTION_GRID.name: {
        "vintage": tables.KNOWN_VINTAGE,
        "asked": "asked = (question IS NOT NULL)",
    },
    tables.TELEWORK.name: {
        **{
            measure: f"{measure} >= 0"
            for measure in codebook.TELEWORK_MEASURES.values()
        },
        **{
            f"{m}_sign": f"{m}_sign IN ({_SIGNS})"
            for m in codebook.TELEWORK_MEASURES.values()
        },
        "share_pct": tables.TELEWORK_RANGES["share_range"],
        "geo_level": f"(geo_level = 'country') = (territory_code = '{codebook.NATION_CODE}')",
        **DERIVATION_RULES[tables.TELEWORK.name],
    },
    tables.OCCUPATION.name: {
        "territory_code": f"left(territory_code, 1) IN ({literals(codebook.MACRO_REGIONS)})",
        **DERIVATION_RULES[tables.OCCUPATION.name],
        "ref_quarter": "ref_quarter BETWEEN 1 AND 4",
        "persons_k": tables.OCCUPATION_RANGES["persons_range"],
        "persons_k_sign": f"persons_k_sign IN ({_SIGNS})",
    },
}

# Measure columns. Numeric keys, years and ordinals are excluded because outliers don't apply.
MEASURES = {
    tables.RESPONDENTS.name: ("years_coding", "pay", "satisfaction"),
    tables.TELEWORK.name: tuple(codebook.TELEWORK_MEASURES.values()),
    tables.OCCUPATION.name: ("persons_k",),
}
