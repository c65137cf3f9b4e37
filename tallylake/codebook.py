"""Labels, codes and thresholds for the survey and the official statistics."""

# Survey editions, and the edition used as the reference population for standardised estimates.
VINTAGES = (2022, 2023, 2024, 2025)
STANDARD_VINTAGE = 2024
RECENT_VINTAGES = VINTAGES[-2:]

HOME_COUNTRY = "Valdora"

# Survey response columns, in questionnaire order.
ANSWER_COLUMNS = (
    "response_id",
    "main_branch",
    "age",
    "employment",
    "remote_work",
    "ed_level",
    "learn_code",
    "years_code",
    "years_code_pro",
    "work_exp",
    "dev_type",
    "org_size",
    "ic_or_pm",
    "purchase_influence",
    "industry",
    "country",
    "currency",
    "comp_total",
    "language_have_worked_with",
    "language_want_to_work_with",
    "language_admired",
    "database_have_worked_with",
    "op_sys_personal_use",
    "op_sys_professional_use",
    "ai_select",
    "ai_tool_currently_using",
    "ai_agent_external",
    "knowledge_1",
    "knowledge_2",
    "job_sat_points_1",
    "survey_ease",
    "open_remarks",
    "converted_comp_yearly",
    "job_sat",
)
# Columns added by the publisher, with no corresponding survey question.
PUBLISHER_COLUMNS = ("response_id", "converted_comp_yearly")

# Answers that classify a respondent as a professional, an employee or self-employed.
PROFESSIONAL_BRANCH = "Professional developer"
EMPLOYED = "Employed"
SELF_EMPLOYED = "Self-employed"

# Special dimension members for unmatched values and blank answers.
UNKNOWN, UNKNOWN_KEY = "Unknown", -1
NOT_INFORMED = "Not informed"
NOT_INFORMED_KEY = -2

# Work arrangements in display order. Only the first three were offered in every vintage.
ARRANGEMENTS = ("Remote", "Hybrid", "Onsite", "Flexible", NOT_INFORMED)
COMPARABLE_ARRANGEMENTS = ARRANGEMENTS[:3]

# Maps each company-size answer to its band.
SIZE_BAND_BY_LABEL = {
    "Solo": 1,
    "2-9 staff": 2,
    "10-19 staff": 2,
    "Under 20 staff": 2,
    "20-99 staff": 3,
    "100-499 staff": 4,
    "500-999 staff": 5,
    "1,000-4,999 staff": 6,
    "5,000-9,999 staff": 7,
    "10,000+ staff": 8,
    "Can't say": 9,
}
# Company-size bands as (band, name, minimum headcount, maximum headcount).
SIZE_BANDS = (
    (1, "Solo", 1, 1),
    (2, "Under 20", None, 19),
    (3, "20-99", 20, 99),
    (4, "100-499", 100, 499),
    (5, "500-999", 500, 999),
    (6, "1000-4999", 1000, 4999),
    (7, "5000-9999", 5000, 9999),
    (8, "10000+", 10000, None),
    (9, "Unsure", None, None),
)
SOLO_BAND, UNSURE_BAND = 1, 9

# Years of coding: bottom- and top-coded labels, and the bands with their inclusive upper bounds.
UNDER_ONE_YEAR = "Under 1 year"
OVER_MAX_YEARS = "Over 50 years"
MAX_YEARS = 50
EXPERIENCE_BANDS = ("0-2", "3-5", "6-10", "11-20", "21+")
EXPERIENCE_LIMITS = (2, 5, 10, 20)

# Inclusive ranges of plausible yearly pay and of the satisfaction score.
PLAUSIBLE_PAY = (1_000, 1_000_000)
SATISFACTION_SCALE = (0, 10)
FIRST_SATISFACTION_VINTAGE = 2024

# Shares based on fewer respondents than this are suppressed.
MIN_PUBLISHABLE_SAMPLE_SIZE = 100

# Critical z-value for all 95% confidence intervals.
Z_95 = 1.96

# Statistics service: the national territory code, and the codes of the two geographic levels.
NATION_CODE = "1"
NATION_LEVEL, TERRITORY_LEVEL = "1", "3"
# The first digit of a territory code is its macro-region.
MACRO_REGIONS = {
    "1": "North",
    "2": "Northeast",
    "3": "Southeast",
    "4": "South",
    "5": "Centre-West",
}

# Conventional symbols published in place of a numeric value.
SYMBOL_MEANINGS = {
    "-": "true_zero",
    "..": "not_applicable",
    "...": "not_available",
    "x": "suppressed",
}

# Variable codes and the measures they map to.
PERSONS_VARIABLE, SHARE_VARIABLE = "4090", "12965"
TELEWORK_MEASURES = {
    PERSONS_VARIABLE: "persons_k",
    "4091": "persons_cv",
    SHARE_VARIABLE: "share_pct",
    "12966": "share_cv",
}

# Precision bands of a coefficient of variation (CV, in percent), with their inclusive upper bounds.
CV_BANDS = ("Exact", "Excellent", "Good", "Fair", "Poor", "Imprecise")
CV_LIMITS = (0, 5, 15, 30, 50)
RELIABLE_CV, USABLE_CV = 15, 30

# Earliest year covered by the labour statistics.
FIRST_STATISTICS_YEAR = 2012
# Telework was measured once, in the last quarter of this year.
TELEWORK_YEAR = 2022
TELEWORK_QUARTER = "202204"

# Telework modes. Each is a subset of its parent; MODE_BOTH_LOCATIONS is the intersection of
# MODE_AT_HOME and MODE_AWAY_FROM_HOME.
MODE_TOTAL = "59803"
MODE_REMOTE_WORK = "59804"
MODE_TELEWORK = "59805"
MODE_AT_HOME = "59806"
MODE_AWAY_FROM_HOME = "59807"
MODE_BOTH_LOCATIONS = "59808"
MODES = (
    MODE_TOTAL,
    MODE_REMOTE_WORK,
    MODE_TELEWORK,
    MODE_AT_HOME,
    MODE_AWAY_FROM_HOME,
    MODE_BOTH_LOCATIONS,
)
TELEWORK_MODES = (MODE_TELEWORK, MODE_AT_HOME, MODE_AWAY_FROM_HOME, MODE_BOTH_LOCATIONS)
NATION_ONLY_MODES = (MODE_AWAY_FROM_HOME, MODE_BOTH_LOCATIONS)
MODE_PARENTS = {
    MODE_REMOTE_WORK: MODE_TOTAL,
    MODE_TELEWORK: MODE_REMOTE_WORK,
    MODE_AT_HOME: MODE_TELEWORK,
    MODE_AWAY_FROM_HOME: MODE_TELEWORK,
    MODE_BOTH_LOCATIONS: MODE_TELEWORK,
}

# Economic activity codes that need special handling. Exclude the total and the subgroup from sums.
ALL_ACTIVITIES = "47946"
INDUSTRY = "47948"
TECH_PROXY = "56624"
INDUSTRY_SUBGROUP = "60031"
