"""Model of remote-work odds by vintage, controlling for employment type, country and experience."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.codebook import EXPERIENCE_BANDS, VINTAGES
from tallylake.models.cells import collect_cells
from tallylake.models.logit import Effect, LogitFit, fit_logit
from tallylake.runtime import create_literal_df
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.table import Table

BASELINES = {
    "vintage": VINTAGES[0],
    "tie": "Employee",
    "place": "Rest",
    "experience_band": EXPERIENCE_BANDS[0],
}
# Year-over-year contrasts, plus one spanning the period before the answer options changed.
VINTAGE_CONTRASTS = ((2023, 2022), (2024, 2023), (2025, 2024), (2024, 2022))

MODEL_TABLE = Table(
    "gold", "remote_logit_model", ("row_type", "factor", "category", "baseline")
)
TERM, CONTRAST = "term", "contrast"
_EFFECT_SCHEMA = ", ".join(f"{name} double" for name in Effect._fields)
_MODEL_SCHEMA = f"""row_type string, factor string, category string, baseline string,
    {_EFFECT_SCHEMA}, cells bigint, respondents bigint, remote bigint, dispersion double"""


def fit_remote_work(respondents: DataFrame) -> LogitFit:
    return fit_logit(collect_cells(respondents), BASELINES, trials="n", hits="remote")


def _testable_contrasts(fit: LogitFit) -> list[tuple[int, int]]:
    return [
        pair
        for pair in VINTAGE_CONTRASTS
        if all(fit.has_level("vintage", v) for v in pair)
    ]


def store_model(lake: Lakehouse, fit: LogitFit) -> DataFrame:
    """Overwrite the model table with each term's effect vs. baseline and the vintage contrasts."""
    comparisons = [
        (TERM, factor, level, BASELINES[factor]) for factor, level in fit.terms
    ]
    comparisons += [(CONTRAST, "vintage", *pair) for pair in _testable_contrasts(fit)]
    n_workers = sum(cell.n for cell in fit.cells)
    n_remote = sum(cell.remote for cell in fit.cells)
    fit_stats = (len(fit.cells), n_workers, n_remote, fit.dispersion)
    rows = [
        (
            row_type,
            factor,
            str(level),
            str(baseline),
            *fit.contrast(factor, level, baseline),
            *fit_stats,
        )
        for row_type, factor, level, baseline in comparisons
    ]
    return lake.replace(MODEL_TABLE, create_literal_df(lake.spark, rows, _MODEL_SCHEMA))


def clear_model(lake: Lakehouse) -> None:
    """Truncate the model table so that a stale fit isn't mistaken for a current one."""
    lake.replace(MODEL_TABLE, create_literal_df(lake.spark, [], _MODEL_SCHEMA))


def select_model_terms(model: DataFrame) -> DataFrame:
    """Filter the model table to its term rows."""
    return model.filter(f"row_type = '{TERM}'").drop("row_type")


def vintage_contrasts(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """Return the adjusted change in odds for each contrast whose vintages are both in the data."""
    rows = [
        (*pair, *fit.contrast("vintage", *pair)) for pair in _testable_contrasts(fit)
    ]
    return create_literal_df(
        spark, rows, f"vintage int, baseline_vintage int, {_EFFECT_SCHEMA}"
    )


def score_cells(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """Return each cell with its fitted probability, expected count and Pearson residual."""
    scores = zip(fit.cells, fit.fitted.tolist(), fit.residuals.tolist(), strict=True)
    rows = [
        (*cell, fitted, cell.n * fitted, residual) for cell, fitted, residual in scores
    ]
    schema = """vintage int, tie string, place string, experience_band string, n bigint,
                remote bigint, fitted double, expected double, pearson_residual double"""
    return create_literal_df(spark, rows, schema)
