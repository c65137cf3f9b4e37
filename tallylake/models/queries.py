"""Entry points that fit the models directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.models import remote_work
from tallylake.models.cells import collect_cells, build_model_cells
from tallylake.models.logit import LogitFit
from tallylake.models.raking import raked_remote_shares
from tallylake.silver.tables import Silver
from tallylake.storage.lakehouse import Lakehouse


def _fit_model(spark: SparkSession, data_dir: str) -> LogitFit:
    return remote_work.fit_remote_work(Silver.derive(spark, data_dir).respondents)


def remote_model_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate respondents into the factor combinations used to fit the models."""
    return build_model_cells(Silver.derive(spark, data_dir).respondents)


def remote_logit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the remote-work model, and return each level's odds ratio vs. its baseline."""
    stored = remote_work.store_model(
        Lakehouse.scratch(spark), _fit_model(spark, data_dir)
    )
    return remote_work.select_model_terms(stored)


def remote_logit_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the adjusted change in the odds of remote work from one vintage to another."""
    return remote_work.vintage_contrasts(spark, _fit_model(spark, data_dir))


def remote_logit_cell_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cell fitted values and residuals for diagnosing overdispersion."""
    return remote_work.score_cells(spark, _fit_model(spark, data_dir))


def raked_remote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each vintage's remote share jointly for employment, country and experience."""
    return raked_remote_shares(
        spark, collect_cells(Silver.derive(spark, data_dir).respondents)
    )
