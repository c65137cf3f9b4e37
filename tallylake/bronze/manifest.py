"""Reconcile loaded row counts against the batch manifest."""

from pyspark.sql import DataFrame

from tallylake.operators.reshape import named


def reconcile_batches(responses_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return declared and loaded row counts and a verdict per batch in the manifest or the data."""
    loaded_df = responses_df.groupBy("batch_id").agg(*named(found="count(*)"))
    declared_df = batches_df.selectExpr("batch_id", "declared_rows", "true AS listed")
    return declared_df.join(loaded_df, "batch_id", "full").selectExpr(
        "batch_id",
        "declared_rows",
        "coalesce(found, 0) AS loaded_rows",
        "coalesce(found, 0) - declared_rows AS difference",
        """CASE WHEN listed IS NULL THEN 'unlisted'
                WHEN found IS NULL THEN 'not_delivered'
                WHEN declared_rows IS NULL THEN 'undeclared'
                WHEN found <> declared_rows THEN 'mismatch'
                ELSE 'ok' END AS verdict""",
    )
