"""Overwrite a vintage's table with a single delivery, provided it passes validation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallylake.codebook import VINTAGES
from tallylake.functions.numbers import number, whole_number
from tallylake.operators.reshape import named, union_all
from tallylake.operators.rules import Rules, count_violations
from tallylake.runtime import collect_bounded, run_concurrently, create_literal_df
from tallylake.silver.tables import KNOWN_VINTAGE, RESPONDENT_RANGES
from tallylake.storage.lakehouse import Lakehouse
from tallylake.storage.table import Table

DELIVERY_RULES = Rules(
    checks={
        "null_ids": "respondent_id IS NOT NULL",
        "bad_vintage": KNOWN_VINTAGE,
        "bad_pay": RESPONDENT_RANGES["pay_range"],
        "bad_satisfaction": RESPONDENT_RANGES["satisfaction_range"],
    },
    unique=("respondent_id",),
    nulls_repeat=False,
)
DELIVERY_VERDICTS = Table(
    "silver", "delivery_verdicts", primary_key=("vintage", "batch_id")
)


def delivery_table(vintage: int) -> Table:
    """Return the table definition for a vintage's latest accepted delivery."""
    return Table("silver", f"delivery_{vintage}", ("respondent_id",), DELIVERY_RULES)


def _with_checked_values(responses: DataFrame) -> DataFrame:
    return responses.withColumns(
        {
            "respondent_id": whole_number("response_id"),
            "pay": number("converted_comp_yearly"),
            "satisfaction": number("job_sat"),
        }
    )


def validate_deliveries(responses: DataFrame) -> DataFrame:
    """Return rule violation counts, ingestion time and an `accepted` flag per vintage and batch."""
    key_cols = list(DELIVERY_VERDICTS.primary_key)
    violations = count_violations(
        _with_checked_values(responses), DELIVERY_RULES, by=key_cols
    )
    ingest_times = responses.groupBy(*key_cols).agg(
        *named(_ingested_at="max(ingested_at)")
    )
    total = " + ".join([*DELIVERY_RULES.checks, "repeated_keys"])
    return violations.join(ingest_times, key_cols).withColumn(
        "accepted", expr(f"{total} = 0")
    )


def overwrite_if_valid(lake: Lakehouse, responses: DataFrame) -> DataFrame:
    """Overwrite each vintage's table with its latest accepted delivery.

    Each write is a full overwrite, so earlier accepted deliveries are skipped. If a vintage has no
    accepted delivery, its table is unchanged. Returns the validation results for all deliveries.
    """
    results = lake.replace(DELIVERY_VERDICTS, validate_deliveries(responses))
    latest_accepted = (
        results.filter("accepted")
        .groupBy("vintage")
        .agg(*named(batch_id="max(struct(_ingested_at, batch_id)).batch_id"))
    )
    batches = collect_bounded(latest_accepted, len(VINTAGES), "accepted vintages")

    def overwrite_table(vintage: int, batch_id: int) -> None:
        delivery = responses.filter(f"vintage = {vintage} AND batch_id = {batch_id}")
        lake.replace(delivery_table(vintage), _with_checked_values(delivery))

    run_concurrently(
        lake.spark, [partial(overwrite_table, *batch) for batch in batches]
    )
    flagged = results.join(
        _read_stored_deliveries(lake), list(DELIVERY_VERDICTS.primary_key), "left"
    )
    return flagged.fillna({"in_table": False}).drop("_ingested_at")


def _read_stored_deliveries(lake: Lakehouse) -> DataFrame:
    """Return the keys of the deliveries currently stored in the per-vintage tables."""
    empty_df = create_literal_df(lake.spark, [], "vintage int, batch_id bigint")
    tables = filter(lake.exists, map(delivery_table, VINTAGES))
    stored_keys = union_all(
        [empty_df, *(lake.read(table).select(*empty_df.columns) for table in tables)]
    )
    return stored_keys.distinct().withColumn("in_table", lit(True))
