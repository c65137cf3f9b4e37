"""Load the Gold star schema from the stored Silver tables."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallylake.errors import RuleViolationError
from tallylake.gold import dimensions, facts, tables
from tallylake.gold.integrity import audit_dimensions, audit_fact
from tallylake.load import Load
from tallylake.monitoring.results import (
    DEFENSIVE_GUARD,
    FACTS_STAGE,
    FAILED,
    PASSED,
    CheckMetadata,
    CheckResult,
)
from tallylake.monitoring.store import store_results_and_apply_gate
from tallylake.runtime import run_concurrently, create_literal_df
from tallylake.silver.store import store_tables
from tallylake.silver.tables import (
    OCCUPATION,
    RESPONDENTS,
    STAR_SOURCES,
    TELEWORK,
    Silver,
)
from tallylake.storage.lakehouse import StagedWrite
from tallylake.storage.table import Table


class FactLoadSpec(NamedTuple):
    """A fact table with its source, its builder and the id of its integrity check."""

    check_id: str
    table: Table
    source: Table
    build: Callable[[DataFrame], DataFrame]


FACT_LOAD_SPECS = (
    FactLoadSpec("C15.1", tables.FACT_RESPONSE, RESPONDENTS, facts.build_response_fact),
    FactLoadSpec("C15.2", tables.FACT_TELEWORK, TELEWORK, facts.build_telework_fact),
    FactLoadSpec(
        "C15.3", tables.FACT_OCCUPATION, OCCUPATION, facts.build_occupation_fact
    ),
)
_KEY_VIOLATION_COLUMNS = ("unknown_key_rows", "null_key_rows", "repeated_key_rows")


def store_dimensions(load: Load) -> DataFrame:
    """Stage, audit and publish the seven dimensions, and return the audit results.

    No dimension is overwritten if any of them fails key validation.
    """
    lake = load.lake
    silver = Silver(load.raw, load.lake)
    respondents = silver.respondents
    telework = silver.telework
    occupation = silver.occupation
    builders = {
        tables.DIM_GEOGRAPHY: partial(
            dimensions.build_geography,
            telework,
            occupation,
            load.raw.territories,
            respondents,
        ),
        tables.DIM_PERIOD: partial(
            dimensions.build_periods, respondents, telework, occupation
        ),
        tables.DIM_PROFILE: partial(dimensions.build_profiles, respondents),
        tables.DIM_MODE: partial(dimensions.build_modes, telework),
        tables.DIM_ACTIVITY: partial(dimensions.build_activities, occupation),
        tables.DIM_ARRANGEMENT: partial(
            dimensions.build_arrangements, silver.crosswalk
        ),
        tables.DIM_COMPANY_SIZE: partial(dimensions.build_company_sizes, load.spark),
    }

    def stage_dimension(table: Table) -> StagedWrite:
        return lake.stage(table, builders[table]())

    staged = run_concurrently(
        load.spark, [partial(stage_dimension, table) for table in builders]
    )
    audit = audit_dimensions({write.table: write.rows for write in staged})
    audit_rows = audit.collect()
    if failures := [row.asDict() for row in audit_rows if not row.sound]:
        raise RuleViolationError(
            f"the dimensions stay as they were; these have faulty keys: {failures}"
        )
    run_concurrently(load.spark, [partial(lake.publish, write) for write in staged])
    return create_literal_df(load.spark, audit_rows, audit.schema).drop("sound")


def store_facts(
    load: Load, fact_loads: Sequence[FactLoadSpec] = FACT_LOAD_SPECS
) -> None:
    """Overwrite the fact tables, resolving foreign keys against the stored dimensions."""
    lake = load.lake

    def store_fact(spec: FactLoadSpec) -> None:
        dim_keys = {
            key: lake.read(dimension).select(*dimension.primary_key)
            for key, dimension in spec.table.foreign_keys.items()
        }
        lake.replace(
            spec.table,
            facts.resolve_dimension_keys(spec.build(lake.read(spec.source)), dim_keys),
        )

    run_concurrently(load.spark, [partial(store_fact, spec) for spec in fact_loads])


def store_star_schema(load: Load) -> None:
    """Write the star schema's Silver source tables, then its dimensions and facts."""
    store_tables(load, STAR_SOURCES)
    store_dimensions(load)
    store_facts(load)


def check_facts(load: Load) -> DataFrame:
    """Audit the stored facts, saving the results before the quality gate can fail a strict run."""
    lake = load.lake

    def run_audit(spec: FactLoadSpec) -> CheckResult:
        counts = audit_fact(
            spec.table, lake.read(spec.table), lake.read(spec.source)
        ).first()
        return _integrity_result(spec, counts.asDict())

    results = run_concurrently(
        load.spark, [partial(run_audit, spec) for spec in FACT_LOAD_SPECS]
    )
    store_results_and_apply_gate(
        load, FACTS_STAGE, results, [spec.check_id for spec in FACT_LOAD_SPECS]
    )
    rows = [
        (spec.check_id, spec.table.name, *result.figures.values(), result.outcome)
        for spec, result in zip(FACT_LOAD_SPECS, results, strict=True)
    ]
    metrics_ddl = ", ".join(f"{name} bigint" for name in results[0].figures)
    schema = f"check_id string, fact_name string, {metrics_ddl}, outcome string"
    return create_literal_df(load.spark, rows, schema)


def _integrity_result(spec: FactLoadSpec, counts: dict[str, int]) -> CheckResult:
    row_count_diff = abs(counts["silver_rows"] - counts["fact_rows"])
    affected_rows = row_count_diff + sum(
        counts[name] for name in _KEY_VIOLATION_COLUMNS
    )
    metadata = CheckMetadata(
        check_id=spec.check_id,
        checked_table=str(spec.table),
        checked_attribute=", ".join(spec.table.foreign_keys),
        quality_dimension="integrity",
        standard_dimension="completeness",
        check_class=DEFENSIVE_GUARD,
        severity="high",
        expected="as many rows as Silver, and no unknown, null or repeated key",
        treatment="Reload the dimensions from the same Silver tables, then the fact.",
    )
    return CheckResult(
        metadata, FAILED if affected_rows else PASSED, counts, affected_rows
    )
