"""Registry of data quality checks with their inputs, metrics and outcome expressions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tallylake.answers.pay import describe_pay
from tallylake.codebook import TELEWORK_QUARTER
from tallylake.monitoring.results import FAILED, MEASURED, PASSED, RECORDED, REVIEW
from tallylake.operators.reshape import union_labelled
from tallylake.operators.tallies import sum_frequencies, with_unit_frequency
from tallylake.quality import drift, respondents, sheets, statistics
from tallylake.runtime import materialise
from tallylake.silver.cells import DATASETS
from tallylake.silver.tables import Silver


class CheckInputs(Silver):
    """Silver tables plus projections and frequency tables of raw responses and respondents.

    Inputs stay lazy until materialised for reuse, so a single check reads only what it needs.
    """

    @cached_property
    def sheets(self) -> DataFrame:
        return sheets.select_checked_columns(self.raw.survey_responses)

    @cached_property
    def answers(self) -> dict[str, DataFrame]:
        return dict.fromkeys(sheets.COUNTED_ANSWERS, with_unit_frequency(self.sheets))

    @cached_property
    def traits(self) -> DataFrame:
        return respondents.count_by_attributes(self.respondents)

    @cached_property
    def paired(self) -> DataFrame:
        return respondents.join_raw_responses(self.respondents, self.sheets)

    def share(self) -> None:
        """Materialise the `RESPONSE_CHECKS` inputs with one scan of raw responses and one join."""
        self.sheets = materialise(self.sheets)
        self.answers = sheets.count_answer_values(self.sheets)
        self.paired = materialise(self.paired)

    def share_traits(self) -> None:
        """Materialise respondent counts once for the `OTHER_CHECKS` that only need `traits`."""
        self.traits = materialise(sum_frequencies(self.traits))


def _outcome_sql(otherwise: str = FAILED) -> str:
    return f"IF(count_if(NOT passed) = 0, '{PASSED}', '{otherwise}')"


@dataclass(frozen=True)
class Check:
    """A check's evidence query and the SQL aggregates that compute its outcome and key metrics.

    The description shown in the results is defined under the same name in `checks.toml`.
    """

    evidence: Callable[[CheckInputs], DataFrame]
    figures: Mapping[str, str]
    outcome: str = f"'{MEASURED}'"


def _extract_audit(silver: Silver) -> DataFrame:
    audits = {
        d.name: statistics.audit_extracts(d.records(silver.raw), silver.set_aside(d))
        for d in DATASETS
    }
    return union_labelled("dataset", audits)


def _symbol_inventory(silver: Silver) -> DataFrame:
    symbols = {
        d.name: statistics.symbol_inventory(d.records(silver.raw)) for d in DATASETS
    }
    return union_labelled("dataset", symbols)


# Checks that read raw responses are grouped separately so that the rest need not wait for them.
RESPONSE_CHECKS = {
    "snapshot_regression_check": Check(
        lambda inputs: drift.snapshot_regression(
            inputs.sheets,
            inputs.crosswalk,
            inputs.respondents,
            inputs.answers["currency"],
        ),
        {"changed figures": "count_if(NOT passed)"},
        _outcome_sql(),
    ),
    "arrangement_option_drift": Check(
        lambda inputs: drift.option_drift(
            inputs.answers["remote_work"], inputs.crosswalk, inputs.question_grid
        ),
        {
            "unmapped labels": "count_if(status = 'unmapped')",
            "unused rules": "count_if(status = 'unused')",
            "new labels": "count_if(is_new)",
        },
        _outcome_sql(),
    ),
    "size_label_check": Check(
        lambda inputs: respondents.check_size_labels(inputs.paired),
        {
            "sizes without a band": "sum(unmapped)",
            "typographic quotes left": "sum(curly_left)",
        },
        _outcome_sql(),
    ),
    "response_id_uniqueness": Check(
        lambda inputs: sheets.check_id_uniqueness(inputs.sheets),
        {"repeated ids": "sum(repeated_ids)", "unreadable ids": "sum(bad_ids)"},
        _outcome_sql(),
    ),
    "years_censoring_report": Check(
        lambda inputs: sheets.check_years_censoring(inputs.answers["years_code"]),
        {
            "censored answers": "sum(low_label + high_label + capped)",
            "lost answers": "sum(lost)",
        },
        _outcome_sql(otherwise=REVIEW),
    ),
    "role_multivalue_loss": Check(
        lambda inputs: sheets.count_dropped_roles(inputs.answers["dev_type"]),
        {
            "answers with several roles": "sum(multi_valued)",
            "roles dropped": "sum(discarded)",
        },
        _outcome_sql(),
    ),
    "column_presence_by_vintage": Check(
        lambda inputs: drift.column_presence(
            inputs.sheets, inputs.raw.survey_batches, inputs.question_grid
        ),
        {
            "absent columns": "count_if(absence = 'structural')",
            "wholly blank columns": "count_if(absence = 'total')",
            "most wordings of a question": "max(wordings)",
        },
    ),
    "currency_format_check": Check(
        lambda inputs: sheets.check_currency_format(inputs.answers["currency"]),
        {
            "answers": "sum(filled)",
            "with a tab": "sum(with_tab)",
            "malformed": "sum(nonconforming)",
        },
    ),
    "published_count_reconciliation": Check(
        lambda inputs: sheets.reconcile_published_counts(
            inputs.sheets, inputs.raw.survey_batches
        ),
        {
            "rows beyond the published": "sum(gap)",
            "vintages explained": "count_if(explained)",
        },
    ),
    "nonresponse_structure": Check(
        lambda inputs: respondents.check_nonresponse(inputs.paired),
        {
            "workers": "sum(workers)",
            "skipped the workplace block": "sum(block_empty)",
            "of them went on": "sum(answered_elsewhere)",
        },
    ),
}
OTHER_CHECKS = {
    "stat_extract_audit": Check(
        _extract_audit,
        {
            "extracts without labels": "count_if(NOT header_ok)",
            "repeated cells": "sum(repeated_cells)",
            "rejected records": "sum(rejected_records)",
        },
        _outcome_sql(),
    ),
    "arrangement_completeness": Check(
        lambda inputs: respondents.completeness(inputs.traits),
        {
            "workers without arrangement": "sum(workers_missing)",
            "workers": "sum(workers)",
        },
        _outcome_sql(),
    ),
    "national_totals_check": Check(
        lambda inputs: statistics.reconcile_national_totals(
            inputs.telework, inputs.raw.published_totals
        ),
        {
            "largest difference": "max(abs(difference))",
            "not loaded": "count_if(loaded_k IS NULL)",
        },
        _outcome_sql(),
    ),
    "telework_hierarchy_check": Check(
        lambda inputs: statistics.check_mode_hierarchy(inputs.telework),
        {
            "places out of order": "count_if(NOT order_ok)",
            "national gap": "max(identity_gap)",
        },
        _outcome_sql(),
    ),
    "activity_total_check": Check(
        lambda inputs: statistics.check_activity_totals(inputs.occupation),
        {
            "largest deviation": "max(deviation)",
            "oversized subgroups": "count_if(subgroup_exceeds)",
        },
        _outcome_sql(),
    ),
    "suppression_availability_check": Check(
        lambda inputs: statistics.check_suppression(inputs.telework, inputs.occupation),
        {
            "suppressed cells": "sum(suppressed)",
            "of them with a number": "sum(suppressed_with_value)",
            "figures at unavailable levels": "sum(off_level_with_value)",
        },
        _outcome_sql(),
    ),
    "pay_distribution": Check(
        lambda inputs: describe_pay(inputs.respondents),
        {"values": "sum(n)", "implausible": "sum(flagged)", "largest": "max(max_pay)"},
    ),
    "country_sample_sizes": Check(
        lambda inputs: respondents.check_sample_sizes(inputs.traits),
        {
            "samples large enough": "count_if(publishable)",
            "smallest home sample": "min(IF(is_home, n_comparable, NULL))",
        },
    ),
    "stat_symbol_inventory": Check(
        _symbol_inventory,
        {
            "cells": "sum(cells)",
            "with an unknown symbol": "sum(IF(meaning = 'unknown', cells, 0))",
        },
    ),
    "precision_distribution": Check(
        lambda inputs: statistics.count_by_precision_band(inputs.telework),
        {"estimates": "sum(estimates)", "largest CV": "max(max_cv)"},
        f"IF(bool_or(unit_suspect), '{REVIEW}', '{MEASURED}')",
    ),
    "universe_gap": Check(
        lambda inputs: statistics.compare_worker_totals(
            inputs.telework, inputs.occupation_with(TELEWORK_QUARTER)
        ),
        {
            "places compared": "count(gap_k)",
            "largest gap in percent": "max(abs(gap_pct))",
        },
    ),
    "source_timeliness": Check(
        lambda inputs: statistics.check_timeliness(
            inputs.traits, inputs.telework, inputs.occupation
        ),
        {"most years behind the survey": "max(years_behind_survey)"},
        f"'{RECORDED}'",
    ),
}
CHECKS = RESPONSE_CHECKS | OTHER_CHECKS
