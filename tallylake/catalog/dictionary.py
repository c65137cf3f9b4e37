"""Load the manually maintained descriptions of all stored tables and views from `entries/*.toml`.

An entry has a `comment`, a `source`, and `columns`, each with description, domain and lineage.
It may inherit columns from upstream tables (`copies`) and from column groups common to several
entries (`shares`). A table with one row per person lists its `quasi_identifiers`: answers that
could be combined to re-identify a respondent.
"""

import tomllib
from functools import cache
from importlib.resources import files

from tallylake.codebook import ANSWER_COLUMNS
from tallylake.storage.registry import Annotations
from tallylake.storage.table import Table

DOMAIN_MARK, LINEAGE_MARK = "Domain:", "Lineage:"
PERSONAL_DATA_TAG = "tag.personal_data"
QUASI_IDENTIFIERS_TAG = "tag.quasi_identifiers"

# Licence and refresh frequency of each source.
SOURCES = {
    "survey": ("terms of the survey's publisher", "yearly"),
    "telework statistics": ("public official statistics", "single edition"),
    "employment statistics": ("public official statistics", "quarterly"),
    "all sources": (
        "terms of the survey's publisher and public official statistics",
        "every load",
    ),
    "hand-kept": ("own work", "on demand"),
    "load": ("own work", "every load"),
}


def column_comment(description: str, domain: str, lineage: str) -> str:
    return f"{description} {DOMAIN_MARK} {domain}. {LINEAGE_MARK} {lineage}."


def is_documented(comment: str | None) -> bool:
    """Return whether a column comment contains a description, domain and lineage, in that order."""
    description, marker, rest = (comment or "").partition(DOMAIN_MARK)
    return bool(description.strip() and marker) and LINEAGE_MARK in rest


@cache
def _entries() -> dict[str, dict]:
    entries = {}
    for resource in files(__package__).joinpath("entries").iterdir():
        entries |= tomllib.loads(resource.read_text("utf-8"))
    raw_answer_entry = ["An answer as delivered.", "raw text", "the delivered file"]
    entries["survey_responses"]["columns"] |= dict.fromkeys(
        ANSWER_COLUMNS, raw_answer_entry
    )
    return entries


def _get_column_entries(name: str) -> dict[str, list[str]]:
    entry = _entries()[name]
    columns = {
        column: [description, domain, f"{parent}.{column}"]
        for parent in entry.get("copies", [])
        for column, (description, domain, _) in _get_column_entries(parent).items()
    }
    for group in entry.get("shares", []):
        columns |= _get_column_entries(group)
    return columns | entry.get("columns", {})


def get_annotations(table: Table) -> Annotations:
    """Return the comments and tags of a table or view, or empty annotations if it has no entry."""
    is_vintage_table = table.layer == "bronze" and table.name.startswith("results_")
    name = "results" if is_vintage_table else table.name
    entry = _entries().get(name)
    if entry is None:
        return Annotations()
    licence, refresh_frequency = SOURCES[entry["source"]]
    tags = {
        "tag.layer": table.layer,
        "tag.source": entry["source"],
        PERSONAL_DATA_TAG: "anonymised" if "quasi_identifiers" in entry else "none",
        "tag.licence": licence,
        "tag.refresh": refresh_frequency,
        QUASI_IDENTIFIERS_TAG: ",".join(entry.get("quasi_identifiers", [])),
    }
    comments = {
        column: column_comment(*parts)
        for column, parts in _get_column_entries(name).items()
    }
    return Annotations(entry["comment"], comments, tags)
