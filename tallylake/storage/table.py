"""Table definitions: layer, name, keys and validation rules."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallylake.operators.rules import Rules

LAYERS = ("bronze", "silver", "gold")


def require_safe_identifier(name: str) -> str:
    """Return `name`, raising `ValueError` if it is unsafe in a path or SQL identifier."""
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"invalid name {name!r}: use lower-case letters, digits and underscores"
        )
    return name


@dataclass(frozen=True)
class Table:
    """A table identified by layer and name. Writes must pass `rules`; keys are stored as metadata.

    A `batched` table is partitioned by write batch and supports appends.
    """

    layer: str
    name: str
    primary_key: Sequence[str] = field(default=(), compare=False)
    rules: Rules = field(default_factory=Rules, compare=False)
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict, compare=False)
    batched: bool = field(default=False, compare=False)

    def __post_init__(self):
        require_safe_identifier(self.name)
        if self.layer not in LAYERS:
            raise ValueError(f"invalid layer {self.layer!r}: use one of {LAYERS}")

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def constraints(self) -> dict[str, str]:
        """The keys and rules as table properties."""
        properties = {
            f"constraint.{name}": rule for name, rule in self.rules.predicates.items()
        }
        if self.primary_key:
            properties["constraint.primary_key"] = ", ".join(self.primary_key)
        for column, parent in self.foreign_keys.items():
            properties[f"constraint.foreign_key.{column}"] = (
                f"{parent}({parent.primary_key[0]})"
            )
        return properties


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop the audit and metadata columns, whose names start with an underscore."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))
