"""Exceptions raised for expected job failures."""


class DataError(Exception):
    """The job cannot process the data; retrying with the same input won't help."""


class RuleViolationError(DataError):
    """A candidate table failed its validation rules and was not published."""


class QualityCheckError(DataError):
    """A data quality check failed in strict mode; a non-strict run would only report it."""


class ModelError(DataError):
    """The model has no unique finite fit on this data."""


class RunInProgressError(Exception):
    """Another run holds the lakehouse lock."""
