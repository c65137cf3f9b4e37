"""Data quality checks. Each returns evidence rows; pass/fail checks add a `passed` column."""
