"""Single-node reference queries for the jobs, written in DuckDB SQL.

The queries are in the `sql` folder next to each job's code and favour readability over
scalability. The tests compare every job's output with its reference query. Each file reads the
raw tables by name and declares its dependencies on other files with `-- uses: first, second`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text("utf-8") for file in files}


def names() -> set[str]:
    """Return the names of the available reference queries."""
    return set(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def build_statement(name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    definitions = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in cte_names
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
