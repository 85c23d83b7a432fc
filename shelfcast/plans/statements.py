"""DuckDB SQL reference implementations of the exact queries, used to test the Spark plans.

Each file in `sql/` holds one SELECT. It may query the source tables, or any other file as a table of the same name.
"""

import re
from functools import cache
from importlib.resources import files


def list_statement_names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that includes its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    entries = (files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in entries
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_sql_files()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))
