"""Reference DuckDB SQL for the named queries, written for clarity rather than scale.

Each file defines a view over the dataset's tables and may select from the other files by name.
The statements assume that the connection's time zone is UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_statements() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the statement ``name``, recursively inlining its dependencies as common table expressions."""
    sql = (files(__name__) / f"{name}.sql").read_text()
    dependencies = sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)).intersection(list_statements())
    )
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_statement(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
