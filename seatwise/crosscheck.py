"""DuckDB SQL reference implementations of the jobs, used to verify results on data that fits on one machine.

Each statement is stored in a file named after its result, in the ``sql`` directory next to the job. It selects from the
input tables and from the dependencies declared in its ``-- uses: a, b`` directive. A ``-- reads: a as t`` directive
overrides the table or statement ``t`` with statement ``a``, including within dependencies.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)", re.MULTILINE)
_READS_PATTERN = re.compile(r"^-- reads: (\w+) as (\w+)", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for ``name``, with all its dependencies inlined as CTEs."""
    overrides = {
        table: build_statement(source)
        for source, table in _READS_PATTERN.findall(_load_sql_files()[name])
    }
    ctes = {
        cte_name: sql
        for cte_name, sql in _resolve_ctes(name).items()
        if cte_name not in overrides
    }
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in (overrides | ctes).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for dep in re.findall(
        r"\w+", ",".join(_USES_PATTERN.findall(_load_sql_files()[name]))
    ):
        ctes |= (
            {dep: build_statement(dep)}
            if _READS_PATTERN.search(_load_sql_files()[dep])
            else _resolve_ctes(dep)
        )
    return {**ctes, name: _load_sql_files()[name]}
