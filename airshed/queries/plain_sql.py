"""DuckDB SQL reference implementations of the queries, used to test the Spark plans.

Each file in ``sql/`` is one ``SELECT`` over the input tables and the results of other files. The
statements favour obvious correctness over performance: for example, they rank every station for
every school. The macros ``$trim(c)``, ``$number(c)`` and ``$coordinate(c)`` clean a text column.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _parse_number(text: str) -> str:
    trimmed = _trim(text)
    value = f"TRY_CAST({trimmed} AS DOUBLE)"
    return f"if(regexp_full_match({trimmed}, '{_DECIMAL_PATTERN}') AND isfinite({value}), {value}, NULL)"


def _parse_coordinate(text: str) -> str:
    return _parse_number(f"replace({text}, ',', '.')")


_CLEANERS = {"trim": _trim, "number": _parse_number, "coordinate": _parse_coordinate}


def list_statement_names() -> set[str]:
    """Return the names of the queries and intermediate results that have a SQL file."""
    return {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}


def resolve_statements(name: str) -> dict[str, str]:
    """Return the macro-expanded SQL for ``name`` and its dependencies, in dependency order."""
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    statement_names = list_statement_names()
    dependencies = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
        if source in statement_names and source not in dependencies:
            dependencies |= resolve_statements(source)
    expanded = re.sub(
        r"\$(\w+)\(([\w.]+)\)", lambda match: _CLEANERS[match[1]](match[2]), text
    )
    return {**dependencies, name: expanded}


def build_query_sql(name: str) -> str:
    """Build a single SQL statement over the input tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_statements(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
