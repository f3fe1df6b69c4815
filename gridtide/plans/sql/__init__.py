"""Reference DuckDB SQL that defines the expected results of the predefined queries in tests.

A statement declares its dependencies in a `-- uses:` line. Alternatively, `${name}` inlines a
statement as a subquery, so it reads any tables that the outer statement has redefined. Timestamps
are returned in UTC without a time zone.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Return the named SQL statement with its dependencies included."""
    return with_dependencies(_render_sql(name))


def with_dependencies(statement: str) -> str:
    """Prepend the dependencies of `statement` as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in ctes:
                collect_dependencies(_render_sql(name))
                ctes[name] = _render_sql(name)

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"


def _render_sql(name: str) -> str:
    sql_dir = files(__name__) if has_sql(name) else files(__name__) / "shared"
    template = sql_dir.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"({expected_sql(match[1])})", template
    )
