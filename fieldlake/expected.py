"""Load the DuckDB SQL that defines each query's expected result from its package's ``sql`` folder.

A statement declares dependencies in a ``-- uses: a, b`` line and selects from them like tables.
To run another statement against different input, it overrides the input table in a ``WITH`` clause
and selects from ``${a}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Return the reference SQL for query ``name``, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            _PLACEHOLDER_PATTERN.sub(
                lambda match: f"({load_expected_sql(match[1])})", sql
            ),
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
