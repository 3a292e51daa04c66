"""Independent DuckDB SQL reference implementations used to verify query results in tests.

Each ``.sql`` file is stored next to its query and can reference any other by name, as if it were a view.
"""

from __future__ import annotations

import re
from pathlib import Path

from cohortwise.functions.text import WHITE_SPACE

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL files, without extensions."""
    return sorted(_SQL_FILES)


def build_sql(name: str) -> str:
    """Build a self-contained statement for the named SQL file, including its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SQL_FILES and dependency not in sql_by_name:
                add_cte(dependency)
        sql_by_name[cte_name] = sql.replace(":white_space", f"'{WHITE_SPACE}'")

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
