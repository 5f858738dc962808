"""Reference DuckDB SQL that defines each query's expected result independently of Spark.

A query's SQL is in a `.sql` file named after the query, next to its module. A directive such as
`-- uses: rides, city_versions` includes other SQL files from this package as common table
expressions (CTEs). The statements expect tables to be registered as views, and return
timezone-naive UTC timestamps.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE = Path(__file__).parent


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the full SQL for a query function, or None if it has no SQL file because its result isn't exactly defined."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        complete(path.read_text(encoding="utf-8"), path.parent)
        if path.exists()
        else None
    )


def complete(statement: str, search_dir: Path = _PACKAGE) -> str:
    """Prepend a statement's dependencies as CTEs, searching `search_dir` first and then this package."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        directives = re.findall(r"^-- uses: (.+)", sql, re.MULTILINE)
        for name in (
            name for directive in directives for name in directive.split(", ")
        ):
            if name not in ctes:
                path, *_ = [
                    *search_dir.glob(f"{name}.sql"),
                    *_PACKAGE.rglob(f"{name}.sql"),
                ]
                dependency_sql = path.read_text(encoding="utf-8")
                resolve_dependencies(dependency_sql)
                ctes[name] = dependency_sql

    resolve_dependencies(statement)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{sql}\n)" for name, sql in {**ctes, "result": statement}.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"
