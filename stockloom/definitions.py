"""Reference SQL definitions of the named queries, used to validate their results locally with DuckDB.

Each is stored next to its job as `<package>/sql/<name>.sql`, uses the query's default parameters, and may select from
the source tables and from other definitions. They are written to be easy to verify rather than fast.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the source tables, with the definition and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8").strip()
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
