"""Reference SQL for validating query results against DuckDB.

Each statement is stored next to its query as ``sql/<name>.sql``. It references the input tables by name and
may use the shared CTEs in ``wastelens/sql``.
"""

import re
from importlib import resources


def load_statement(package: str, name: str) -> str:
    """Load a SQL statement from ``package``, including the shared CTEs it needs to run."""
    return with_shared_relations(_read_sql(package, name))


def with_shared_relations(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` depends on, directly or transitively."""
    ctes: list[str] = []
    for cte_name, cte_sql in reversed(_shared_relations().items()):
        if re.search(rf"\b{cte_name}\b", " ".join([sql, *ctes])):
            ctes.insert(0, f"{cte_name} AS (\n{cte_sql})")
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


def has_statement(package: str, name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and ML queries do not."""
    return resources.files(package).joinpath(f"sql/{name}.sql").is_file()


def _shared_relations() -> dict[str, str]:
    """Return the shared CTE definitions by name. Each depends only on input tables and earlier CTEs."""

    def load_cte(name: str, source: str = "") -> str:
        return _read_sql("wastelens", name).replace("{source}", source)

    return {
        "sheet_lines": load_cte("sheet_lines"),
        "sheet_headers": load_cte("sheet_headers"),
        "landed_items": load_cte("landed_items"),
        "winning_updates": load_cte("winning_updates"),
        "merged_items": load_cte("merged_items"),
        "stripped_items": load_cte("stripped_items"),
        "dated_items": load_cte("dated", "waste_raw"),
        "dated_updates": load_cte("dated", "waste_updates"),
        "dated_sheets": load_cte("dated", "landed_items"),
        "dated_merged": load_cte("dated", "merged_items"),
        "dated_stripped": load_cte("dated", "stripped_items"),
        "cleaned_items": load_cte("cleaned", "dated_items"),
        "cleaned_sheets": load_cte("cleaned", "dated_sheets"),
        "cleaned_merged": load_cte("cleaned", "dated_merged"),
        "explored_items": load_cte("explored_items"),
        "processed_items": load_cte("processed_items"),
        "located_items": load_cte("located_items"),
    }


def _read_sql(package: str, name: str) -> str:
    return (
        resources.files(package).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )
