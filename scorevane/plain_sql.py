"""Reference DuckDB queries over the input tables, used to independently validate the Spark jobs.

Each ``.sql`` file sits next to the code it validates. A ``-- uses: a, b`` line declares dependencies on
other files, which are included as CTEs under their names.
"""

import re
from pathlib import Path


def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_plain_sql(name: str) -> str:
    """Return the named query as a self-contained statement, with its dependencies inlined as CTEs."""
    paths, ctes = sql_files(), {}

    def add_cte(query_name: str) -> None:
        sql = paths[query_name].read_text("utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(query_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
