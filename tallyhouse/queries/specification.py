"""Reference implementations of the queries in plain DuckDB SQL, used by tests to compute expected results.

``sql/<name>.sql`` is a single statement over the tables of a data directory. It may reference the relations
defined in ``sql/shared``, which this module prepends as CTEs.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def list_sql_queries(folder: Path = SQL_FOLDER) -> list[str]:
    return sorted(path.stem for path in folder.glob("*.sql"))


def load_query_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load a query's SQL and prepend the shared CTEs it depends on."""
    statement = (folder / f"{name}.sql").read_text(encoding="utf-8")
    shared_sql = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(SQL_FOLDER.glob("shared/*.sql"))
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for relation, definition in shared_sql.items():
            if relation not in ctes and re.search(rf"\b{relation}\b", sql):
                collect_ctes(definition)
                ctes[relation] = f"{relation} AS (\n{definition})"

    collect_ctes(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
