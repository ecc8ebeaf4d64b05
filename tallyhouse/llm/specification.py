"""DuckDB reference queries that specify the reports' output, as far as SQL can express it."""

from pathlib import Path


def load_sql_specification(name: str) -> str:
    """Read the query in ``sql/<name>.sql``, which expects views named after the tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
