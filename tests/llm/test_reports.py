"""Check the built-in reports against their SQL specifications on the sample tables."""

import duckdb
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.specification import load_sql_specification
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("report", "name"),
    [
        (queries.repeated_passage_report, "repeated_passage_report"),
        (queries.near_duplicate_report, "near_duplicate_report"),
        (queries.contamination_report, "contamination_report"),
        (queries.quality_report, "base_quality_statistics"),
        (queries.license_report, "base_license_places"),
    ],
)
def test_report_matches_sql_specification(spark, sample_dir, report, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    expected = connection.sql(load_sql_specification(name))
    result_df = report(spark, sample_dir)
    assert result_df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(result_df.select(expected.columns), expected.fetchall())
