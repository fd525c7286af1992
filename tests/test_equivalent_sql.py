"""Test that jobs with an equivalent SQL query return the same rows as that query in DuckDB."""

import duckdb
import pytest

from stitchwork.cli import discover_jobs
from stitchwork.plans import equivalent_sql
from stitchwork.plans.dataset import SCHEMAS
from tests.helpers import assert_rows, get_reference_model, collect_rows

JOBS_WITH_SQL = [
    name for name in discover_jobs() if hasattr(equivalent_sql, name.upper())
]


def run_sql(job_name, input_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(
            getattr(equivalent_sql, job_name.upper())
        ).to_arrow_table()


def round_to_nine_digits(rows):
    """Format floats to nine significant digits, since summation order affects the last digits."""
    return [
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in rows
    ]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("source", ["sample"])
def test_job_matches_sql(job_result, tables, name):
    expected = run_sql(name, tables.folder)
    assert job_result.column_names == expected.column_names
    assert_rows(
        round_to_nine_digits(collect_rows(job_result)),
        round_to_nine_digits(collect_rows(expected)),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sql_matches_model_on_edge_cases(odd, name):
    actual = collect_rows(run_sql(name, odd.folder))
    assert_rows(
        round_to_nine_digits(actual),
        round_to_nine_digits(get_reference_model(name)(odd)),
    )
