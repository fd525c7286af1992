"""Helpers for building small test inputs and comparing DataFrames with expected rows."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tests.model import event_jobs, message_jobs, table_jobs

BASE_TIME = datetime(2024, 4, 3, tzinfo=UTC)


def time_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows, schema):
    """Build an Arrow table with a Spark DDL schema from tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_rows(table):
    """Collect a DataFrame or Arrow table as tuples, converting tz-aware timestamps to UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def evaluate_column_function(spark, function, inputs, dtype="string"):
    """Apply a column function to each input and return the results in input order."""
    df = make_df(
        spark, list(enumerate(inputs)), f"place int, input {dtype}"
    ).repartition(1)
    results = dict(collect_rows(df.select("place", function(col("input")))))
    return [results[index] for index in range(len(inputs))]


def comparable(value):
    if isinstance(value, dict):
        return comparable(list(value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    if isinstance(value, bool):
        return str(value), bool
    return ("nan", float) if isinstance(value, float) and math.isnan(value) else value


def assert_rows(actual, expected):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts = Counter(
        map(comparable, actual if isinstance(actual, list) else collect_rows(actual))
    )
    expected_counts = Counter(map(comparable, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}\n"
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_job_schema(result, job_name):
    """An Arrow table has the names and types that ``job_columns.txt`` gives for the job."""
    lines = Path(__file__).with_name("job_columns.txt").read_text().splitlines()
    expected_schema = StructType.fromDDL(
        dict(line.split(": ", 1) for line in lines)[job_name]
    )
    actual_schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    assert actual_schema.simpleString() == expected_schema.simpleString()


def get_reference_model(job_name):
    """Return the reference function that computes a job's exact rows, or None if there is none."""
    modules = message_jobs, event_jobs, table_jobs
    return next(
        filter(None, (getattr(module, job_name, None) for module in modules)), None
    )
