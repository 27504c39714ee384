"""Test helpers for comparing results and running the SQL definitions."""

from collections import Counter
from configparser import ConfigParser
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from stockloom.definitions import build_definition_sql


class Stop(Exception):
    """Raised to simulate a job being killed."""


def run_sql(statement, source_dir):
    """Run a statement in DuckDB over the Parquet extracts in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name, source_dir):
    """Run the named SQL definition and return its rows as dicts."""
    return run_sql(build_definition_sql(name), source_dir).to_pylist()


def _to_tuples(table):
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row.values())
        for row in table.to_pylist()
    ]


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls last. Timestamps are timezone-aware."""
    collected = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def _get_type_family(arrow_type):
    """Return the type family, ignoring width, which differs in DuckDB. `assert_matches_schema` checks exact widths."""
    if pa.types.is_list(arrow_type):
        return "list", _get_type_family(arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type):
        return "instant" if arrow_type.tz else "local time"
    if pa.types.is_integer(arrow_type) or pa.types.is_decimal(arrow_type):
        return "exact number", getattr(arrow_type, "scale", 0)
    return arrow_type


def assert_equals_sql(df, statement, source_dir):
    """Assert that a DataFrame matches the SQL result in column names, type families and rows, counting duplicates."""
    actual = df.toArrow()
    expected = run_sql(statement, source_dir)
    assert actual.column_names == expected.column_names
    assert {field.name: _get_type_family(field.type) for field in actual.schema} == {
        field.name: _get_type_family(field.type) for field in expected.schema
    }
    assert Counter(_to_tuples(actual)) == Counter(
        _to_tuples(expected.cast(actual.schema))
    )


def assert_matches_schema(df, query_name):
    """Assert that the columns and types exactly match `schemas.ini`, if the query is listed there."""
    schemas = ConfigParser()
    schemas.read(Path(__file__).with_name("schemas.ini"))
    if query_name in schemas["columns"]:
        assert ", ".join(map(" ".join, df.dtypes)) == " ".join(
            schemas["columns"][query_name].split()
        )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
