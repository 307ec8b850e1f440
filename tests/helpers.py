"""Test helpers for collecting and comparing results."""

import math
import os
import time
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def to_sorted_tuples(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by the given columns."""
    return [tuple(record.values()) for record in records(df, *sort_cols)]


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input Parquet table as dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def close(actual, expected, tolerance: float = 1e-8) -> bool:
    """Check equality within a floating-point tolerance, recursing into lists and tuples."""
    if isinstance(expected, (list, tuple)) and actual is not None:
        return len(actual) == len(expected) and all(
            close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_close(actual: list, expected: list, tolerance: float = 1e-8) -> None:
    """Assert that two lists of rows are approximately equal, reporting the first mismatch."""
    for actual_row, expected_row in zip(actual, expected):
        assert close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result matches the output of a DuckDB query, ignoring row order."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    sort_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        sorted_table = table.sort_by([(name, "ascending") for name in sort_cols])
        return [tuple(record.values()) for record in sorted_table.to_pylist()]

    assert_rows_close(to_sorted_rows(actual), to_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def mounted(spark: SparkSession, directory: Path | str) -> str:
    """Mount a local directory in ViewFS and return a URI that only Hadoop file systems can open."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", Path(directory).as_uri()
    )
    return f"viewfs://{mount_table}/data"


def backdate_files(directory: Path | str, days: int = 365) -> None:
    """Backdate the modification time of every file in a directory, as if restored from an archive."""
    timestamp = time.time() - days * 86_400
    for path in Path(directory).iterdir():
        os.utime(path, (timestamp, timestamp))
