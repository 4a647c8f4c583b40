"""Shared test helpers."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from flowcast.sources.journal import CommitLog


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def as_arrow(table):
    """Convert a DataFrame to an Arrow table; return an Arrow table unchanged."""
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row):
    """Sort by exact-valued columns first, so rounding errors cannot reorder rows with a key."""
    exact_values = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | list)
    ]
    return exact_values, [
        repr(round(value, 6)) for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(table):
    """Collect the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    columns = [column.to_pylist() for column in as_arrow(table).columns]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    return found == expected


def assert_rows(table, expected):
    """Assert that the table has the expected rows, in any order and within float tolerance."""
    found = collect_sorted_rows(table)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for found_row, expected_row in zip(found, expected):
        assert _values_match(
            found_row, expected_row
        ), f"{found_row} instead of {expected_row}"


def assert_matches_sql(table, data_dir, sql):
    """Assert that the table has the same column names, types and rows as the query result."""

    def get_column_types(arrow_table):
        return [(field.name, field.type.id) for field in arrow_table.schema]

    found = as_arrow(table)
    expected = run_sql(data_dir, sql)
    assert get_column_types(found) == get_column_types(
        expected
    ), f"{found.schema} instead of {expected.schema}"
    assert_rows(found, collect_sorted_rows(expected))


def export_files(data_dir, table, output_dir, where="true"):
    """Recreate the original source files from a table of raw lines."""
    lines_by_path = {}
    for row in run_sql(
        data_dir, f"FROM {table} WHERE {where} ORDER BY line_no"
    ).to_pylist():
        partition_dirs = [
            f"{key}={str(row[key]).lower()}"
            for key in ("is_test", "area_id")
            if key in row
        ]
        lines_by_path.setdefault(
            Path(output_dir, *partition_dirs, row["file_name"]), []
        ).append(row["line"] + "\n")
    for path, lines in lines_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(lines).encode())
    return str(output_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job being killed."""


def crash_before_each_commit(monkeypatch):
    """Make every table write fail once, after its data is written but before it is committed."""
    original_append = CommitLog.append
    failed_commits = []

    def append_failing_once(commit_log, record):
        commit_key = (commit_log._folder, tuple(record["writes"]), record["last"][0])
        if commit_key not in failed_commits:
            failed_commits.append(commit_key)
            raise SimulatedCrash(f"stopped before {commit_key}")
        original_append(commit_log, record)

    monkeypatch.setattr(CommitLog, "append", append_failing_once)
    return failed_commits


def retry_after_crashes(operation):
    while True:
        try:
            return operation()
        except (SimulatedCrash, StreamingQueryException) as exc:
            if "stopped before" not in str(exc):
                raise
