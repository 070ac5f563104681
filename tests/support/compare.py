"""Compare results as multisets of rows, with a floating-point tolerance."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, dict):
        return {name: _normalize_value(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value


def collect_records(df):
    """Collect a DataFrame's rows as dicts with timezone-naive UTC timestamps."""
    return _normalize_value(df.toArrow().to_pylist())


def collect_by_key(df, *key_cols):
    """Collect a DataFrame's rows into a dict indexed by ``key_cols``. Keys must be unique."""
    rows = collect_records(df)
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} repeats"
    return rows_by_key


def run_sql(query, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in query:
                conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(query).to_arrow_table()
    return result.column_names, _normalize_value(result.to_pylist())


def _mask_floats(value):
    if isinstance(value, dict):
        return [_mask_floats(item) for item in value.values()]
    if isinstance(value, list):
        return [_mask_floats(item) for item in value]
    return None if isinstance(value, float) else value


def _values_match(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(_mask_floats(row)))
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert _values_match(left, right), f"found {left}\nexpected {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, data_dir):
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_records(df), expected)


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan, after any AQE changes."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()
