"""Helpers for writing small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hourline.definitions import load_sql_definition
from hourline.schema import TABLE_SCHEMAS

START_TIME = datetime(2023, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hours: float) -> datetime:
    """The time so many hours after `START`."""
    return START_TIME + timedelta(hours=hours)


def build_landed_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Rows in the layout of a landed table. Columns that a row leaves out are null."""
    fields = (field.split() for field in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[kind]) for column, kind in fields])
    return pa.Table.from_pylist(list(rows), schema)


def write_landed_table(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Write one landed table into a folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_landed_table(name, rows), folder / f"{name}.parquet")


def run_sql(statement: str, data_dir: str) -> pd.DataFrame:
    """What DuckDB makes of a statement over the tables in a folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement)).to_pandas(integer_object_nulls=True)


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    """The result of the SQL definition with this name."""
    return run_sql(load_sql_definition(name), data_dir)


def fetched(rows: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """A result as a pandas table."""
    if isinstance(rows, pd.DataFrame):
        return rows
    table = rows.toArrow()
    for name, column in zip(table.column_names, table.columns):
        assert column.is_null(nan_is_null=True) == column.is_null(), f"{name} holds NaN"
    return table.to_pandas(integer_object_nulls=True)


def assert_frames_equal(
    actual: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    tolerance: float = 1e-8,
) -> None:
    """The same columns in the same order, and the same rows in any order."""
    actual, expected = fetched(actual), fetched(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    inexact = list(actual.select_dtypes("float").columns)
    exact = [name for name in actual.columns if name not in inexact]
    actual, expected = (
        rows.sort_values(exact + inexact, ignore_index=True)
        for rows in (actual, expected)
    )
    compare = pd.testing.assert_frame_equal
    compare(actual[exact], expected[exact], check_dtype=False, check_exact=True)
    compare(
        actual[inexact], expected[inexact].astype(float), rtol=tolerance, atol=tolerance
    )
