"""Helpers for building small test tables and comparing result sets."""

import math
import os
from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.session import create_local_dataframe
from tillcast.sources.tables import STANDARD_TABLES, table_location

SALES_SCHEMA = "family string, branch string, sold_at timestamp_ntz, amount decimal(12,2), loaded_at timestamp_ntz"
DAILY_SCHEMA = "family string, branch string, ds date, y decimal(14,2)"
SPLIT_ROWS_SCHEMA = (
    "split string, file_name string, family string, branch string, ds date, y double"
)
EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line string"
FILES_SCHEMA = "folder string, file_name string, body string"
FORECASTS_SCHEMA = (
    "forecast_id bigint, model_name string, family string, branch string, cutoff date, yhat array<double>,"
    " issued_at timestamp_ntz"
)
WEIGHTS_SCHEMA = (
    "model_name string, tensor string, row_no bigint, col_no bigint, weight double"
)

EXPORT_HEADER = "Ticket,Fecha,Sucursal,Familia,Articulo,Cantidad,Venta neta s/IVA"

# Series keys that could be corrupted or collide if reading, writing or path escaping is mishandled.
EDGE_CASE_SERIES = [
    ("A B", "C"),
    ("A", "B C"),
    ("007", "a/b"),
    ("", " padded "),
    ('32" screens', "wine, spirits"),
    ("100% NA", "back\\slash:*?"),
    ("Caf\u00e9", "NULL"),
    ("Cafe\u0301", "NULL"),
    ("#long " * 80, "x"),
]


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(int(offset))


def make_timestamp(day_offset: int, hour: int = 0) -> datetime:
    return datetime.combine(day(day_offset), time(hour))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return create_local_dataframe(
        spark, [dict(zip(struct.names, row, strict=True)) for row in rows], struct
    )


def append_parquet(
    spark: SparkSession, rows: Iterable[tuple], schema: str, location
) -> str:
    """Append ``rows`` to a Parquet directory as a single file."""
    table(spark, rows, schema).coalesce(1).write.mode("append").parquet(str(location))
    return str(location)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def make_sales_rows(
    family: str, branch: str, days: Iterable[int], amount: str = "1", delay: int = 1
) -> list[tuple]:
    return [
        (
            family,
            branch,
            make_timestamp(d, 12),
            Decimal(amount),
            make_timestamp(d + delay, 2),
        )
        for d in days
    ]


def make_daily_rows(
    family: str, branch: str, days: Iterable[int], y=lambda d: 1
) -> list[tuple]:
    return [(family, branch, day(d), Decimal(f"{y(d):.2f}")) for d in days]


def make_split_rows(
    split: str, name: str, values: Iterable[float], start: int = 0
) -> list[tuple]:
    return [
        (split, name, name, "X", day(start + d), float(y)) for d, y in enumerate(values)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the standard tables registered as views."""
    connection = duckdb.connect()
    for name in STANDARD_TABLES:
        location = table_location(data_dir, name)
        connection.read_parquet(
            f"{location}/*.parquet" if os.path.isdir(location) else location
        ).create_view(name)
    return connection


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_location(data_dir, name))


def _sort_rows(
    rows: Iterable[tuple], float_indices: Container[int] = ()
) -> list[tuple]:
    """Sort rows with nulls first, comparing ``float_indices`` columns last so rounding cannot change the order."""

    def sort_key(row: tuple) -> list:
        indices = sorted(range(len(row)), key=lambda index: index in float_indices)
        return [(row[index] is not None, row[index]) for index in indices]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(
            actual, expected, rel_tol=tolerance / 1000, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1.1e-9
) -> None:
    """Assert that the rows match in any order, comparing doubles within ``tolerance``."""
    actual = list(actual)
    float_indices = {
        index
        for row in actual
        for index, value in enumerate(row)
        if isinstance(value, (float, list))
    }
    actual, expected = _sort_rows(actual, float_indices), _sort_rows(
        expected, float_indices
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``df`` matches the SQL result's column names, types and rows, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual = connection.from_arrow(df.toArrow())
        schemas = [
            list(zip(result.columns, result.types)) for result in (actual, expected)
        ]
        assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
        rows = actual.fetchall()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)
