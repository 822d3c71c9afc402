"""Small synthetic versions of the standard tables, consisting mostly of edge cases."""

from decimal import Decimal

import numpy as np
from pyspark.sql import SparkSession

from tests import support
from tests.support import (
    EDGE_CASE_SERIES,
    EXPORT_HEADER,
    make_daily_rows,
    day,
    make_split_rows,
    make_timestamp,
    make_sales_rows,
)
from tillcast.operators.features import FeatureSet
from tillcast.sources.tables import table_location

NAN, INF = float("nan"), float("inf")

# Boundary cases for each threshold: 100 and 101 days, runs of 99 and 100 days, short runs between long ones.
THRESHOLD_DAYS = {
    ("hundred", "X"): range(100),
    ("hundred and one", "X"): range(101),
    ("run of hundred", "X"): [*range(100), 101],
    ("two of 99", "X"): [*range(99), *range(100, 199)],
    ("holes", "Y Z"): [*range(5), *range(10, 110), *range(115, 118), *range(120, 240)],
}

# Deliberately malformed or unusual export records, mapped to their expected status.
EXPORT_RECORDS = {
    "1,2024-01-01,007,Milk,a,1,10.005": "ok",
    '2,"2024-01-01 23:59:59"," North, A/B ","32"" screens",a,1,"-3"': "ok",
    "3,2024-02-29,B,back\\slash,a,1,NA": "ok",
    '4,2024-01-01,B,#na,"' + 'long "" text, ' * 20_000 + '",1,""': "ok",
    '5,2024-01-01,"NULL",Milk,a,1,1': "null_key",
    "6,N/A,B,Milk,a,1,1": "null_key",
    ",,,,,,": "null_key",
    "7,2024-01-01,B,Milk,a,1": "bad_shape",
    "8,2024-01-01,B,Milk,a,1,1,": "bad_shape",
    '9,2024-01-01,"B,Milk,a,1,1': "bad_shape",
    '10,2024-01-01,"B"x,Milk,a,1,1': "bad_shape",
    " ": "bad_shape",
    EXPORT_HEADER: "bad_date",
    "11,2023-02-29,B,Milk,a,1,oops": "bad_date",
    "12,01/02/2024,,Milk,a,1,1": "bad_date",
    "13,2024-01-01 24:00:00,B,Milk,a,1,1": "bad_date",
    "14,2024-1-1,B,Milk,a,1,1": "bad_date",
    "15,2024-01-01 ,B,Milk,a,1,1": "bad_date",
    '16,2024-01-01,,Milk,a,1,"$1,234.50"': "bad_amount",
    "17,2024-01-01,B,Milk,a,1,1e3": "bad_amount",
    "18,2024-01-01,B,Milk,a,1,5.": "bad_amount",
    "19,2024-01-01,B,Milk,a,1,5\r": "bad_amount",
}


def wavy(number: int) -> float:
    return (
        500
        + number
        + 80 * np.sin(number * 2 * np.pi / 7)
        + 60 * np.sin(number * number)
    )


def till_lines() -> list[tuple]:
    rows = [
        sale
        for series, days in THRESHOLD_DAYS.items()
        for sale in make_sales_rows(*series, days)
    ]
    rows += [
        sale
        for series in EDGE_CASE_SERIES
        for sale in make_sales_rows(*series, range(105), "2.50")
    ]
    rows += make_sales_rows(
        "bridged", "X", [*range(120), *range(121, 260)]
    ) + make_sales_rows("bridged", "X", [120], "7", delay=90)
    rows += make_sales_rows(
        "bridged", "X", [30, 59, 200], "-4.25", delay=200
    ) + make_sales_rows("bridged", "X", [80], "0", delay=9)
    rows += make_sales_rows("stale", "X", [*range(20), 25]) * 2
    rows += [
        ("bulk", "X", make_timestamp(d), Decimal(d), make_timestamp(d // 40 * 40 + 40))
        for d in range(130)
    ]
    rows += [("no amounts", "X", make_timestamp(3), None, make_timestamp(4))] * 2
    rows += [
        (None, "X", make_timestamp(0), Decimal(5), make_timestamp(1)),
        ("hundred", "X", None, Decimal(6), make_timestamp(1)),
    ]
    return rows + [
        ("holes", None, make_timestamp(0), None, make_timestamp(1)),
        ("holes", "Y Z", make_timestamp(-8766), None, make_timestamp(1)),
    ]


def export_lines() -> list[tuple]:
    daily_lines = [f"1,{day(d)}, 007,Milk,a,1,0.004" for d in range(101)] * 2
    files = {
        "odd.csv": ["\ufeff" + EXPORT_HEADER, "", *EXPORT_RECORDS],
        "steady.csv": [
            EXPORT_HEADER,
            *daily_lines,
            *(f"1,{day(d)},B,Short,a,1,1" for d in range(100)),
        ],
        "bad only.csv": [EXPORT_HEADER, "", "nonsense"],
        "header only.csv": [EXPORT_HEADER],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def daily_history() -> list[tuple]:
    rows = [
        row
        for series, days in THRESHOLD_DAYS.items()
        for row in make_daily_rows(*series, days, wavy)
    ]
    rows += make_daily_rows("long gap", "L", [*range(500), *range(800, 900)], wavy)
    rows += make_daily_rows("one cutoff", "L", range(456), wavy) + make_daily_rows(
        "no cutoff", "L", range(455), wavy
    )
    rows += make_daily_rows(
        "constant", "C", range(470), lambda _: 12.34
    ) + make_daily_rows("zero", "C", range(470), lambda _: 0)
    rows += make_daily_rows("no mondays", "M", [d for d in range(560) if d % 7], wavy)
    return (
        rows
        + make_daily_rows("one monday", "M", [7])
        + make_daily_rows("sparse", "S", range(0, 1200, 95), wavy)
    )


def body(
    days, header="Familia,Sucursal,ds,y", line_template="F,007,{ds},1.5", end="\n"
) -> str:
    return end.join([header, *(line_template.format(ds=day(d)) for d in days)]) + end


def fragment_files() -> list[tuple]:
    # The file contents below are deliberately malformed.
    malformed = "F,,2024-01-01,1\nF,B,2024-02-30,1\n\nF,B,2024-01-01,NaN\nF,B,2024-01-01,1e999\nF,B\nG,007,2024-01-09,1e2"
    return [
        ("train", "good.csv", body(range(100))),
        ("val", "good.csv", body(range(99))),
        ("train", "crlf.CSV", body(range(100), end="\r\n")),
        (
            "val",
            "moved.csv",
            body(
                range(100),
                'note,"y",ds,Sucursal,Familia',
                '"a,b",-2,{ds}," x, y ","32"""',
            ),
        ),
        ("val", "no y.csv", body(range(3), "Familia,Sucursal,ds", "F,B,{ds}")),
        ("test", "damaged.csv", body([2, 1, 1]) + malformed),
        ("test", "empty.csv", ""),
        ("test", "header.csv", "Familia,Sucursal,ds,y"),
        ("train/old", "archived.csv", body([*range(50), *range(51, 120)])),
        ("train", "notes.csv.bak", "not a fragment"),
        ("", "good.csv", body(range(100))),
        ("", "archived.csv", "no final line end: é"),
        ("", "empty too.csv", ""),
        ("", "../escape.csv", "a"),
        ("", "_hidden.csv", "b"),
        ("", "a:b*.CSV", "c\r\n"),
        ("", "ñ" * 200 + ".csv", "d"),
        ("", "readme.txt", "not a fragment"),
    ]


def split_rows() -> list[tuple]:
    specs = [
        ("train", "b", 130, 0),
        ("train", "B", 51, 10),
        ("train", "é", 50, 0),
        ("train", "one", 1, 3),
    ]
    specs += [
        ("val", "～", 70, 100),
        ("val", "\U0001f600", 35, 100),
        ("test", "t", 34, 200),
        ("test", "", 60, 5),
    ]
    rows = [
        row
        for split, name, length, start in specs
        for row in make_split_rows(
            split,
            name,
            (wavy(d) * (1 + len(split) % 2) - length for d in range(length)),
            start,
        )
    ]
    rows += make_split_rows("train", "constant", [0.0] * 60, 140)
    return rows + [
        ("val", f"b {d // 100}", "b", "X", day(d), -wavy(d))
        for d in (*range(-40, -5), *range(150, 170))
    ]


def issued_forecasts() -> list[tuple]:
    week_forecast = [500.0 + step for step in range(7)]
    return [
        *[(1, "a", "long gap", "L", day(27), week_forecast, make_timestamp(28))] * 3,
        (
            2,
            "a",
            "long gap",
            "L",
            day(27),
            [NAN, 1.0, None, INF, -INF, 2.0, 3.0],
            make_timestamp(60),
        ),
        (3, "b", "long gap", "L", day(27), week_forecast, make_timestamp(28)),
        (4, "b", "long gap", "L", day(27), week_forecast[::-1], make_timestamp(28)),
        (5, "b", "long gap", "L", day(20), week_forecast * 2, make_timestamp(700)),
        (6, "a", "long gap", "L", day(470), week_forecast * 13, make_timestamp(471)),
        (7, "a", "zero", "C", day(0), [0.0] * 7, make_timestamp(1)),
        (8, "B", "zero", "C", day(0), [0.0], make_timestamp(1)),
        (9, "a", "constant", "C", day(0), [12.34], make_timestamp(1)),
        (10, "b", "constant", "C", day(9), [1.0], make_timestamp(10)),
        (11, "c", "holes", "Y Z", day(2), week_forecast, make_timestamp(3)),
        (12, "a", None, "L", day(0), week_forecast, make_timestamp(1)),
        (13, "a", "unknown", "L", day(0), week_forecast, make_timestamp(1)),
        (14, "a", "long gap", "L", None, week_forecast, make_timestamp(1)),
        (15, "a", "long gap", "L", day(0), None, make_timestamp(1)),
        (16, "a", "long gap", "L", day(0), [], make_timestamp(1)),
    ]


def model_weights() -> list[tuple]:
    names = ["intercept", *FeatureSet().names]
    return [("linear", name, 0, 0, 0.3 - 0.04 * i) for i, name in enumerate(names)]


def write_all_tables(spark: SparkSession, data_dir: str, empty: bool = False) -> str:
    """Write all tables to ``data_dir``. If ``empty`` is true, only ``model_weights`` has rows."""
    for build_rows, schema in {
        till_lines: support.SALES_SCHEMA,
        export_lines: support.EXPORT_LINES_SCHEMA,
        daily_history: support.DAILY_SCHEMA,
        fragment_files: support.FILES_SCHEMA,
        split_rows: support.SPLIT_ROWS_SCHEMA,
        issued_forecasts: support.FORECASTS_SCHEMA,
    }.items():
        support.append_parquet(
            spark,
            [] if empty else build_rows()[::-1],
            schema,
            table_location(data_dir, build_rows.__name__),
        )
    support.append_parquet(
        spark,
        model_weights(),
        support.WEIGHTS_SCHEMA,
        table_location(data_dir, "model_weights"),
    )
    return data_dir
