"""DuckDB SQL equivalents of the queries in :mod:`tillcast.queries.model_inputs`."""

from tillcast.operators.features import FeatureSet

# HISTORY_FEATURES and _FEATURES require the enclosing query to define a window named w.
HISTORY_FEATURES = ", ".join(
    [f"coalesce(lag(y::DOUBLE, {k}) OVER w, 0) AS lag_{k}" for k in (1, 7, 14)]
    + [
        f"if(row_number() OVER w > {k}, avg(y::DOUBLE) OVER (w ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING), 0)"
        f" AS roll_mean_{k}"
        for k in (7, 14)
    ]
)
_FEATURES = ", ".join(
    [
        HISTORY_FEATURES,
        *(f"(isodow(ds) = {day + 1})::INT AS dow_{day}" for day in range(1, 7)),
    ]
)

_FILE_WINDOW = "WINDOW w AS (PARTITION BY file_name ORDER BY ds)"
_POOLED_WINDOW = "WINDOW w AS (PARTITION BY split ORDER BY ds, file_name)"


def _train_agg(agg_expr: str) -> str:
    return f"{agg_expr} FILTER (split = 'train') OVER ()"


def _train_stddev(col: str) -> str:
    return f"if({_train_agg(f'min({col})')} < {_train_agg(f'max({col})')}, {_train_agg(f'stddev_pop({col})')}, 1)"


POOLED_ORDER = f"SELECT split, row_number() OVER w - 1 AS pos, file_name, ds, y FROM split_rows {_POOLED_WINDOW}"

FEATURE_MATRIX_BY_FILE = (
    f"SELECT split, file_name, ds, y, {_FEATURES} FROM split_rows {_FILE_WINDOW}"
)

FEATURE_MATRIX_POOLED = f"""
    SELECT split, row_number() OVER w - 1 AS pos, file_name, ds, y, {_FEATURES} FROM split_rows {_POOLED_WINDOW}
"""

STANDARDIZED_FEATURES = f"""
    SELECT split, file_name, ds, y,
        [{", ".join(f"({name} - {_train_agg(f'avg({name})')}) / {_train_stddev(name)}" for name in FeatureSet().names)}] AS z
    FROM ({FEATURE_MATRIX_BY_FILE})
    QUALIFY {_train_agg("count(*)")} > 0
"""

MINMAX_SCALE = f"""
    SELECT split, file_name, ds, y, (y - train_min) / train_range AS y_scaled,
        y_scaled * train_range + train_min AS y_restored, train_min, train_range
    FROM (
        SELECT *, {_train_agg("min(y)")} AS train_min,
            coalesce(nullif({_train_agg("max(y)")} - {_train_agg("min(y)")}, 0), 1) AS train_range
        FROM split_rows
    )
    WHERE train_min IS NOT NULL
"""

STANDARD_SCALE = f"""
    SELECT split, file_name, ds, y, (y - train_mean) / train_std AS y_scaled,
        y_scaled * train_std + train_mean AS y_restored, train_mean, train_std
    FROM (SELECT *, {_train_agg("avg(y)")} AS train_mean, {_train_stddev("y")} AS train_std FROM split_rows)
    WHERE train_mean IS NOT NULL
"""

ONE_STEP_WINDOWS_BY_FILE = f"""
    SELECT split, file_name, ds, list(y) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS x, y AS target
    FROM split_rows {_FILE_WINDOW} QUALIFY row_number() OVER w > 50
"""

ONE_STEP_WINDOWS_POOLED = f"""
    SELECT split, row_number() OVER w - 1 AS pos, file_name, ds,
        list(y_scaled) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS x, y_scaled AS target
    FROM ({MINMAX_SCALE}) {_POOLED_WINDOW} QUALIFY pos >= 50
"""

MULTI_HORIZON_WINDOWS = f"""
    SELECT split, file_name, ds, list(y_scaled) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS x,
        list(y_scaled) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS target
    FROM ({STANDARD_SCALE}) {_FILE_WINDOW} QUALIFY len(x) = 28 AND len(target) = 7
"""

EXPANDING_FOLDS = f"""
    WITH train AS (SELECT *, count(*) OVER () AS n FROM ({POOLED_ORDER}) WHERE split = 'train'),
    folds AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM train)
    SELECT fold, file_name, ds, pos, if(pos < n - (5 - fold) * (n // 6), 'fit', 'held_out') AS role
    FROM folds WHERE pos < n - (4 - fold) * (n // 6)
"""

BACKTEST_CUTOFFS = """
    WITH RECURSIVE candidates AS (
        SELECT family, branch, list(ds) AS days, min(ds) + 365 AS earliest, max(ds) - 90 AS cutoff
        FROM daily_history GROUP BY family, branch
        UNION ALL
        SELECT family, branch, days, earliest, if(
            len(list_filter(days, lambda day: day > cutoff - 90 AND day <= cutoff)) > 0,
            cutoff - 90,
            list_max(list_filter(days, lambda day: day <= cutoff - 90)) - 90
        )
        FROM candidates WHERE cutoff >= earliest
    )
    SELECT family, branch, cutoff, len(list_filter(days, lambda day: day <= cutoff)) AS n_train,
        len(list_filter(days, lambda day: day > cutoff AND day <= cutoff + 90)) AS n_test
    FROM candidates WHERE cutoff >= earliest
"""


def _fourier_terms(period: float, order: int) -> str:
    angle = f"2 * pi() * k * (ds - DATE '1970-01-01') / {period}"
    return f"flatten(list_transform(range(1, {order + 1}), lambda k: [round(sin({angle}), 9), round(cos({angle}), 9)]))"


ADDITIVE_DESIGN = f"""
    WITH timed AS (
        SELECT *, (ds - min(ds) OVER s) / (max(ds) OVER s - min(ds) OVER s) AS t, max(abs(y)) OVER s AS peak
        FROM daily_history WINDOW s AS (PARTITION BY family, branch) QUALIFY count(*) OVER s > 100
    ),
    series AS (SELECT family, branch, list(t ORDER BY ds) AS ts, count(*) AS n FROM timed GROUP BY ALL),
    knots AS (
        SELECT family, branch,
            list_transform(range(1, 26), lambda j: ts[round(j * (floor(0.8 * n) - 1) / 25)::INT + 1]) AS s
        FROM series
    )
    SELECT family, branch, ds, t, if(peak = 0, 0, y::DOUBLE / peak::DOUBLE) AS y_scaled,
        list_transform(s, lambda knot: round(greatest(t - knot, 0), 9)) AS trend_terms,
        {_fourier_terms(365.25, 10)} AS yearly, {_fourier_terms(7, 3)} AS weekly
    FROM timed JOIN knots USING (family, branch)
"""
