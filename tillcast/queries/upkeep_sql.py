"""DuckDB SQL equivalents of :mod:`tillcast.queries.upkeep`, written as full recomputations."""

from tillcast.operators.features import FeatureSet
from tillcast.queries.accuracy_sql import PAIRS_CTE, PREDICTIONS_CTE
from tillcast.queries.model_inputs_sql import HISTORY_FEATURES
from tillcast.queries.preparation_sql import (
    PARSED_LINES_CTE,
    catalog,
    daily_totals,
    days_with_runs,
)
from tillcast.queries.regression_sql import PREDICTION_EXPR, latest_14_days

_VALID_SALES = (
    "till_lines WHERE family IS NOT NULL AND branch IS NOT NULL AND sold_at IS NOT NULL"
)


def _features_subquery(condition: str) -> str:
    return f"""(
        SELECT family, branch, ds, y, {HISTORY_FEATURES} FROM {days_with_runs(daily_totals(condition))}
        WINDOW w AS (PARTITION BY family, branch, fragment_id ORDER BY ds)
    )"""


MERGE_DAILY_HISTORY = f"""
    SELECT family, branch, ds, (coalesce(stored.y, 0) + coalesce(added.y, 0))::DECIMAL(22, 2) AS y,
        CASE WHEN added.y IS NULL THEN 'kept' WHEN stored.y IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM daily_history stored FULL JOIN {daily_totals()} added USING (family, branch, ds)
"""

REFRESH_FRAGMENTS = f"""
    SELECT family, branch, start_ds, o.end_ds AS old_end_ds, n.end_ds AS new_end_ds,
        o.total_sales AS old_total, n.total_sales AS new_total,
        CASE WHEN o.end_ds IS NULL THEN 'added' WHEN n.end_ds IS NULL THEN 'removed'
            WHEN o.end_ds <> n.end_ds OR o.total_sales <> n.total_sales THEN 'changed' ELSE 'same' END AS action
    FROM {catalog(daily_totals("loaded_at < TIMESTAMP '2024-07-01'"))} o
    FULL JOIN {catalog(daily_totals())} n USING (family, branch, start_ds)
"""

REFRESH_FEATURES = f"""
    SELECT family, branch, ds, if(o.y IS NULL, 'inserted', 'updated') AS action, n.* EXCLUDE (family, branch, ds)
    FROM {_features_subquery("true")} n
    LEFT JOIN {_features_subquery("loaded_at::DATE - sold_at::DATE <= 1")} o USING (family, branch, ds)
    WHERE o.y IS NULL OR o.y <> n.y
        OR {" OR ".join(f"abs(n.{name} - o.{name}) >= 1e-6" for name in FeatureSet().history_names)}
"""

UPSERT_CURRENT_FORECASTS = f"""
    WITH {PREDICTIONS_CTE}
    SELECT model_name, family, branch, ds, forecast_id, cutoff, yhat FROM predictions
    WHERE family IS NOT NULL AND branch IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name, family, branch, ds ORDER BY cutoff DESC, issued_at DESC, forecast_id DESC
    ) = 1
"""

STREAM_EXPORT_INGEST = f"""
    WITH {PARSED_LINES_CTE}
    SELECT file_name, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'null_key') AS n_null_key,
        count(*) FILTER (status LIKE 'bad%') AS n_bad,
        round(coalesce(sum(TRY_CAST(amount AS DECIMAL(38, 12))) FILTER (status = 'ok'), 0), 2)::DECIMAL(22, 2)
            AS total_sales
    FROM parsed GROUP BY file_name
"""

STREAM_DAILY_SALES = f"""
    SELECT family, branch, sold_at::DATE AS ds, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS y, count(*) AS n_lines,
        count(*) FILTER (loaded_at::DATE - sold_at::DATE > 1) AS n_late, max(loaded_at) AS last_loaded_at
    FROM {_VALID_SALES} GROUP BY 1, 2, 3
"""

STREAM_SERIES_ELIGIBILITY = f"""
    WITH days AS (SELECT family, branch, sold_at::DATE, min(loaded_at) AS known_at FROM {_VALID_SALES} GROUP BY ALL),
    series AS (SELECT family, branch, list(known_at ORDER BY known_at) AS times FROM days GROUP BY ALL)
    SELECT family, branch, times[101] AS eligible_at,
        len(list_filter(times, lambda known_at: known_at <= times[101])) AS days_then, len(times) AS data_points
    FROM series WHERE len(times) > 100
"""

STREAM_FRAGMENTS = (
    f"SELECT * EXCLUDE (fragment_id, fragment_no) FROM {catalog(daily_totals())}"
)

STREAM_NEXT_DAY_FORECAST = f"""
    SELECT family, branch, ds + 1 AS forecast_ds, {PREDICTION_EXPR} AS yhat FROM {latest_14_days(daily_totals())}
"""

STREAM_FORECAST_ERRORS = f"""
    WITH {PAIRS_CTE}
    SELECT model_name, date_trunc('month', ds)::DATE AS month_start, count(*) AS n_pairs, avg(miss) AS mae,
        sqrt(avg(miss * miss)) AS rmse
    FROM pairs GROUP BY ALL
"""
