"""DuckDB SQL equivalents of the queries in :mod:`tillcast.queries.regression` that need no model fitting."""

from tillcast.operators.features import FeatureSet
from tillcast.queries.model_inputs_sql import FEATURE_MATRIX_BY_FILE

_WEIGHTS = "(SELECT map(list(tensor), list(weight)) FROM model_weights WHERE model_name = 'linear')"

# Predict ds + 1 from w (the model weights) and v (the 14 values up to and including ds, newest first).
PREDICTION_EXPR = """
    w['intercept'] + w['lag_1'] * v[1] + w['lag_7'] * v[7] + w['lag_14'] * v[14]
    + w['roll_mean_7'] * list_avg(v[1:7]) + w['roll_mean_14'] * list_avg(v[1:14])
    + coalesce(w['dow_' || (isodow(ds + 1) - 1)], 0)
"""


def latest_14_days(relation: str, more_than: int = 13) -> str:
    """Build a subquery returning ``w``, ``v`` and ``ds`` for each series whose last 14 days are consecutive."""
    return f"""(
        SELECT family, branch, max(ds) AS ds, list(y::DOUBLE ORDER BY ds DESC)[1:14] AS v, {_WEIGHTS} AS w
        FROM {relation} days GROUP BY family, branch
        HAVING count(*) > {more_than} AND list(days.ds ORDER BY days.ds DESC)[14] = max(days.ds) - 13
    )"""


LINEAR_BATCH_SCORING = f"""
    SELECT split, file_name, ds, y,
        w['intercept'] + {" + ".join(f"w['{name}'] * {name}" for name in FeatureSet().names)} AS yhat
    FROM (SELECT *, {_WEIGHTS} AS w FROM ({FEATURE_MATRIX_BY_FILE}))
"""

LINEAR_RECURSIVE_FORECAST = f"""
    WITH RECURSIVE steps AS (
        SELECT family, branch, 0 AS horizon, ds, v, w FROM {latest_14_days("daily_history", more_than=100)}
        UNION ALL
        SELECT family, branch, horizon + 1, ds + 1, list_prepend({PREDICTION_EXPR}, v[1:13]), w
        FROM steps WHERE horizon < 90
    )
    SELECT family, branch, horizon, ds, v[1] AS yhat FROM steps WHERE horizon > 0
"""
