"""DuckDB reference queries for the exact results of :mod:`tillcast.queries.accuracy`."""

PREDICTIONS_CTE = """
    predictions AS (
        SELECT *, cutoff + horizon AS ds
        FROM (
            SELECT * EXCLUDE (yhat), len(yhat) AS n_steps, unnest(yhat) AS yhat,
                generate_subscripts(yhat, 1)::INT AS horizon
            FROM (SELECT DISTINCT ON (forecast_id) * FROM issued_forecasts)
        )
        WHERE cutoff IS NOT NULL AND isfinite(yhat)
    )
"""

PAIRS_CTE = f"""
    {PREDICTIONS_CTE},
    pairs AS (
        SELECT *, abs(y - yhat) AS miss, if(y = 0 AND yhat = 0, 0, 2 * miss / (abs(y) + abs(yhat))) AS share
        FROM (SELECT p.*, d.y::DOUBLE AS y FROM predictions p JOIN daily_history d USING (family, branch, ds))
    )
"""

FORECAST_VS_ACTUAL = f"""
    WITH {PREDICTIONS_CTE}
    SELECT forecast_id, horizon, model_name, family, branch, cutoff, ds, d.y::DOUBLE AS y, yhat,
        d.y::DOUBLE - yhat AS residual
    FROM predictions LEFT JOIN daily_history d USING (family, branch, ds)
"""

BASELINE_MAE_BY_SPLIT = """
    WITH scored AS (
        SELECT split, y, [
            lag(y) OVER w, lag(y, 7) OVER w, avg(y) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
            (SELECT avg(y) FROM split_rows WHERE split = 'train')
        ] AS guesses
        FROM split_rows WINDOW w AS (PARTITION BY file_name ORDER BY ds) QUALIFY row_number() OVER w > 14
    )
    SELECT split, baseline, count(*) AS n_rows, avg(abs(y - yhat)) AS mae
    FROM (
        SELECT *, unnest(['yesterday', 'last_week', 'mean_14', 'train_mean']) AS baseline, unnest(guesses) AS yhat
        FROM scored
    )
    WHERE yhat IS NOT NULL GROUP BY ALL
"""

MULTI_HORIZON_MAE = f"""
    WITH {PAIRS_CTE}
    SELECT model_name, step, count(*) AS n_pairs, avg(miss) AS mae
    FROM (SELECT *, unnest([horizon, 0]) AS step FROM pairs WHERE n_steps = 7) GROUP BY ALL
"""

HORIZON_METRICS = f"""
    WITH {PAIRS_CTE},
    horizons AS (
        SELECT model_name, horizon, count(*) AS n, avg(miss) AS miss, avg(miss * miss) AS square, avg(share) AS share,
            sum(count(*)) OVER (PARTITION BY model_name ORDER BY horizon) AS reached,
            greatest(1, sum(count(*)) OVER (PARTITION BY model_name) // 10) AS w
        FROM pairs GROUP BY model_name, horizon
    ),
    used AS (
        SELECT h.model_name, h.horizon, h.n AS n_pairs, l.miss, l.square, l.share,
            least(l.n, l.reached - (h.reached - h.w)) / h.w AS weight
        FROM horizons h JOIN horizons l
            ON l.model_name = h.model_name AND l.horizon <= h.horizon AND l.reached > h.reached - h.w
        WHERE h.reached >= h.w
    )
    SELECT model_name, horizon, n_pairs, sum(weight * miss) AS mae, sqrt(sum(weight * square)) AS rmse,
        sum(weight * share) AS smape
    FROM used GROUP BY ALL
"""

ERROR_ROLLUP = f"""
    WITH {PAIRS_CTE},
    grains AS (SELECT *, unnest(['series', 'family', 'branch', 'all']) AS grain FROM pairs)
    SELECT model_name, grain, if(grain IN ('series', 'family'), grains.family, NULL) AS family,
        if(grain IN ('series', 'branch'), grains.branch, NULL) AS branch, count(*) AS n_pairs, avg(miss) AS mae,
        sqrt(avg(miss * miss)) AS rmse, avg(share) AS smape, count(*) FILTER (yhat > y) AS n_over
    FROM grains GROUP BY 1, 2, 3, 4
"""

WORST_SERIES = f"""
    WITH {PAIRS_CTE}
    SELECT model_name,
        row_number() OVER (PARTITION BY model_name ORDER BY round(avg(miss), 6) DESC, family, branch)::INT AS place,
        family, branch, count(*) AS n_pairs, avg(miss) AS mae
    FROM pairs GROUP BY model_name, family, branch QUALIFY place <= 10
"""

BEST_MODEL_PER_SERIES = f"""
    WITH {PAIRS_CTE},
    latest AS (
        SELECT * FROM pairs
        QUALIFY row_number() OVER (
            PARTITION BY family, branch, model_name, cutoff, horizon ORDER BY issued_at DESC, forecast_id DESC
        ) = 1
    ),
    common AS (
        SELECT *, count(DISTINCT model_name) OVER (PARTITION BY family, branch)::INT AS n_models FROM latest
        QUALIFY count(*) OVER (PARTITION BY family, branch, cutoff, horizon) = n_models
    ),
    errors AS (SELECT family, branch, n_models, model_name, count(*) AS n, avg(miss) AS mae FROM common GROUP BY ALL)
    SELECT family, branch, n_models, n AS n_points, model_name AS best_model, mae AS best_mae,
        lead(mae) OVER ranking AS runner_up_mae
    FROM errors WINDOW ranking AS (PARTITION BY family, branch ORDER BY round(mae, 6), model_name)
    QUALIFY row_number() OVER ranking = 1
"""
