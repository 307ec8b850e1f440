"""DuckDB reference queries for time series preparation and closed-form regressions."""

from modelyard.plans.sql_parts import each

_AMOUNTS_CTE = """
steps AS (
    SELECT series_id, month_start,
           first(amount ORDER BY reported_at DESC, amount DESC) FILTER (isfinite(amount)) AS amount
    FROM monthly_series
    GROUP BY series_id, month_start
),
amounts AS (SELECT * FROM steps WHERE amount IS NOT NULL)"""

_SERIES_WINDOW = "PARTITION BY series_id ORDER BY month_start"

_NEWS_POINTS_CTE = """
points AS (
    SELECT news_daily AS x, news_weekly AS y FROM purchase_scores WHERE isfinite(x) AND isfinite(y)
)"""

SERIES_DIFFERENCE_SCALE_SQL = f"""
WITH {_AMOUNTS_CTE}
SELECT *,
       coalesce(
           2 * (difference - min(difference) OVER series)
               / nullif(max(difference) OVER series - min(difference) OVER series, 0),
           0
       ) - 1 AS scaled
FROM (SELECT *, amount - lag(amount) OVER ({_SERIES_WINDOW}) AS difference FROM amounts)
WHERE difference IS NOT NULL
WINDOW series AS (PARTITION BY series_id)
"""

SERIES_LAG_FEATURES_SQL = f"""
WITH {_AMOUNTS_CTE}
SELECT *, {each("lag(amount, {0}) OVER in_time AS lag_{0}", range(1, 13))}
FROM steps
WINDOW in_time AS ({_SERIES_WINDOW})
QUALIFY lag_12 IS NOT NULL
"""

SERIES_WINDOWS_SQL = f"""
WITH {_AMOUNTS_CTE}
SELECT series_id, month_start, past AS past_amounts,
       [(value - list_avg(past)) / sqrt(list_var_pop(past) + 0.00001) FOR value IN past] AS standardised,
       amount AS next_amount
FROM (SELECT *, list(amount) OVER ({_SERIES_WINDOW} ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS past FROM amounts)
WHERE len(past) = 12
"""

LINEAR_FIT_SQL = f"""
WITH {_NEWS_POINTS_CTE}
SELECT count(*) AS row_count,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       var_pop(y) - slope * covar_pop(x, y) AS mean_squared_error
FROM points
"""

LINEAR_DESCENT_TRACE_SQL = f"""
WITH RECURSIVE {_NEWS_POINTS_CTE},
means AS MATERIALIZED (
    SELECT avg(x) AS x, avg(y) AS y, avg(x * x) AS xx, avg(x * y) AS xy, avg(y * y) AS yy
    FROM (
        SELECT coalesce((x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0), 0) AS x, y
        FROM points
    )
    HAVING count(*) > 0
),
trace AS (
    SELECT 0 AS step, 50::DOUBLE AS w, 50::DOUBLE AS b, * FROM means
    UNION ALL
    SELECT step + 1, w - 0.2 * (w * xx + b * x - xy), b - 0.2 * (w * x + b - y), x, y, xx, xy, yy
    FROM trace
    WHERE step < 2000
)
SELECT step, w AS slope, b AS intercept, yy + w * w * xx + b * b + 2 * (w * b * x - w * xy - b * y) AS loss
FROM trace
WHERE step > 0
"""
