"""Reference SQL (DuckDB) for trend direction, seasonality and simple smoothing.

Simple smoothing is spelled as a recursive CTE: for every weight on the grid
the level is carried month by month, and the weight with the smallest
one-step squared error wins.
"""

from __future__ import annotations

from tunetally.functions.sql_text import dbl, r_even
from tunetally.operators.prepare import PREPARED_LINES_SQL as P

_R = P.replace("WITH typed0 AS", "WITH RECURSIVE typed0 AS", 1)


def _series(keys: str, source: str, min_months: int, max_months: int | None) -> str:
    upper = f"AND n <= {max_months}" if max_months is not None else ""
    return f""",
ym AS (
  SELECT {keys}, sale_month, SUM(earnings) AS e FROM {source} GROUP BY {keys}, sale_month
), ys AS (
  SELECT *, greatest({dbl('e')}, CAST(0.01 AS DOUBLE)) AS y,
    row_number() OVER (PARTITION BY {keys} ORDER BY sale_month) AS t, count(*) OVER (PARTITION BY {keys}) AS n
  FROM ym
), series AS (SELECT * FROM ys WHERE n >= {min_months} {upper})"""


def _smoothing(keys: str) -> str:
    join = " AND ".join(f"s.{k.strip()} = r.{k.strip()}" for k in keys.split(","))
    return f""",
grid AS (SELECT range AS i, range / CAST(100 AS DOUBLE) AS alpha FROM range(0, 101)),
rec AS (
  SELECT {keys}, alpha, i, t, y AS level, CAST(0 AS DOUBLE) AS sse FROM series CROSS JOIN grid WHERE t = 1
  UNION ALL
  SELECT {", ".join(f"r.{k.strip()}" for k in keys.split(","))}, r.alpha, r.i, s.t,
    r.alpha * s.y + (CAST(1 AS DOUBLE) - r.alpha) * r.level, r.sse + (s.y - r.level) * (s.y - r.level)
  FROM rec r JOIN series s ON {join} AND s.t = r.t + 1
), final AS (
  SELECT r.* FROM rec r JOIN (SELECT DISTINCT {keys}, n FROM series) m ON {join.replace('s.', 'm.')} AND r.t = m.n
), best AS (
  SELECT {keys}, arg_min(alpha, (sse, alpha)) AS alpha, arg_min(level, (sse, alpha)) AS level FROM final GROUP BY {keys}
), last AS (SELECT {keys}, max(sale_month) AS last_month FROM series GROUP BY {keys}),
steps AS (SELECT range AS step FROM range(1, 7))"""


_TREND = f"""
SELECT {{keys}}, avg(y) FILTER (WHERE back <= 6) AS recent_avg, avg(y) FILTER (WHERE back > 6 AND back <= 12) AS prior_avg
FROM (SELECT *, row_number() OVER (PARTITION BY {{keys}} ORDER BY sale_month DESC) AS back FROM series) GROUP BY {{keys}}"""


def _direction(recent: str, prior: str) -> str:
    return (
        f"CASE WHEN {recent} > 1.05 * {prior} THEN 'growing' WHEN {recent} < 0.95 * {prior} THEN 'declining' "
        "ELSE 'stable' END"
    )


TREND_DIRECTION_SQL = P + _series("account_id", "prepared WHERE sale_month IS NOT NULL", 12, None) + f""",
tr AS ({_TREND.format(keys="account_id")})
SELECT account_id, recent_avg, prior_avg, {_direction('recent_avg', 'prior_avg')} AS trend_direction FROM tr"""

SEASONAL_PATTERN_SQL = P + _series("account_id", "prepared WHERE sale_month IS NOT NULL", 24, None) + """,
cm AS (
  SELECT account_id, month(sale_month) AS calendar_month, round_even(avg(e), 2) AS a, min(sale_month) AS first_seen
  FROM series GROUP BY account_id, month(sale_month)
)
SELECT account_id, CAST(calendar_month AS INTEGER) AS calendar_month, CAST(a AS DOUBLE) AS avg_earnings,
  row_number() OVER (PARTITION BY account_id ORDER BY a DESC, first_seen) = 1 AS is_peak,
  row_number() OVER (PARTITION BY account_id ORDER BY a ASC, first_seen) = 1 AS is_low
FROM cm"""

FORECAST_SIMPLE_SQL = _R + _series("account_id", "prepared WHERE sale_month IS NOT NULL", 12, 23) + _smoothing("account_id") + f"""
SELECT b.account_id, CAST(step AS INTEGER) AS step, strftime(last_month + to_months(CAST(step AS INTEGER)), '%Y-%m') AS month,
  {r_even('level', 2)} AS predicted_earnings, alpha
FROM best b JOIN last l ON l.account_id = b.account_id CROSS JOIN steps"""

FORECAST_BY_RELEASE_TYPE_SQL = _R + _series(
    "account_id, release_type",
    "prepared WHERE sale_month IS NOT NULL AND release_type IN ('Single', 'EP', 'Album') "
    "AND account_id IN (SELECT account_id FROM release_accounts)",
    12,
    None,
) + _smoothing("account_id, release_type") + f""",
tr AS ({_TREND.format(keys="account_id, release_type")})
SELECT b.account_id, b.release_type, CAST(step AS INTEGER) AS step,
  strftime(last_month + to_months(CAST(step AS INTEGER)), '%Y-%m') AS month,
  {r_even('level', 2)} AS predicted_earnings, alpha, {_direction('recent_avg', 'prior_avg')} AS trend
FROM best b JOIN last l ON l.account_id = b.account_id AND l.release_type = b.release_type
JOIN tr ON tr.account_id = b.account_id AND tr.release_type = b.release_type CROSS JOIN steps"""
