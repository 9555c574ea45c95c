"""Reference SQL (DuckDB) for the anomaly detectors."""

from __future__ import annotations

from tunetally.functions.sql_text import dbl, money, r_even
from tunetally.operators.prepare import PREPARED_LINES_SQL as P

MONTHLY_ANOMALIES_SQL = P + f""",
m AS (SELECT account_id, month, SUM(earnings) AS e FROM prepared WHERE month IS NOT NULL GROUP BY account_id, month),
d AS (
  SELECT *, e - lag(e) OVER (PARTITION BY account_id ORDER BY month) AS mom, count(*) OVER (PARTITION BY account_id) AS months
  FROM m
), z AS (
  SELECT *, abs(({dbl('mom')} - avg({dbl('mom')}) OVER (PARTITION BY account_id))
    / stddev_samp({dbl('mom')}) OVER (PARTITION BY account_id)) AS z,
    stddev_samp({dbl('mom')}) OVER (PARTITION BY account_id) AS sd
  FROM d
)
SELECT account_id, month, {money('e')} AS earnings, {money('mom')} AS mom_change,
  CASE WHEN z > 3 THEN 'high' WHEN z > 2.5 THEN 'medium' ELSE 'low' END AS severity
FROM z WHERE months >= 6 AND sd > 0 AND z > 2 AND e >= 500"""

SONG_SPIKES_SQL = P + f""",
c AS (
  SELECT account_id, title, month, SUM(earnings) AS e FROM prepared
  WHERE month IS NOT NULL AND title IS NOT NULL GROUP BY account_id, title, month
), l AS (SELECT *, lag(e) OVER (PARTITION BY account_id, title ORDER BY month) AS prev FROM c),
x AS (
  SELECT *, prev = 0 AS inf,
    CASE WHEN prev <> 0 THEN CAST(100 AS DOUBLE) * ({dbl('e')} / {dbl('prev')} - CAST(1 AS DOUBLE)) END AS chg
  FROM l WHERE prev IS NOT NULL AND NOT (e = 0 AND prev = 0)
), f AS (
  SELECT *, abs(chg) AS mag FROM x WHERE (inf OR chg > 200 OR chg < -60) AND e >= 50
), r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY inf DESC, mag DESC NULLS LAST, title, month) AS rank FROM f
)
SELECT account_id, CAST(rank AS INTEGER) AS rank, month, title, {money('e')} AS earnings, {r_even('chg', 2)} AS change_pct,
  CASE WHEN inf OR mag > 500 THEN 'high' WHEN mag > 200 THEN 'medium' ELSE 'low' END AS severity
FROM r WHERE rank <= 20"""

GEOGRAPHIC_SPIKES_SQL = P + f""",
c AS (
  SELECT account_id, title, country, SUM(earnings) AS e FROM prepared
  WHERE title IS NOT NULL AND country IS NOT NULL GROUP BY account_id, title, country
), s AS (
  SELECT *, avg({dbl('e')}) OVER (PARTITION BY account_id, title) AS mu,
    stddev_samp({dbl('e')}) OVER (PARTITION BY account_id, title) AS sd FROM c
), z AS (SELECT *, CASE WHEN sd > 0 THEN ({dbl('e')} - mu) / sd ELSE CAST(0 AS DOUBLE) END AS z FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY z DESC, title, country) AS rank FROM z WHERE z > 3 AND e >= 50)
SELECT account_id, CAST(rank AS INTEGER) AS rank, title, country, {money('e')} AS earnings,
  CASE WHEN z > 5 THEN 'high' WHEN z > 4 THEN 'medium' ELSE 'low' END AS severity
FROM r WHERE rank <= 15"""

RELEASE_TYPE_RATE_SHIFTS_SQL = P + f""",
c AS (
  SELECT account_id, release_type, quarter,
    CASE WHEN SUM(quantity) <> 0 THEN {dbl('SUM(gross_earnings)')} / {dbl('SUM(quantity)')} END AS rate
  FROM prepared WHERE is_streaming AND quarter IS NOT NULL AND account_id IN (SELECT account_id FROM release_accounts)
  GROUP BY account_id, release_type, quarter
), l AS (SELECT *, lag(rate) OVER (PARTITION BY account_id, release_type ORDER BY quarter) AS prev FROM c),
x AS (
  SELECT *, prev = 0 AS inf,
    CASE WHEN prev <> 0 THEN CAST(100 AS DOUBLE) * (rate / prev - CAST(1 AS DOUBLE)) END AS chg
  FROM l WHERE rate IS NOT NULL AND prev IS NOT NULL AND NOT (rate = 0 AND prev = 0)
)
SELECT account_id, release_type, quarter, {r_even('rate', 4)} AS per_stream, {r_even('chg', 4)} AS rate_change_pct,
  CASE WHEN inf OR abs(chg) > 30 THEN 'high' WHEN abs(chg) > 20 THEN 'medium' ELSE 'low' END AS severity
FROM x WHERE inf OR abs(chg) > 15"""
