"""Reference SQL (DuckDB) for the per-section insight status."""

from __future__ import annotations

from tunetally.operators.prepare import PREPARED_LINES_SQL as P

INSIGHT_STATUS_SQL = P + """,
ts AS (
  SELECT account_id, store FROM (
    SELECT account_id, store, row_number() OVER (PARTITION BY account_id ORDER BY SUM(quantity) DESC, store) AS n
    FROM prepared WHERE is_streaming AND store IS NOT NULL GROUP BY account_id, store) WHERE n <= 5
), tc AS (
  SELECT account_id, country FROM (
    SELECT account_id, country, row_number() OVER (PARTITION BY account_id ORDER BY SUM(quantity) DESC, country) AS n
    FROM prepared WHERE is_streaming AND country IS NOT NULL GROUP BY account_id, country) WHERE n <= 10
), cells AS (
  SELECT DISTINCT account_id FROM (
    SELECT p.account_id FROM prepared p
    JOIN ts ON ts.account_id = p.account_id AND ts.store = p.store
    JOIN tc ON tc.account_id = p.account_id AND tc.country = p.country
    WHERE is_streaming GROUP BY p.account_id, p.store, p.country HAVING SUM(quantity) >= 1000)
), facts AS (
  SELECT account_id, bool_or(is_streaming) AS s, count(DISTINCT title) AS songs, count(DISTINCT sale_month) AS months,
    bool_or(upc IS NOT NULL) AS has_upc
  FROM prepared GROUP BY account_id
), r AS (
  SELECT account_id, 'rate_variation' AS section, CASE WHEN NOT s THEN 'no_streaming' END AS reason FROM facts
  UNION ALL SELECT account_id, 'song_rate_drivers', CASE WHEN NOT s THEN 'no_streaming' END FROM facts
  UNION ALL SELECT account_id, 'platform_country_matrix', CASE WHEN NOT s THEN 'no_streaming'
    WHEN account_id NOT IN (SELECT account_id FROM cells) THEN 'insufficient_matrix' END FROM facts
  UNION ALL SELECT account_id, 'correlations', CASE WHEN songs < 5 THEN 'few_songs' END FROM facts
  UNION ALL SELECT account_id, 'anomalies', CAST(NULL AS VARCHAR) FROM facts
  UNION ALL SELECT account_id, 'forecast', CASE WHEN months < 12 THEN 'few_months' END FROM facts
  UNION ALL SELECT account_id, 'segmentation', CASE WHEN songs < 5 THEN 'few_songs' END FROM facts
  UNION ALL SELECT account_id, 'release_strategy', CASE WHEN NOT has_upc THEN 'no_release_data' END FROM facts
)
SELECT account_id, section, reason IS NULL AS available, reason FROM r"""
