"""Reference SQL (DuckDB) for the segmentation features.

Clusters and their labels come from seeded k-means restarts, which SQL does
not state; the tests check them on well separated groups instead.
"""

from __future__ import annotations

from tunetally.functions.sql_text import dbl
from tunetally.operators.prepare import PREPARED_LINES_SQL as P

SEGMENT_FEATURES_SQL = P + f""",
lm AS (SELECT account_id, max(sale_month) AS m FROM prepared GROUP BY account_id),
f AS (
  SELECT p.account_id, title, SUM(earnings) AS e, SUM(quantity) AS total_qty,
    SUM(quantity) FILTER (WHERE is_streaming) AS sq, SUM(gross_earnings) FILTER (WHERE is_streaming) AS sg,
    count(DISTINCT store) AS platform_count, count(DISTINCT country) AS country_count,
    SUM(earnings) FILTER (WHERE sale_month > m - INTERVAL 3 MONTH AND sale_month <= m) AS re
  FROM prepared p JOIN lm ON lm.account_id = p.account_id WHERE title IS NOT NULL GROUP BY p.account_id, title
), big AS (SELECT account_id FROM f GROUP BY account_id HAVING count(*) >= 5),
fr AS (
  SELECT account_id, title, release_type,
    row_number() OVER (PARTITION BY account_id, title ORDER BY sale_month ASC NULLS LAST, upc ASC NULLS LAST) AS n
  FROM prepared WHERE title IS NOT NULL AND account_id IN (SELECT account_id FROM release_accounts)
)
SELECT f.account_id, f.title, {dbl('e')} AS total_earnings, CAST(total_qty AS BIGINT) AS total_qty,
  CAST(COALESCE(sq, 0) AS BIGINT) AS total_streams,
  CASE WHEN sq <> 0 THEN {dbl('sg')} / {dbl('sq')} ELSE CAST(0 AS DOUBLE) END AS per_stream,
  platform_count, country_count,
  CASE WHEN e > 0 THEN {dbl('COALESCE(re, 0)')} / {dbl('e')} ELSE CAST(0 AS DOUBLE) END AS recent_momentum,
  CASE WHEN f.account_id IN (SELECT account_id FROM release_accounts)
       THEN CAST(CASE fr.release_type WHEN 'EP' THEN 1 WHEN 'Album' THEN 2 ELSE 0 END AS INTEGER) END AS type_code
FROM f JOIN big ON big.account_id = f.account_id
LEFT JOIN fr ON fr.account_id = f.account_id AND fr.title = f.title AND fr.n = 1"""
