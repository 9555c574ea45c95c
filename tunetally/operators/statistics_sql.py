"""Reference SQL (DuckDB) for the per-song feature table.

The correlation p-values and the ANOVA tail need the incomplete beta
function, which DuckDB lacks, so those queries are checked against closed
forms in the tests instead.
"""

from __future__ import annotations

from tunetally.functions.sql_text import dbl
from tunetally.operators.prepare import PREPARED_LINES_SQL as P

SONG_FEATURES_SQL = P + f""",
f AS (
  SELECT account_id, title, SUM(earnings) AS e, SUM(quantity) AS total_qty, count(DISTINCT store) AS platform_count,
    count(DISTINCT country) AS country_count, count(DISTINCT sale_month) AS month_count,
    SUM(quantity) FILTER (WHERE is_streaming) AS sq, SUM(gross_earnings) FILTER (WHERE is_streaming) AS sg
  FROM prepared WHERE title IS NOT NULL GROUP BY account_id, title
), fr AS (
  SELECT account_id, title, release_type, track_count,
    row_number() OVER (PARTITION BY account_id, title ORDER BY sale_month ASC NULLS LAST, upc ASC NULLS LAST) AS n
  FROM prepared WHERE title IS NOT NULL AND account_id IN (SELECT account_id FROM release_accounts)
)
SELECT f.account_id, f.title, {dbl('e')} AS earnings, CAST(total_qty AS BIGINT) AS total_qty, platform_count, country_count,
  month_count, CASE WHEN sq <> 0 THEN {dbl('sg')} / {dbl('sq')} END AS per_stream, fr.release_type, fr.track_count
FROM f LEFT JOIN fr ON fr.account_id = f.account_id AND fr.title = f.title AND fr.n = 1"""
