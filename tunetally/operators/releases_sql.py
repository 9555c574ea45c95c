"""Reference SQL (DuckDB) for the release reports."""

from __future__ import annotations

from tunetally.functions.sql_text import big, dbl, money, pct, r_even, rate
from tunetally.operators.prepare import PREPARED_LINES_SQL as P

RELEASE_BREAKDOWN_SQL = P + f"""
SELECT p.account_id, p.upc, r.release_name, r.release_type, r.track_count,
  {big('SUM(quantity)')} AS streams, {money('SUM(earnings)')} AS earnings
FROM prepared p JOIN releases r ON r.account_id = p.account_id AND r.upc = p.upc
GROUP BY p.account_id, p.upc, r.release_name, r.release_type, r.track_count"""

CROSS_RELEASED_SONGS_SQL = P + """
SELECT account_id, title, count(DISTINCT upc) AS release_count
FROM prepared WHERE upc IS NOT NULL AND title IS NOT NULL
GROUP BY account_id, title HAVING count(DISTINCT upc) > 1"""

RELEASE_TYPE_SUMMARY_SQL = P + f""",
t AS (SELECT account_id, SUM(earnings) AS te, SUM(quantity) AS tq FROM prepared GROUP BY account_id),
k AS (
  SELECT account_id, release_type, SUM(quantity) AS q, round_even(SUM(earnings), 2) AS e,
    count(DISTINCT upc) AS release_count, count(DISTINCT title) AS track_count,
    SUM(quantity) FILTER (WHERE is_streaming) AS sq, SUM(gross_earnings) FILTER (WHERE is_streaming) AS sg
  FROM prepared WHERE account_id IN (SELECT account_id FROM release_accounts) GROUP BY account_id, release_type
)
SELECT k.account_id, release_type, {big('q')} AS streams, {dbl('e')} AS earnings, release_count, track_count,
  CASE WHEN te > 0 THEN {pct('e', 'te')} ELSE CAST(0 AS DOUBLE) END AS pct_of_earnings,
  CASE WHEN tq > 0 THEN {pct('q', 'tq')} ELSE CAST(0 AS DOUBLE) END AS pct_of_streams,
  {r_even(rate('sg', 'sq'), 4)} AS per_stream
FROM k JOIN t ON t.account_id = k.account_id"""

RELEASE_TYPE_MONTHLY_TREND_SQL = P + f"""
SELECT account_id, month, release_type, {big('SUM(quantity)')} AS streams, {money('SUM(earnings)')} AS earnings,
  count(DISTINCT title) AS song_count,
  {money('COALESCE(SUM(gross_earnings) FILTER (WHERE is_streaming), 0)')} AS gross_earnings,
  {r_even(rate('SUM(gross_earnings) FILTER (WHERE is_streaming)', 'SUM(quantity) FILTER (WHERE is_streaming)'), 4)} AS per_stream
FROM prepared WHERE month IS NOT NULL AND account_id IN (SELECT account_id FROM release_accounts)
GROUP BY account_id, month, release_type"""

_PERFORMANCE = f""",
st AS (SELECT account_id, SUM(earnings) AS te FROM prepared WHERE is_streaming GROUP BY account_id),
perf AS (
  SELECT p.account_id, release_type, count(DISTINCT upc) AS count, {big('SUM(quantity)')} AS total_streams,
    {money('SUM(earnings)')} AS total_earnings,
    CASE WHEN SUM(quantity) > 0 THEN {r_even(f"{dbl('SUM(gross_earnings)')} / {dbl('SUM(quantity)')}", 4)} ELSE CAST(0 AS DOUBLE) END AS per_stream,
    CASE WHEN max(st.te) > 0 THEN {pct('SUM(earnings)', 'max(st.te)')} ELSE CAST(0 AS DOUBLE) END AS pct_of_catalog_earnings
  FROM prepared p JOIN st ON st.account_id = p.account_id
  WHERE is_streaming AND release_type IN ('Single', 'EP', 'Album')
  GROUP BY p.account_id, release_type
)"""

RELEASE_TYPE_PERFORMANCE_SQL = P + _PERFORMANCE + """
SELECT account_id, release_type, count, total_streams, total_earnings, per_stream, pct_of_catalog_earnings FROM perf"""

RELEASE_TYPE_RATE_GAP_SQL = P + _PERFORMANCE + f""",
pos AS (
  SELECT *, CASE release_type WHEN 'Single' THEN 0 WHEN 'EP' THEN 1 ELSE 2 END AS o FROM perf WHERE per_stream > 0
), g AS (
  SELECT account_id, count(*) AS n,
    arg_min(release_type, (-per_stream, o)) AS best, arg_min(release_type, (per_stream, o)) AS worst,
    max(per_stream) AS hi, min(per_stream) AS lo
  FROM pos GROUP BY account_id
)
SELECT a.account_id, CASE WHEN n >= 2 THEN best END AS best_type, CASE WHEN n >= 2 THEN worst END AS worst_type,
  CASE WHEN n >= 2 THEN {r_even('CAST(100 AS DOUBLE) * (hi / lo - CAST(1 AS DOUBLE))', 0)} END AS gap_pct
FROM release_accounts a LEFT JOIN g ON g.account_id = a.account_id"""

_CROSS = f""",
cr AS (
  SELECT account_id, title, count(DISTINCT release_type) AS types, SUM(quantity) AS q,
    COALESCE(SUM(quantity) FILTER (WHERE release_type = 'Single'), 0) AS sq,
    COALESCE(SUM(earnings) FILTER (WHERE release_type = 'Single'), 0) AS se,
    SUM(gross_earnings) FILTER (WHERE release_type = 'Single') AS sg,
    COALESCE(SUM(quantity) FILTER (WHERE release_type IN ('Album', 'EP')), 0) AS aq,
    COALESCE(SUM(earnings) FILTER (WHERE release_type IN ('Album', 'EP')), 0) AS ae,
    SUM(gross_earnings) FILTER (WHERE release_type IN ('Album', 'EP')) AS ag
  FROM prepared WHERE is_streaming AND title IS NOT NULL GROUP BY account_id, title
  HAVING count(DISTINCT release_type) >= 2 AND SUM(quantity) >= 1000
), crp AS (
  SELECT account_id, title, {big('sq')} AS single_streams, {money('se')} AS single_earnings,
    {r_even(rate('sg', 'sq'), 4)} AS single_per_stream, {big('aq')} AS album_streams, {money('ae')} AS album_earnings,
    {r_even(rate('ag', 'aq'), 4)} AS album_per_stream,
    {r_even(f"CAST(100 AS DOUBLE) * {dbl('sq')} / {dbl('q')}", 0)} AS single_capture_pct
  FROM cr
), cap AS (
  SELECT a.account_id, count(c.title) AS songs, avg(c.single_capture_pct) AS avg_capture
  FROM release_accounts a LEFT JOIN crp c ON c.account_id = a.account_id AND c.single_streams > 0
  GROUP BY a.account_id
)"""

CROSS_RELEASE_PERFORMANCE_SQL = P + _CROSS + """
SELECT *, CASE WHEN single_capture_pct > 75 THEN 'single_dominates' WHEN single_capture_pct > 50 THEN 'single_leads'
  WHEN single_capture_pct > 0 THEN 'album_leads' ELSE 'album_only' END AS verdict
FROM crp"""

SINGLE_CAPTURE_SUMMARY_SQL = P + _CROSS + f"""
SELECT account_id, songs, COALESCE({r_even('avg_capture', 0)}, CAST(0 AS DOUBLE)) AS avg_single_capture_pct FROM cap"""

_PLATFORM_TYPE = f""",
tt AS (
  SELECT account_id, release_type, SUM(earnings) AS te FROM prepared
  WHERE is_streaming AND release_type IN ('Single', 'EP', 'Album') GROUP BY account_id, release_type
), ts AS (
  SELECT account_id, release_type, store, SUM(quantity) AS q, SUM(earnings) AS e, SUM(gross_earnings) AS g,
    row_number() OVER (PARTITION BY account_id, release_type ORDER BY SUM(earnings) DESC, store) AS n
  FROM prepared WHERE is_streaming AND release_type IN ('Single', 'EP', 'Album') AND store IS NOT NULL
  GROUP BY account_id, release_type, store HAVING SUM(quantity) >= 1000
), pbt AS (
  SELECT ts.account_id, ts.release_type, store AS top_platform, {r_even(rate('g', 'q'), 4)} AS per_stream,
    CASE WHEN te > 0 THEN {pct('e', 'te')} ELSE CAST(0 AS DOUBLE) END AS pct_of_type_earnings
  FROM ts JOIN tt ON tt.account_id = ts.account_id AND tt.release_type = ts.release_type WHERE n = 1
)"""

PLATFORM_BY_RELEASE_TYPE_SQL = P + _PLATFORM_TYPE + """
SELECT * FROM pbt"""

RELEASE_RECOMMENDATIONS_SQL = P + _PERFORMANCE + _CROSS + _PLATFORM_TYPE + f""",
base AS (
  SELECT a.account_id, COALESCE({r_even('cap.avg_capture', 0)}, CAST(0 AS DOUBLE)) AS c,
    COALESCE(max(per_stream) FILTER (WHERE release_type = 'Single'), 0) AS s,
    COALESCE(max(per_stream) FILTER (WHERE release_type = 'EP'), 0) AS e,
    COALESCE(max(per_stream) FILTER (WHERE release_type = 'Album'), 0) AS a,
    COALESCE(max(pct_of_catalog_earnings) FILTER (WHERE release_type = 'Album'), 0) AS share
  FROM release_accounts a JOIN cap ON cap.account_id = a.account_id LEFT JOIN perf ON perf.account_id = a.account_id
  GROUP BY a.account_id, cap.avg_capture
)
SELECT account_id, 1 AS rule, 'high' AS priority, CAST(NULL AS VARCHAR) AS release_type, CAST(NULL AS VARCHAR) AS platform,
  CAST(NULL AS DOUBLE) AS value FROM base WHERE c > 70
UNION ALL SELECT account_id, 2, 'high', NULL, NULL, {r_even('CAST(100 AS DOUBLE) * (s / a - CAST(1 AS DOUBLE))', 0)}
  FROM base WHERE s > a AND a > 0
UNION ALL SELECT account_id, 3, 'medium', NULL, NULL, NULL FROM base WHERE share > 0 AND share < 30
UNION ALL SELECT account_id, 4, 'medium', NULL, NULL, NULL FROM base WHERE share >= 30
UNION ALL SELECT account_id, 5, 'medium', NULL, NULL, NULL FROM base WHERE e > 0 AND s > 0 AND e > 0.95 * s
UNION ALL SELECT account_id, 6, 'low', NULL, NULL, {r_even('CAST(100 AS DOUBLE) * (CAST(1 AS DOUBLE) - e / s)', 0)}
  FROM base WHERE e > 0 AND s > 0 AND e < 0.8 * s
UNION ALL SELECT account_id, 7, 'low', release_type, top_platform, NULL FROM pbt WHERE pct_of_type_earnings > 40"""

_VARIANT = (
    "(contains(lower({t}), 'remix') OR contains(lower({t}), 'remaster') OR contains(lower({t}), 'acoustic') "
    "OR contains(lower({t}), 'slowed') OR contains(lower({t}), 'sped up') OR contains(lower({t}), 'live') "
    "OR contains(lower({t}), 'instrumental'))"
)

VARIANT_PERFORMANCE_SQL = P + f""",
songs AS (
  SELECT account_id, title, SUM(earnings) AS e, SUM(quantity) AS q, {_VARIANT.format(t='title')} AS is_variant
  FROM prepared WHERE title IS NOT NULL GROUP BY account_id, title
), v AS (
  SELECT *, lower(trim(split_part(split_part(title, '(', 1), ' - ', 1))) AS base,
    row_number() OVER (PARTITION BY account_id ORDER BY e DESC, title) AS rank
  FROM songs WHERE is_variant
), m AS (
  SELECT v.account_id, v.title, o.title AS o_title, o.e AS o_e,
    row_number() OVER (PARTITION BY v.account_id, v.title
      ORDER BY CASE WHEN lower(o.title) = v.base THEN 0 ELSE 1 END, o.title) AS n
  FROM v JOIN songs o ON o.account_id = v.account_id
    AND (lower(o.title) = v.base OR (starts_with(lower(o.title), v.base) AND NOT o.is_variant))
  WHERE v.rank <= 15
)
SELECT v.account_id, CAST(v.rank AS INTEGER) AS rank, v.title AS variant_title, {money('v.e')} AS earnings,
  {big('v.q')} AS streams, m.o_title AS original_title, {money('m.o_e')} AS original_earnings,
  CASE WHEN m.o_title IS NULL THEN NULL WHEN {dbl('m.o_e')} > 0 THEN {pct('v.e', 'm.o_e')} ELSE CAST(0 AS DOUBLE) END
    AS variant_pct_of_original
FROM v LEFT JOIN m ON m.account_id = v.account_id AND m.title = v.title AND m.n = 1
WHERE v.rank <= 15"""

RELEASE_TYPE_YEARLY_TREND_SQL = P + f"""
SELECT account_id, year, release_type, {money('SUM(earnings)')} AS earnings, count(DISTINCT upc) AS release_count
FROM prepared WHERE year IS NOT NULL AND account_id IN (SELECT account_id FROM release_accounts)
GROUP BY account_id, year, release_type"""
