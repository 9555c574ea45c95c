"""Reference SQL (DuckDB) for the per-stream rate analysis."""

from __future__ import annotations

from tunetally.functions.sql_text import big, dbl, money, pct, r_even, rate
from tunetally.operators.prepare import PREPARED_LINES_SQL as P

CATALOG_RATE_SQL = P + f"""
SELECT account_id, {big('SUM(quantity)')} AS streams, {dbl('SUM(gross_earnings)')} AS gross_earnings,
  CASE WHEN SUM(quantity) > 0 THEN {r_even(f"{dbl('SUM(gross_earnings)')} / {dbl('SUM(quantity)')}", 4)} ELSE CAST(0 AS DOUBLE) END
    AS catalog_avg_per_stream
FROM prepared WHERE is_streaming GROUP BY account_id"""


def _rate_by(keys: list[tuple[str, str]], *, min_streams: int | None = 1000, limit: int | None = None,
             round_earnings: bool = False, release_only: bool = False) -> str:
    cols = ", ".join(k for k, _ in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k, _ in keys)
    named = ", ".join(f"{k} AS {alias}" for k, alias in keys)
    having = f"HAVING SUM(quantity) >= {min_streams}" if min_streams is not None else ""
    release = "AND account_id IN (SELECT account_id FROM release_accounts)" if release_only else ""
    earnings = money("e") if round_earnings else dbl("e")
    rank_col = ""
    rank_filter = ""
    if limit is not None:
        rank_col = f", row_number() OVER (PARTITION BY account_id ORDER BY SUM(quantity) DESC, {cols}) AS rank"
        rank_filter = f"WHERE rank <= {limit}"
    out_rank = "CAST(rank AS INTEGER) AS rank, " if limit is not None else ""
    return P + f""",
c AS (
  SELECT account_id, {named}, SUM(quantity) AS q, SUM(earnings) AS e, SUM(gross_earnings) AS g{rank_col}
  FROM prepared WHERE is_streaming AND {not_null} {release}
  GROUP BY account_id, {cols} {having}
)
SELECT account_id, {out_rank}{", ".join(alias for _, alias in keys)}, {big('q')} AS streams, {earnings} AS earnings,
  CASE WHEN q <> 0 THEN {r_even(f"{dbl('g')} / {dbl('q')}", 4)} END AS per_stream
FROM c {rank_filter}"""


RATE_BY_PLATFORM_SQL = _rate_by([("store", "platform")], limit=10)
RATE_BY_COUNTRY_SQL = _rate_by([("country", "country")], limit=15)
RATE_BY_RELEASE_TYPE_SQL = _rate_by([("release_type", "release_type")], min_streams=None, release_only=True)
RATE_BY_RELEASE_NAME_SQL = _rate_by([("release_name", "release_name")], release_only=True)
RATE_BY_QUARTER_SQL = _rate_by([("quarter", "quarter")])
RATE_BY_RELEASE_TYPE_QUARTER_SQL = _rate_by([("release_type", "release_type"), ("quarter", "quarter")], release_only=True)
RATE_BY_PLATFORM_MONTH_SQL = _rate_by([("store", "platform"), ("month", "month")], round_earnings=True)
RATE_BY_COUNTRY_MONTH_SQL = _rate_by([("country", "country"), ("month", "month")], round_earnings=True)

_DRIVERS = """,
songs AS (
  SELECT account_id, title, row_number() OVER (PARTITION BY account_id ORDER BY SUM(earnings) DESC, title) AS rank
  FROM prepared WHERE title IS NOT NULL GROUP BY account_id, title
  HAVING SUM(quantity) FILTER (WHERE is_streaming) >= 10000
), drivers AS (SELECT * FROM songs WHERE rank <= 10),
ds AS (
  SELECT p.* FROM prepared p JOIN drivers d ON d.account_id = p.account_id AND d.title = p.title WHERE is_streaming
), whole AS (SELECT account_id, title, SUM(quantity) AS wq FROM ds GROUP BY account_id, title)"""

SONG_RATE_DRIVERS_SQL = P + _DRIVERS + f""",
per AS (
  SELECT account_id, title, SUM(quantity) AS sq, SUM(earnings) AS se, SUM(gross_earnings) AS sg,
    count(DISTINCT store) AS platform_count
  FROM ds GROUP BY account_id, title
), cat AS (
  SELECT account_id, CASE WHEN SUM(quantity) > 0 THEN {dbl('SUM(gross_earnings)')} / {dbl('SUM(quantity)')} ELSE CAST(0 AS DOUBLE) END AS c
  FROM prepared WHERE is_streaming GROUP BY account_id
), pp AS (
  SELECT account_id, title, store, SUM(quantity) AS kq,
    row_number() OVER (PARTITION BY account_id, title ORDER BY SUM(quantity) DESC, store) AS n
  FROM ds WHERE store IS NOT NULL GROUP BY account_id, title, store
), pc AS (
  SELECT account_id, title, country, SUM(quantity) AS kq,
    row_number() OVER (PARTITION BY account_id, title ORDER BY SUM(quantity) DESC, country) AS n
  FROM ds WHERE country IS NOT NULL GROUP BY account_id, title, country
), fr AS (
  SELECT account_id, title, release_type, release_name,
    row_number() OVER (PARTITION BY account_id, title ORDER BY sale_month ASC NULLS LAST, upc ASC NULLS LAST) AS n
  FROM prepared WHERE title IS NOT NULL AND account_id IN (SELECT account_id FROM release_accounts)
), tr AS (
  SELECT account_id, release_type,
    CASE WHEN SUM(quantity) > 0 THEN {dbl('SUM(gross_earnings)')} / {dbl('SUM(quantity)')} ELSE CAST(0 AS DOUBLE) END AS tr
  FROM prepared WHERE is_streaming GROUP BY account_id, release_type
), x AS (
  SELECT d.account_id, d.rank, d.title, per.sq, per.se, per.platform_count,
    CASE WHEN per.sq > 0 THEN {dbl('per.sg')} / {dbl('per.sq')} ELSE CAST(0 AS DOUBLE) END AS r, cat.c,
    pp.store AS primary_platform, pp.kq AS pq, pc.country AS primary_country, pc.kq AS cq,
    fr.release_type, fr.release_name, tr.tr
  FROM drivers d
  LEFT JOIN per ON per.account_id = d.account_id AND per.title = d.title
  LEFT JOIN cat ON cat.account_id = d.account_id
  LEFT JOIN pp ON pp.account_id = d.account_id AND pp.title = d.title AND pp.n = 1
  LEFT JOIN pc ON pc.account_id = d.account_id AND pc.title = d.title AND pc.n = 1
  LEFT JOIN fr ON fr.account_id = d.account_id AND fr.title = d.title AND fr.n = 1
  LEFT JOIN tr ON tr.account_id = d.account_id AND tr.release_type = fr.release_type
)
SELECT account_id, CAST(rank AS INTEGER) AS rank, title, {r_even('r', 4)} AS per_stream, {r_even('c', 4)} AS catalog_avg,
  CASE WHEN c > 0 THEN {r_even('CAST(100 AS DOUBLE) * (r - c) / c', 1)} ELSE CAST(0 AS DOUBLE) END AS pct_diff_from_catalog,
  {big('sq')} AS streams, {money('se')} AS streaming_earnings,
  primary_platform, CASE WHEN primary_platform IS NOT NULL AND sq > 0 THEN {pct('pq', 'sq')} ELSE CAST(0 AS DOUBLE) END AS primary_platform_share_pct,
  primary_country, CASE WHEN primary_country IS NOT NULL AND sq > 0 THEN {pct('cq', 'sq')} ELSE CAST(0 AS DOUBLE) END AS primary_country_share_pct,
  platform_count, release_type, release_name,
  CASE WHEN release_type IS NOT NULL THEN {r_even('COALESCE(tr, 0)', 4)} END AS release_type_avg_per_stream
FROM x"""


def _song_detail(key: str, alias: str, limit: int | None) -> str:
    rank = f", row_number() OVER (PARTITION BY ds.account_id, ds.title ORDER BY SUM(quantity) DESC, {key}) AS rank" if limit else ""
    out_rank = "CAST(rank AS INTEGER) AS rank, " if limit else ""
    where = f"WHERE rank <= {limit}" if limit else ""
    return P + _DRIVERS + f""",
c AS (
  SELECT ds.account_id, ds.title, {key} AS k, SUM(quantity) AS q, SUM(earnings) AS e, SUM(gross_earnings) AS g{rank}
  FROM ds WHERE {key} IS NOT NULL GROUP BY ds.account_id, ds.title, {key} HAVING SUM(quantity) >= 100
)
SELECT c.account_id, c.title, {out_rank}k AS {alias}, {big('q')} AS streams, {money('e')} AS earnings,
  {r_even(rate('g', 'q'), 4)} AS per_stream,
  CASE WHEN wq > 0 THEN {pct('q', 'wq')} ELSE CAST(0 AS DOUBLE) END AS pct_of_streams
FROM c JOIN whole w ON w.account_id = c.account_id AND w.title = c.title {where}"""


SONG_RATE_BY_PLATFORM_SQL = _song_detail("store", "platform", None)
SONG_RATE_BY_COUNTRY_SQL = _song_detail("country", "country", 15)

_MATRIX = f""",
ts AS (
  SELECT account_id, store FROM (
    SELECT account_id, store, row_number() OVER (PARTITION BY account_id ORDER BY SUM(quantity) DESC, store) AS n
    FROM prepared WHERE is_streaming AND store IS NOT NULL GROUP BY account_id, store) WHERE n <= 5
), tc AS (
  SELECT account_id, country FROM (
    SELECT account_id, country, row_number() OVER (PARTITION BY account_id ORDER BY SUM(quantity) DESC, country) AS n
    FROM prepared WHERE is_streaming AND country IS NOT NULL GROUP BY account_id, country) WHERE n <= 10
), cells AS (
  SELECT p.account_id, p.store AS platform, p.country, SUM(quantity) AS q, SUM(earnings) AS e, SUM(gross_earnings) AS g
  FROM prepared p
  JOIN ts ON ts.account_id = p.account_id AND ts.store = p.store
  JOIN tc ON tc.account_id = p.account_id AND tc.country = p.country
  WHERE is_streaming GROUP BY p.account_id, p.store, p.country HAVING SUM(quantity) >= 1000
), kept AS (
  SELECT account_id, platform, country, {big('q')} AS streams, {money('e')} AS earnings,
    {r_even(f"{dbl('g')} / {dbl('q')}", 4)} AS per_stream
  FROM cells WHERE e >= 50 AND {r_even(f"{dbl('g')} / {dbl('q')}", 4)} >= 0.0001
)"""

PLATFORM_COUNTRY_MATRIX_SQL = P + _MATRIX + """
SELECT * FROM kept"""

PLATFORM_COUNTRY_EXTREMES_SQL = P + _MATRIX + """,
s AS (
  SELECT *, 'best' AS side, row_number() OVER (PARTITION BY account_id ORDER BY per_stream DESC, platform, country) AS rank FROM kept
  UNION ALL
  SELECT *, 'worst', row_number() OVER (PARTITION BY account_id ORDER BY per_stream ASC, platform, country) FROM kept
)
SELECT account_id, side, CAST(rank AS INTEGER) AS rank, platform, country, streams, earnings, per_stream FROM s WHERE rank <= 5"""

# Every account of a store against every other one.
PEER_RATE_BENCHMARK_SQL = P + f""",
c AS (
  SELECT account_id, store, SUM(quantity) AS q, {dbl('SUM(gross_earnings)')} / {dbl('SUM(quantity)')} AS rate
  FROM prepared WHERE is_streaming AND store IS NOT NULL GROUP BY account_id, store HAVING SUM(quantity) >= 1000
),
m AS (
  SELECT c.account_id, c.store, COUNT(p.rate) AS peers, median(p.rate) AS peer_median, COUNT(*) FILTER (p.rate < c.rate) AS lower
  FROM c LEFT JOIN c AS p ON p.store = c.store AND p.account_id <> c.account_id GROUP BY ALL
)
SELECT c.account_id, c.store AS platform, {big('c.q')} AS streams, c.rate AS per_stream, peers, peer_median,
  CASE WHEN peer_median <> 0 THEN 100 * (c.rate / peer_median - 1) END AS gap_pct,
  CASE WHEN peers > 0 THEN 100.0 * lower / peers END AS peers_below_pct
FROM c JOIN m ON c.account_id = m.account_id AND c.store = m.store"""
