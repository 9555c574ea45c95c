"""Reference SQL (DuckDB) for the monthly drill-down tables."""

from __future__ import annotations

from tunetally.functions.sql_text import big, money, r_even, rate
from tunetally.operators.prepare import PREPARED_LINES_SQL as P

MONTHLY_BREAKDOWN_SQL = P + f"""
SELECT account_id, month, title AS song, store AS platform, country, release_type, release_name, team_percentage,
  {big('SUM(quantity)')} AS streams, {money('SUM(earnings)')} AS earnings, {money('SUM(gross_earnings)')} AS gross_earnings
FROM prepared
WHERE month IS NOT NULL AND title IS NOT NULL AND store IS NOT NULL AND country IS NOT NULL
GROUP BY account_id, month, title, store, country, release_type, release_name, team_percentage"""


def _cells(keys: list[tuple[str, str]], min_streams: int | None) -> str:
    cols = ", ".join(k for k, _ in keys)
    named = ", ".join(f"{k} AS {alias}" for k, alias in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k, _ in keys)
    having = f"HAVING SUM(quantity) >= {min_streams}" if min_streams is not None else ""
    return P + f"""
SELECT account_id, {named}, {big('SUM(quantity)')} AS streams, {money('SUM(earnings)')} AS earnings,
  {money('SUM(gross_earnings)')} AS gross_earnings, {r_even(rate('SUM(gross_earnings)', 'SUM(quantity)'), 4)} AS per_stream
FROM prepared WHERE is_streaming AND {not_null}
GROUP BY account_id, {cols} {having}"""


PLATFORM_COUNTRY_BREAKDOWN_SQL = _cells([("store", "platform"), ("country", "country"), ("month", "month")], 100)
SONG_MONTHLY_PERFORMANCE_SQL = _cells([("title", "song"), ("month", "month")], None)
COUNTRY_MONTHLY_PERFORMANCE_SQL = _cells([("country", "country"), ("month", "month")], 50)
PLATFORM_MONTHLY_BREAKDOWN_SQL = _cells([("store", "platform"), ("month", "month")], None)
