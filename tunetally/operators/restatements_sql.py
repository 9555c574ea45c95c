"""Reference SQL (DuckDB) for the current-lines merge."""

from __future__ import annotations

UPSERT_RESTATED_LINES_SQL = """
SELECT account_id, sale_month, store, title, isrc, upc, country, song_or_album, reporting_date, file_id, row_order,
  quantity, team_percentage, earnings_usd
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY account_id, sale_month, store, title, isrc, upc, country, song_or_album
    ORDER BY reporting_date DESC, file_id DESC, row_order DESC) AS n
  FROM royalty_lines
) WHERE n = 1"""
