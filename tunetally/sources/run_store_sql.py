"""Reference SQL (DuckDB) for listing, fetching, storing and deleting runs."""

from __future__ import annotations

LIST_RUNS_SQL = """
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, run_id ASC) AS INTEGER) AS position,
  run_id, filename, row_count, date_range_start, date_range_end, created_at
FROM analysis_runs"""

LOAD_RUN_SQL = """
SELECT d.request_id, r.run_id, r.account_id, r.filename, r.row_count, r.date_range_start, r.date_range_end, r.created_at,
  p.report, p.payload
FROM run_deletions d
JOIN analysis_runs r ON r.run_id = d.run_id AND r.account_id = d.account_id
LEFT JOIN run_payloads p ON p.run_id = r.run_id"""

DELETE_RUN_SQL = """
WITH owned AS (
  SELECT d.request_id, row_number() OVER (PARTITION BY d.run_id ORDER BY requested_at, d.request_id) AS n
  FROM run_deletions d JOIN analysis_runs r ON r.run_id = d.run_id AND r.account_id = d.account_id
)
SELECT d.request_id, d.run_id, d.account_id, COALESCE(o.n = 1, false) AS deleted
FROM run_deletions d LEFT JOIN owned o ON o.request_id = d.request_id AND o.n = 1"""

WRITE_REPORTS_SQL = """
SELECT r.account_id, p.run_id, p.report, p.payload
FROM run_payloads p JOIN analysis_runs r ON r.run_id = p.run_id"""
