"""Index of the reference SQL kept beside each query's code.

Each constant is DuckDB SQL over the stored tables (registered as views
under their names) that states what the query returns; tests compare the
Spark result with it.  Queries whose result SQL cannot state (p-values,
k-means, Holt-Winters fits, fresh run ids, parsed JSON) have no entry and
are tested against closed forms, brute force or round trips instead.
"""

from __future__ import annotations

from tunetally.operators import (
    anomalies_sql,
    drilldown_sql,
    forecasts_sql,
    rates_sql,
    releases_sql,
    restatements_sql,
    segments_sql,
    statistics_sql,
)
from tunetally.plans import analysis_sql
from tunetally.sources import run_store_sql

BY_QUERY: dict[str, str] = {
    "monthly_breakdown": drilldown_sql.MONTHLY_BREAKDOWN_SQL,
    "platform_country_breakdown": drilldown_sql.PLATFORM_COUNTRY_BREAKDOWN_SQL,
    "song_monthly_performance": drilldown_sql.SONG_MONTHLY_PERFORMANCE_SQL,
    "country_monthly_performance": drilldown_sql.COUNTRY_MONTHLY_PERFORMANCE_SQL,
    "platform_monthly_breakdown": drilldown_sql.PLATFORM_MONTHLY_BREAKDOWN_SQL,
    "release_breakdown": releases_sql.RELEASE_BREAKDOWN_SQL,
    "cross_released_songs": releases_sql.CROSS_RELEASED_SONGS_SQL,
    "release_type_summary": releases_sql.RELEASE_TYPE_SUMMARY_SQL,
    "release_type_monthly_trend": releases_sql.RELEASE_TYPE_MONTHLY_TREND_SQL,
    "release_type_performance": releases_sql.RELEASE_TYPE_PERFORMANCE_SQL,
    "release_type_rate_gap": releases_sql.RELEASE_TYPE_RATE_GAP_SQL,
    "cross_release_performance": releases_sql.CROSS_RELEASE_PERFORMANCE_SQL,
    "single_capture_summary": releases_sql.SINGLE_CAPTURE_SUMMARY_SQL,
    "platform_by_release_type": releases_sql.PLATFORM_BY_RELEASE_TYPE_SQL,
    "release_recommendations": releases_sql.RELEASE_RECOMMENDATIONS_SQL,
    "variant_performance": releases_sql.VARIANT_PERFORMANCE_SQL,
    "release_type_yearly_trend": releases_sql.RELEASE_TYPE_YEARLY_TREND_SQL,
    "catalog_rate": rates_sql.CATALOG_RATE_SQL,
    "rate_by_platform": rates_sql.RATE_BY_PLATFORM_SQL,
    "rate_by_country": rates_sql.RATE_BY_COUNTRY_SQL,
    "rate_by_release_type": rates_sql.RATE_BY_RELEASE_TYPE_SQL,
    "rate_by_release_name": rates_sql.RATE_BY_RELEASE_NAME_SQL,
    "rate_by_quarter": rates_sql.RATE_BY_QUARTER_SQL,
    "rate_by_release_type_quarter": rates_sql.RATE_BY_RELEASE_TYPE_QUARTER_SQL,
    "peer_rate_benchmark": rates_sql.PEER_RATE_BENCHMARK_SQL,
    "rate_by_platform_month": rates_sql.RATE_BY_PLATFORM_MONTH_SQL,
    "rate_by_country_month": rates_sql.RATE_BY_COUNTRY_MONTH_SQL,
    "song_rate_drivers": rates_sql.SONG_RATE_DRIVERS_SQL,
    "song_rate_by_platform": rates_sql.SONG_RATE_BY_PLATFORM_SQL,
    "song_rate_by_country": rates_sql.SONG_RATE_BY_COUNTRY_SQL,
    "platform_country_matrix": rates_sql.PLATFORM_COUNTRY_MATRIX_SQL,
    "platform_country_extremes": rates_sql.PLATFORM_COUNTRY_EXTREMES_SQL,
    "song_features": statistics_sql.SONG_FEATURES_SQL,
    "monthly_anomalies": anomalies_sql.MONTHLY_ANOMALIES_SQL,
    "song_spikes": anomalies_sql.SONG_SPIKES_SQL,
    "geographic_spikes": anomalies_sql.GEOGRAPHIC_SPIKES_SQL,
    "release_type_rate_shifts": anomalies_sql.RELEASE_TYPE_RATE_SHIFTS_SQL,
    "trend_direction": forecasts_sql.TREND_DIRECTION_SQL,
    "seasonal_pattern": forecasts_sql.SEASONAL_PATTERN_SQL,
    "forecast_simple": forecasts_sql.FORECAST_SIMPLE_SQL,
    "forecast_by_release_type": forecasts_sql.FORECAST_BY_RELEASE_TYPE_SQL,
    "segment_features": segments_sql.SEGMENT_FEATURES_SQL,
    "insight_status": analysis_sql.INSIGHT_STATUS_SQL,
    "list_runs": run_store_sql.LIST_RUNS_SQL,
    "load_run": run_store_sql.LOAD_RUN_SQL,
    "delete_run": run_store_sql.DELETE_RUN_SQL,
    "write_reports": run_store_sql.WRITE_REPORTS_SQL,
    "upsert_restated_lines": restatements_sql.UPSERT_RESTATED_LINES_SQL,
}
