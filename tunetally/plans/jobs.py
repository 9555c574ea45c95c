"""Jobs over a folder of stored tables, one per report or pipeline.

Each job takes a Spark session and the folder holding the tables
(``royalty_lines.parquet``, ``export_files.parquet`` and so on), builds the
plan and returns the result DataFrame without running it.  Jobs that write
(report store, run table, streams) use a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.operators import anomalies, drilldown, forecasts, peers, prepare, rates, releases, reports, segments, songs, statistics
from tunetally.operators.restatements import upsert_lines
from tunetally.plans import analysis, refresh, upload
from tunetally.session import checkpoint_dir, scratch_path, ship_packages
from tunetally.sources import run_store, validation
from tunetally.sources.run_store import RunStore
from tunetally.sources.tables import read_table
from tunetally.streaming import ingest, monthly_earnings


_PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ready(spark: SparkSession) -> None:
    """Checkpoint folder set and this package importable in Python workers."""
    checkpoint_dir(spark)
    ship_packages(spark, _PACKAGE_DIR)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ready(spark)
    return read_table(spark, tables_dir, "royalty_lines")


def sales(spark: SparkSession, tables_dir: str, *keys: str) -> DataFrame:
    """Lines summed by account and the columns a report reads, with store and release types."""
    return prepare.sale_cells(lines(spark, tables_dir), keys)


def stored_sales(spark: SparkSession, tables_dir: str, *keys: str) -> DataFrame:
    """The same sums stored as Parquet in the shared checkpoint folder, for reports that read them several times."""
    path = scratch_path(spark, "sales")
    sales(spark, tables_dir, *keys).write.parquet(path)
    return spark.read.parquet(path)


# -- preparation -------------------------------------------------------------
def clean_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.clean_sales(lines(spark, tables_dir))


def add_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.add_calendar(lines(spark, tables_dir))


def gross_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.gross_up(lines(spark, tables_dir))


def classify_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.classify_stores(prepare.typed_lines(lines(spark, tables_dir)))


def split_streaming_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.split_streaming(lines(spark, tables_dir))


def normalize_upc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.normalize_upc(lines(spark, tables_dir))


def album_name_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.album_name_entries(prepare.typed_lines(lines(spark, tables_dir)))


def classify_releases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.classify_releases(prepare.typed_lines(lines(spark, tables_dir)))


def name_releases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.name_releases(prepare.typed_lines(lines(spark, tables_dir)))


def enrich_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.enrich_sales(lines(spark, tables_dir))


# -- reports ---------------------------------------------------------------
def overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overview(stored_sales(spark, tables_dir, "month", "store"), values=prepare.typed_lines(lines(spark, tables_dir)))


def monthly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(sales(spark, tables_dir, "month"))


def yearly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_trend(stored_sales(spark, tables_dir, "year", "title", "store"))


def song_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.song_breakdown(sales(spark, tables_dir, "title", "store"))


def resolve_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles joined into songs, so that earnings are not split over spellings."""
    return songs.resolve_songs(lines(spark, tables_dir))


def platform_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.platform_breakdown(sales(spark, tables_dir, "store"))


def country_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_breakdown(sales(spark, tables_dir, "country", "store"))


def concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.concentration(prepare.typed_lines(lines(spark, tables_dir)))


def growth_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.growth_analysis(sales(spark, tables_dir, "sale_month", "title", "store"))


def platform_song_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.platform_song_matrix(stored_sales(spark, tables_dir, "title", "store"))


def high_value_markets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.high_value_markets(sales(spark, tables_dir, "country", "store"))


def high_volume_low_value_markets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.high_volume_low_value_markets(sales(spark, tables_dir, "country", "store"))


def catalog_excluding_top_song_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.catalog_excluding_top_song(stored_sales(spark, tables_dir, "title", "store"))


def ownership_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ownership_summary(sales(spark, tables_dir, "title", "team_percentage", "has_share_column"))



# -- drilldown -------------------------------------------------------------
def monthly_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drilldown.monthly_breakdown(sales(spark, tables_dir, "month", "title", "store", "country", "upc", "team_percentage"))


def platform_country_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drilldown.platform_country_breakdown(sales(spark, tables_dir, "store", "country", "month"))


def song_monthly_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drilldown.song_monthly_performance(sales(spark, tables_dir, "title", "month", "store"))


def country_monthly_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drilldown.country_monthly_performance(sales(spark, tables_dir, "country", "month", "store"))


def platform_monthly_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drilldown.platform_monthly_breakdown(sales(spark, tables_dir, "store", "month"))



# -- releases --------------------------------------------------------------
def release_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_breakdown(sales(spark, tables_dir, "upc"))


def cross_released_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.cross_released_songs(sales(spark, tables_dir, "upc", "title"))


def release_type_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_type_summary(stored_sales(spark, tables_dir, "upc", "title", "store"))


def release_type_monthly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_type_monthly_trend(stored_sales(spark, tables_dir, "month", "upc", "title", "store"))


def release_type_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_type_performance(stored_sales(spark, tables_dir, "upc", "store"))


def release_type_rate_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_type_rate_gap(stored_sales(spark, tables_dir, "upc", "store"))


def cross_release_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.cross_release_performance(sales(spark, tables_dir, "title", "upc", "store"))


def single_capture_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.single_capture_summary(stored_sales(spark, tables_dir, "title", "upc", "store"))


def platform_by_release_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.platform_by_release_type(stored_sales(spark, tables_dir, "upc", "store"))


def release_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_recommendations(stored_sales(spark, tables_dir, "title", "upc", "store"))


def variant_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.variant_performance(sales(spark, tables_dir, "title"))


def release_type_yearly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.release_type_yearly_trend(sales(spark, tables_dir, "year", "upc"))



# -- rates -----------------------------------------------------------------
def catalog_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.catalog_rate(sales(spark, tables_dir, "store"))


def rate_by_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_platform(sales(spark, tables_dir, "store"))


def peer_rate_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.peer_rate_benchmark(stored_sales(spark, tables_dir, "store"))


def rate_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_country(sales(spark, tables_dir, "country", "store"))


def rate_by_release_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_release_type(stored_sales(spark, tables_dir, "upc", "store"))


def rate_by_release_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_release_name(stored_sales(spark, tables_dir, "upc", "store"))


def rate_by_quarter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_quarter(sales(spark, tables_dir, "quarter", "store"))


def rate_by_release_type_quarter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_release_type_quarter(stored_sales(spark, tables_dir, "quarter", "upc", "store"))


def rate_by_platform_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_platform_month(sales(spark, tables_dir, "store", "month"))


def rate_by_country_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_by_country_month(sales(spark, tables_dir, "country", "month", "store"))


def song_rate_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.song_rate_drivers(stored_sales(spark, tables_dir, "title", "store", "country", "upc"))


def song_rate_by_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.song_rate_by_platform(stored_sales(spark, tables_dir, "title", "store"))


def song_rate_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.song_rate_by_country(stored_sales(spark, tables_dir, "title", "store", "country"))


def platform_country_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.platform_country_matrix(stored_sales(spark, tables_dir, "store", "country"))


def platform_country_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.platform_country_extremes(stored_sales(spark, tables_dir, "store", "country"))



# -- statistics ------------------------------------------------------------
def song_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.song_features(stored_sales(spark, tables_dir, "sale_month", "title", "store", "country", "upc"))


def feature_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.feature_correlations(stored_sales(spark, tables_dir, "sale_month", "title", "store", "country", "upc"))


def correlation_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.correlation_findings(stored_sales(spark, tables_dir, "sale_month", "title", "store", "country", "upc"))


def release_type_anova_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statistics.release_type_anova(stored_sales(spark, tables_dir, "sale_month", "title", "store", "country", "upc"))



# -- anomalies -------------------------------------------------------------
def monthly_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.monthly_anomalies(sales(spark, tables_dir, "month"))


def song_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.song_spikes(sales(spark, tables_dir, "title", "month"))


def geographic_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.geographic_spikes(sales(spark, tables_dir, "title", "country"))


def release_type_rate_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.release_type_rate_shifts(stored_sales(spark, tables_dir, "quarter", "upc", "store"))



# -- forecasts -------------------------------------------------------------
def forecast_holt_winters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.forecast_holt_winters(sales(spark, tables_dir, "sale_month"))


def forecast_simple_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.forecast_simple(sales(spark, tables_dir, "sale_month"))


def trend_direction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.trend_direction(sales(spark, tables_dir, "sale_month"))


def seasonal_pattern_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.seasonal_pattern(sales(spark, tables_dir, "sale_month"))


def forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.forecast_backtest(prepare.sum_lines(prepare.typed_lines(lines(spark, tables_dir)), ["sale_month"]))


def forecast_by_release_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.forecast_by_release_type(stored_sales(spark, tables_dir, "sale_month", "upc"))



# -- segments --------------------------------------------------------------
def segment_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_features(stored_sales(spark, tables_dir, "sale_month", "title", "store", "country", "upc"))


def song_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.song_clusters(stored_sales(spark, tables_dir, "sale_month", "title", "store", "country", "upc"))


def segment_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_labels(stored_sales(spark, tables_dir, "sale_month", "title", "store", "country", "upc"))


def segment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_summary(stored_sales(spark, tables_dir, "sale_month", "title", "store", "country", "upc"))


# -- whole analyses -------------------------------------------------------------
def insight_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.insight_status(
        stored_sales(spark, tables_dir, "store", "country", "upc"), values=prepare.typed_lines(lines(spark, tables_dir))
    )


def all_insights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.run_all_insights(spark, lines(spark, tables_dir), scratch_path(spark, "all-insights"))


def full_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.run_full_analysis(spark, lines(spark, tables_dir), scratch_path(spark, "full-analysis"))


def refresh_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all export files into the stored reports, then once more, which changes nothing."""
    root = scratch_path(spark, "stored-reports")
    for _ in range(2):
        refresh.refresh_reports(spark, read_table(spark, tables_dir, "export_files"), lines(spark, tables_dir), root)
    return refresh.renewals(spark, root)


def analyze_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = scratch_path(spark, "upload")
    store = RunStore(spark, os.path.join(work, "store"))
    return upload.analyze_exports(
        spark,
        read_table(spark, tables_dir, "export_files"),
        lines(spark, tables_dir),
        read_table(spark, tables_dir, "accounts"),
        store,
        os.path.join(work, "analysis"),
    )


# -- sources and sinks --------------------------------------------------------------
def validate_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ready(spark)
    return validation.validate_exports(read_table(spark, tables_dir, "export_files"))


def export_metadata_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.export_metadata(lines(spark, tables_dir), read_table(spark, tables_dir, "export_files"))


def write_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every payload of a known run under its account and run."""
    ready(spark)
    runs = read_table(spark, tables_dir, "analysis_runs")
    payloads = read_table(spark, tables_dir, "run_payloads")
    owned = payloads.join(runs.select("run_id", "account_id"), "run_id")
    store = RunStore(spark, scratch_path(spark, "run-store"))
    return store.write_reports(owned)


def register_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register one run per accepted export file with lines, after its result is stored."""
    store = RunStore(spark, scratch_path(spark, "run-store"))
    return upload.register_exports(read_table(spark, tables_dir, "export_files"), lines(spark, tables_dir), read_table(spark, tables_dir, "accounts"), store)


def reconcile_run_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every run's payloads as one object at its path and compare runs with results."""
    ready(spark)
    runs, payloads = (read_table(spark, tables_dir, name) for name in ("analysis_runs", "run_payloads"))
    return run_store.reconcile_runs(runs, payloads, scratch_path(spark, "run-results"))


def list_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ready(spark)
    return run_store.list_runs(read_table(spark, tables_dir, "analysis_runs"))


def load_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the delete requests' (run, account) pairs as fetch requests."""
    ready(spark)
    requests = read_table(spark, tables_dir, "run_deletions").select("request_id", "run_id", "account_id")
    return run_store.load_runs(
        read_table(spark, tables_dir, "analysis_runs"), read_table(spark, tables_dir, "run_payloads"), requests
    )


def delete_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored runs and payloads into a store, then apply the delete requests."""
    ready(spark)
    runs = read_table(spark, tables_dir, "analysis_runs")
    store = RunStore(spark, scratch_path(spark, "run-store"))
    store.append_runs(runs.withColumn("file_id", F.lit(None).cast("bigint")))
    # A run row that stands there twice must not multiply the run's payloads.
    payloads = read_table(spark, tables_dir, "run_payloads").join(runs.select("run_id", "account_id").distinct(), "run_id")
    store.write_reports(payloads)
    return store.delete_runs(read_table(spark, tables_dir, "run_deletions"))


def sanitize_non_finite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ready(spark)
    return run_store.sanitize_non_finite(read_table(spark, tables_dir, "run_payloads"))


def upsert_restated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all export lines into a fresh current-lines table."""
    return upsert_lines(spark, scratch_path(spark, "current-lines"), lines(spark, tables_dir))


# -- streams --------------------------------------------------------------------------
def stream_monthly_earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the export lines into monthly earnings, then restart once (a no-op) from the checkpoint."""
    work = scratch_path(spark, "monthly-earnings-stream")
    monthly_earnings.run_monthly_earnings(spark, tables_dir, "royalty_lines.parquet", work)
    return monthly_earnings.run_monthly_earnings(spark, tables_dir, "royalty_lines.parquet", work)


def ingest_export_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the export lines into the prepared table, then restart once (a no-op) from the checkpoint."""
    work = scratch_path(spark, "ingest-stream")
    files = read_table(spark, tables_dir, "export_files")
    ingest.run_ingest(spark, tables_dir, "royalty_lines.parquet", files, work)
    return ingest.run_ingest(spark, tables_dir, "royalty_lines.parquet", files, work)
