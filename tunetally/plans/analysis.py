"""Whole analyses: every report and insight section over one prepared table.

``run_full_analysis`` and ``run_all_insights`` compute all their reports
from one table of sale cells and return them as one long table of JSON rows
(the shape the report store keeps); ``analysis_frames`` and
``insight_frames`` give functions that build the same reports, by name.
An insight report that fails makes only its own section unavailable.

To run at scale the sale cells are written once to a table in the shared
checkpoint folder (so every report reads the same parsed, classified and
summed lines, and the lineage is cut), and each report then runs as its own small Spark
job, several at a time from a thread pool, writing its rows under
``report=<name>``.  Small independent plans keep adaptive re-planning cheap;
one union of seventy report plans does not.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunetally import CATALOG
from tunetally.operators import anomalies, drilldown, forecasts, rates, releases, reports, segments, statistics
from tunetally.operators.prepare import REPORT_KEYS, classified, fewer_cells, sum_lines, typed_lines
from tunetally.operators.rates import matrix_cells
from tunetally.operators.reports import distinct_counts
from tunetally.sources.tables import stored

Report = Callable[..., DataFrame]

# The core, drill-down and release reports of a full analysis.
CORE_REPORTS: dict[str, Report] = {
    "overview": reports.overview,
    "monthly_trend": reports.monthly_trend,
    "yearly_trend": reports.yearly_trend,
    "song_breakdown": reports.song_breakdown,
    "platform_breakdown": reports.platform_breakdown,
    "country_breakdown": reports.country_breakdown,
    "concentration": reports.concentration,
    "growth_analysis": reports.growth_analysis,
    "platform_song_matrix": reports.platform_song_matrix,
    "high_value_markets": reports.high_value_markets,
    "high_volume_low_value_markets": reports.high_volume_low_value_markets,
    "catalog_excluding_top_song": reports.catalog_excluding_top_song,
    "ownership_summary": reports.ownership_summary,
    "monthly_breakdown": drilldown.monthly_breakdown,
    "platform_country_breakdown": drilldown.platform_country_breakdown,
    "song_monthly_performance": drilldown.song_monthly_performance,
    "country_monthly_performance": drilldown.country_monthly_performance,
    "platform_monthly_breakdown": drilldown.platform_monthly_breakdown,
    "release_breakdown": releases.release_breakdown,
    "cross_released_songs": releases.cross_released_songs,
    "release_type_summary": releases.release_type_summary,
    "release_type_monthly_trend": releases.release_type_monthly_trend,
    "release_type_performance": releases.release_type_performance,
    "release_type_rate_gap": releases.release_type_rate_gap,
    "cross_release_performance": releases.cross_release_performance,
    "single_capture_summary": releases.single_capture_summary,
    "platform_by_release_type": releases.platform_by_release_type,
    "release_recommendations": releases.release_recommendations,
}

# The eight insight sections and the reports each one produces.
INSIGHT_SECTIONS: dict[str, dict[str, Report]] = {
    "rate_variation": {
        "catalog_rate": rates.catalog_rate,
        "rate_by_platform": rates.rate_by_platform,
        "rate_by_country": rates.rate_by_country,
        "rate_by_release_type": rates.rate_by_release_type,
        "rate_by_release_name": rates.rate_by_release_name,
        "rate_by_quarter": rates.rate_by_quarter,
        "rate_by_release_type_quarter": rates.rate_by_release_type_quarter,
        "rate_by_platform_month": rates.rate_by_platform_month,
        "rate_by_country_month": rates.rate_by_country_month,
    },
    "song_rate_drivers": {
        "song_rate_drivers": rates.song_rate_drivers,
        "song_rate_by_platform": rates.song_rate_by_platform,
        "song_rate_by_country": rates.song_rate_by_country,
    },
    "platform_country_matrix": {
        "platform_country_matrix": rates.platform_country_matrix,
        "platform_country_extremes": rates.platform_country_extremes,
    },
    "correlations": {
        "song_features": statistics.song_features,
        "feature_correlations": statistics.feature_correlations,
        "release_type_anova": statistics.release_type_anova,
        "correlation_findings": statistics.correlation_findings,
    },
    "anomalies": {
        "monthly_anomalies": anomalies.monthly_anomalies,
        "song_spikes": anomalies.song_spikes,
        "geographic_spikes": anomalies.geographic_spikes,
        "release_type_rate_shifts": anomalies.release_type_rate_shifts,
    },
    "forecast": {
        "forecast_holt_winters": forecasts.forecast_holt_winters,
        "forecast_simple": forecasts.forecast_simple,
        "trend_direction": forecasts.trend_direction,
        "seasonal_pattern": forecasts.seasonal_pattern,
        "forecast_by_release_type": forecasts.forecast_by_release_type,
    },
    "segmentation": {
        "segment_features": segments.segment_features,
        "song_clusters": segments.song_clusters,
        "segment_labels": segments.segment_labels,
        "segment_summary": segments.segment_summary,
    },
    "release_strategy": {
        "variant_performance": releases.variant_performance,
        "release_type_yearly_trend": releases.release_type_yearly_trend,
    },
}

SECTIONS = list(INSIGHT_SECTIONS)

# Reports that read few columns, by these columns: they share sums much smaller than the sale cells.
_MONTHS = ("sale_month", "month", "year", "quarter")
_SONG_STORES = ("title", "store", "upc")
_SONG_COUNTRIES = ("title", "country", "is_streaming")
_SONG_MONTHS = ("title", "upc", "is_streaming", *_MONTHS)
FEWER_COLUMNS: dict[tuple[str, ...], list[str]] = {
    _SONG_STORES: [
        "song_breakdown", "platform_breakdown", "platform_song_matrix", "catalog_excluding_top_song", "release_breakdown",
        "cross_released_songs", "release_type_summary", "release_type_performance", "release_type_rate_gap",
        "cross_release_performance", "single_capture_summary", "platform_by_release_type", "release_recommendations",
        "variant_performance", "catalog_rate", "rate_by_platform", "rate_by_release_type", "rate_by_release_name", "song_rate_by_platform",
        "song_rate_drivers", "correlation_findings", "release_type_anova", "segment_summary",
    ],
    _SONG_COUNTRIES: ["geographic_spikes", "song_rate_by_country"],
    _SONG_MONTHS: [
        "growth_analysis", "song_monthly_performance", "release_type_monthly_trend", "song_spikes", "song_features", "segment_features", "segmented_songs",
        "rate_by_release_type_quarter", "release_type_rate_shifts", "forecast_by_release_type", "release_type_yearly_trend",
    ],
    ("store", "country"): [
        "country_breakdown", "high_value_markets", "high_volume_low_value_markets", "rate_by_country", "platform_country_matrix", "platform_country_extremes",
    ],
    ("store", *_MONTHS): [
        "overview", "monthly_trend", "platform_monthly_breakdown", "rate_by_quarter", "rate_by_platform_month", "monthly_anomalies",
        "forecast_holt_winters", "forecast_simple", "trend_direction", "seasonal_pattern",
    ],
}

# Reports that also count titles, stores, countries or months over which their sums go.
COUNTING = ["overview", "song_features", "segment_features", "segmented_songs"]

# Songs worked out once for all reports that start from them.
# One that is a report itself is written from there.
SHARED_SONGS: dict[Report, list[str]] = {
    segments.segmented_songs: ["song_clusters", "segment_labels", "segment_summary"],
    statistics.song_features: ["feature_correlations", "release_type_anova", "correlation_findings"],
}


def insight_status(prepared: DataFrame, by: Sequence[str] = CATALOG, values: DataFrame | None = None) -> DataFrame:
    """One row per catalog and insight section: whether it can be computed, and why not.

    ``values`` holds the titles and months to count when ``prepared`` is summed over them.
    """
    facts = prepared.groupBy(*by).agg(
        F.bool_or("is_streaming").alias("has_streaming"),
        F.bool_or(F.col("upc").isNotNull()).alias("has_upc"),
    )
    counts = distinct_counts(prepared if values is None else values, {"songs": "title", "months": "sale_month"}, by)
    facts = facts.join(counts, list(by), "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("songs", "months")}
    )
    cells = matrix_cells(prepared, by).select(*by).distinct().withColumn("has_cell", F.lit(True))
    facts = facts.join(cells, list(by), "left")
    no_streaming = F.when(~F.col("has_streaming"), F.lit("no_streaming"))
    reasons = {
        "rate_variation": no_streaming,
        "song_rate_drivers": no_streaming,
        "platform_country_matrix": no_streaming.when(F.col("has_cell").isNull(), F.lit("insufficient_matrix")),
        "correlations": F.when(F.col("songs") < 5, F.lit("few_songs")),
        "anomalies": F.lit(None).cast("string"),
        "forecast": F.when(F.col("months") < 12, F.lit("few_months")),
        "segmentation": F.when(F.col("songs") < 5, F.lit("few_songs")),
        "release_strategy": F.when(~F.col("has_upc"), F.lit("no_release_data")),
    }
    rows = F.array(*[F.struct(F.lit(name).alias("section"), reason.alias("reason")) for name, reason in reasons.items()])
    out = facts.select(*by, F.explode(rows).alias("r"))
    return out.select(*by, "r.section", F.col("r.reason").isNull().alias("available"), "r.reason")


def _finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null in top-level columns."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def report_rows(name: str, report: DataFrame, by: Sequence[str]) -> DataFrame:
    """A report as long rows: catalog keys, report name and the row as standard JSON."""
    clean = _finite(report)
    rest = [c for c in clean.columns if c not in by]
    return clean.select(*by, F.lit(name).alias("report"), F.to_json(F.struct(*rest)).alias("row"))


def write_prepared(spark: SparkSession, prepared: DataFrame, path: str) -> DataFrame:
    """Write prepared lines once and read them back, so later jobs share them without lineage."""
    prepared.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialize_reports(
    spark: SparkSession, reports: dict[str, Callable[[], DataFrame]], by: Sequence[str], out: str, threads: int = 8
) -> DataFrame:
    """Write every report's JSON rows under ``out/report=<name>``, several jobs at a time.

    Returns the written table: catalog keys, report name and row.  When a
    report of an insight section fails, the section's reports are left out and
    its status rows say why; a failing core report stops the analysis.
    """
    section_of = {name: section for section, members in INSIGHT_SECTIONS.items() for name in members}
    failed: dict[str, str] = {}

    def write(name: str) -> None:
        try:
            rows = report_rows(name, reports[name](), by).drop("report")
            rows.write.mode("overwrite").parquet(os.path.join(out, f"report={name}"))
        except Exception as error:
            if name not in section_of:
                raise
            failed[section_of[name]] = f"{name} failed: {str(error).strip().splitlines()[0] if str(error).strip() else type(error).__name__}"

    with ThreadPoolExecutor(max_workers=threads) as pool:
        # The longest reports come last in the list, so they start first.
        list(pool.map(write, [name for name in reversed(reports) if name != "insight_status"]))
    if "insight_status" in reports:
        status = reports["insight_status"]
        reports = {**reports, "insight_status": lambda: mark_failed(status(), failed)}
        write("insight_status")
    left_out = [name for name, section in section_of.items() if section in failed]
    return spark.read.parquet(out).filter(~F.col("report").isin(left_out)).select(*by, "report", "row")


def mark_failed(status: DataFrame, failed: dict[str, str]) -> DataFrame:
    """Insight status with the sections in ``failed`` unavailable, for the reason given there."""
    for section, reason in failed.items():
        hit = (F.col("section") == section) & F.col("available")
        status = status.withColumns(
            {"reason": F.when(hit, F.lit(reason)).otherwise(F.col("reason")), "available": F.col("available") & ~hit}
        )
    return status


def _once(make: Callable[[], DataFrame], name: str) -> Callable[[], DataFrame]:
    """``make()`` stored when first asked for, by whichever thread; others wait for it."""
    lock, done = Lock(), []

    def get() -> DataFrame:
        with lock:
            if not done:
                done.append(stored(make(), name))
            return done[0]

    return get


def _with_shared(prepared: DataFrame, by: Sequence[str]) -> Callable[[str, Report], DataFrame]:
    """Builds a report, by name, from the smallest shared table that has what it reads."""
    sums = {keys: _once(partial(fewer_cells, prepared, keys, by), "cells") for keys in FEWER_COLUMNS}
    cells = {name: sums[keys] for keys, names in FEWER_COLUMNS.items() for name in names}

    def values() -> DataFrame:
        """Each title with its stores, countries and months, one kind of them a row."""
        parts = [sums[keys]().select(*by, "title", value) for keys, value in ((_SONG_STORES, "store"), (_SONG_COUNTRIES, "country"), (_SONG_MONTHS, "sale_month"))]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)

    def from_sums(name: str, make: Report, **given: DataFrame) -> DataFrame:
        if name in COUNTING:
            given["values"] = values()
        if name == "song_rate_drivers":
            given["countries"] = sums[_SONG_COUNTRIES]()
        return make(cells[name]() if name in cells else prepared, by, **given)

    made = {make: _once(partial(from_sums, make.__name__, make), "songs") for make in SHARED_SONGS}
    songs = {name: made[make] for make, names in SHARED_SONGS.items() for name in names}

    def build(name: str, report: Report) -> DataFrame:
        if report in made:
            return made[report]()
        return from_sums(name, report, songs=songs[name]()) if name in songs else from_sums(name, report)

    return build


def insight_frames(
    prepared: DataFrame, by: Sequence[str] = CATALOG, status: DataFrame | None = None, build: Callable[[str, Report], DataFrame] | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Every insight report, restricted to catalogs where its section is available, plus the status rows."""
    status = insight_status(prepared, by) if status is None else status
    build = _with_shared(prepared, by) if build is None else build

    def for_open_catalogs(name: str, report: Report, open_catalogs: DataFrame) -> DataFrame:
        return build(name, report).join(open_catalogs, list(by), "left_semi")

    frames = {"insight_status": lambda: status}
    for section, members in INSIGHT_SECTIONS.items():
        open_catalogs = status.filter((F.col("section") == section) & F.col("available")).select(*by)
        for name, fn in members.items():
            frames[name] = partial(for_open_catalogs, name, fn, open_catalogs)
    return frames


def analysis_frames(prepared: DataFrame, by: Sequence[str] = CATALOG, status: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The core, drill-down and release reports plus all insight sections."""
    build = _with_shared(prepared, by)
    frames = {name: partial(build, name, fn) for name, fn in CORE_REPORTS.items()}
    frames.update(insight_frames(prepared, by, status, build))
    return frames


def _stored_with_status(spark: SparkSession, cells: DataFrame, work: str, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Sale cells and their insight status, each written once under ``work``."""
    prepared = write_prepared(spark, cells, os.path.join(work, "cells"))
    status_path = os.path.join(work, "status")
    insight_status(prepared, by).write.mode("overwrite").parquet(status_path)
    return prepared, spark.read.parquet(status_path)


def stored_cells(lines: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """``lines`` parsed and summed once, stored, and classified by these sums."""
    return classified(stored(sum_lines(typed_lines(lines), REPORT_KEYS, by), "line-sums"), by)


def analyse_cells(spark: SparkSession, cells: DataFrame, work: str, by: Sequence[str] = CATALOG, threads: int = 16) -> DataFrame:
    """Write every report over ``cells`` (as from ``sale_cells``) under ``work``; returns the long report table."""
    prepared, status = _stored_with_status(spark, cells, work, by)
    return materialize_reports(spark, analysis_frames(prepared, by, status), by, os.path.join(work, "reports"), threads)


def run_full_analysis(spark: SparkSession, lines: DataFrame, work: str, by: Sequence[str] = CATALOG, threads: int = 16) -> DataFrame:
    """Sum ``lines`` once, then write every report under ``work``; returns the long report table."""
    return analyse_cells(spark, stored_cells(lines, by), work, by, threads)


def run_all_insights(spark: SparkSession, lines: DataFrame, work: str, by: Sequence[str] = CATALOG, threads: int = 16) -> DataFrame:
    """Sum ``lines`` once, then write every insight report under ``work``; returns the long report table."""
    prepared, status = _stored_with_status(spark, stored_cells(lines, by), work, by)
    return materialize_reports(spark, insight_frames(prepared, by, status), by, os.path.join(work, "reports"), threads)
