"""Preparation: raw export lines to typed, classified, enriched sale lines.

The raw ``royalty_lines`` table holds export text.  Preparation parses it,
adds the calendar, grosses earnings up by the ownership share, marks each
line streaming or purchase by its catalog's store classification, and
attaches the release each line belongs to.

Scale notes: a store's type is fixed per catalog and store, a release's type
and name per catalog and release code.  Reports therefore read ``sale_cells``:
lines are summed by the columns a report needs first, and only the sums are
joined to the stores and releases.  Both grow with the number of catalogs, so
no broadcast is forced; Spark picks the join by measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetally import CATALOG
from tunetally.functions.columns import (
    MONEY,
    as_double,
    month_label,
    parse_money,
    parse_month,
    parse_share,
    parse_units,
)

# Stores that always sell downloads, whatever they pay per unit.
DOWNLOAD_STORES = ["iTunes", "Amazon (Downloads)", "iTunes Songs", "Amazon Songs"]
# Download stores whose exports list whole-release purchases under the release name.
ALBUM_DOWNLOAD_STORES = ["iTunes", "Amazon (Downloads)", "iTunes Songs"]
# A store paying more than this net per unit sells downloads.
PURCHASE_RATE = 0.50
# Release codes that mean "no release" in exports.
INVALID_UPC = ["", "nan"]
RELEASE_TYPES = ["Single", "EP", "Album"]


def _keys(by: Sequence[str], *rest: str) -> list[str]:
    out: list[str] = []
    for k in (*by, *rest):
        if k not in out:
            out.append(k)
    return out


def typed_lines(lines: DataFrame) -> DataFrame:
    """Parse the export text of every line; one row per input row."""
    sale_month = parse_month("sale_month")
    share = parse_share("team_percentage")
    earnings = parse_money("earnings_usd")
    typed = lines.select(
        "account_id",
        "file_id",
        "row_order",
        "reporting_date",
        sale_month.alias("sale_month"),
        "store",
        "title",
        "country",
        F.when(~F.col("upc").isin(INVALID_UPC), F.col("upc")).alias("upc"),
        parse_units("quantity").alias("quantity"),
        earnings.alias("earnings"),
        share.alias("team_percentage"),
        F.col("team_percentage").isNotNull().alias("has_share_column"),
    )
    return typed.withColumns(
        {
            "month": month_label("sale_month"),
            "year": F.year("sale_month"),
            "quarter": F.concat(F.year("sale_month").cast("string"), F.lit("Q"), F.quarter("sale_month").cast("string")),
            # A share too small to divide by says nothing about the whole: gross then equals net.
            "gross_earnings": F.coalesce(
                F.try_divide(as_double("earnings"), F.col("team_percentage") / F.lit(100.0)).try_cast(MONEY), F.col("earnings")
            ),
            "full_ownership": F.col("team_percentage") >= 100.0,
        }
    )


def clean_sales(lines: DataFrame) -> DataFrame:
    """Typed sale lines: month, units and net earnings, with bad values as null or 0."""
    return typed_lines(lines).select(
        "account_id", "file_id", "row_order", "sale_month", "store", "title", "country", "quantity", "earnings"
    )


def add_calendar(lines: DataFrame) -> DataFrame:
    """Sale year and quarter label (``2024Q1``) of each line."""
    return typed_lines(lines).select("file_id", "row_order", "sale_month", "year", "quarter")


def gross_up(lines: DataFrame) -> DataFrame:
    """Usable ownership share and earnings before splits with co-owners."""
    return typed_lines(lines).select(
        "file_id", "row_order", "team_percentage", "earnings", "gross_earnings", "full_ownership"
    )


def classify_stores(typed: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Per catalog and store: units, net earnings, net rate and purchase flag."""
    g = typed.filter(F.col("store").isNotNull()).groupBy(*by, "store").agg(
        F.try_sum("quantity").alias("quantity"), F.sum("earnings").cast(MONEY).alias("earnings")
    )
    net_rate = F.when(F.col("quantity") == 0, F.lit(0.0)).otherwise(as_double("earnings") / as_double("quantity"))
    listed = F.col("store").isin(DOWNLOAD_STORES)
    return g.select(
        *by,
        "store",
        "quantity",
        "earnings",
        net_rate.alias("net_rate"),
        listed.alias("listed"),
        (listed | (net_rate > PURCHASE_RATE)).alias("is_purchase"),
        (~(listed | (net_rate > PURCHASE_RATE))).alias("is_streaming"),
    )


def with_streaming(sales: DataFrame, typed: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Adds ``is_streaming`` to lines or sums of ``typed``: false on a purchase store of the catalog."""
    stores = classify_stores(typed, by).select(*by, "store", "is_purchase")
    joined = sales.join(stores, [*by, "store"], "left")
    return joined.withColumn("is_streaming", F.coalesce(~F.col("is_purchase"), F.lit(True))).drop("is_purchase")


def split_streaming(lines: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    typed = typed_lines(lines)
    return with_streaming(typed, typed, by).select(*_keys(by, "file_id", "row_order", "store", "is_streaming"))


def normalize_upc(lines: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Valid release code per line and whether its catalog has any."""
    typed = typed_lines(lines)
    flags = typed.groupBy(*by).agg(F.bool_or(F.col("upc").isNotNull()).alias("account_has_upc"))
    return typed.join(flags, list(by), "left").select(*_keys(by, "file_id", "row_order", "upc", "account_has_upc"))


def _pair_flags(typed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per (catalog, upc, title): sold only on album download stores."""
    only = F.bool_and(F.coalesce(F.col("store").isin(ALBUM_DOWNLOAD_STORES), F.lit(False)))
    return typed.filter(F.col("upc").isNotNull()).groupBy(*by, "upc", "title").agg(only.alias("only_download"))


def album_name_entries(typed: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Titles that name a release rather than a track."""
    pairs = _pair_flags(typed, by).filter(F.col("title").isNotNull())
    has_track = F.bool_or(~F.col("only_download")).over(Window.partitionBy(*by, "upc"))
    return pairs.select(
        *by, "upc", "title", "only_download", (F.col("only_download") & has_track).alias("is_album_name")
    )


def release_dimension(typed: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """One row per catalog and valid upc: track count, type and name."""
    pairs = _pair_flags(typed, by)
    named = F.col("title").isNotNull()
    track = named & ~F.col("only_download")
    album = named & F.col("only_download")
    per_upc = pairs.groupBy(*by, "upc").agg(
        F.bool_or(track).alias("has_track"),
        F.count_if(track).alias("n_tracks"),
        F.count("title").alias("n_titles"),
        F.min(F.when(album, F.col("title"))).alias("min_album"),
        F.min(F.when(track, F.col("title"))).alias("min_track"),
    )
    track_count = F.when(F.col("has_track"), F.col("n_tracks")).otherwise(F.col("n_titles")).cast("int")
    return per_upc.select(
        *by,
        "upc",
        track_count.alias("track_count"),
        F.when(track_count <= 1, "Single").when(track_count <= 6, "EP").otherwise("Album").alias("release_type"),
        F.coalesce(
            F.when(F.col("has_track"), F.col("min_album")), F.col("min_track"), F.col("min_album"), F.col("upc")
        ).alias("release_name"),
    )


def classify_releases(typed: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return release_dimension(typed, by).select(*by, "upc", "track_count", "release_type")


def name_releases(typed: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return release_dimension(typed, by).select(*by, "upc", "release_name")


def with_releases(sales: DataFrame, typed: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Adds release type, track count and release name to lines or sums of ``typed``."""
    joined = sales.join(release_dimension(typed, by), [*by, "upc"], "left")
    no_upc = F.col("upc").isNull()
    return joined.withColumns(
        {
            "release_type": F.when(no_upc, F.lit("Unknown")).otherwise(F.col("release_type")),
            "release_name": F.when(no_upc, F.lit("Unknown")).otherwise(F.col("release_name")),
        }
    )


def with_album_names(typed: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Adds ``is_album_name_entry``: the line's title names its release rather than a track."""
    names = album_name_entries(typed, by).filter("is_album_name").select(*by, "upc", "title", "is_album_name")
    joined = typed.join(names, [*by, "upc", "title"], "left")
    return joined.withColumn("is_album_name_entry", F.coalesce("is_album_name", F.lit(False))).drop("is_album_name")


def enrich_sales(lines: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    typed = typed_lines(lines)
    enriched = with_releases(with_album_names(typed, by), typed, by)
    return enriched.select(
        *_keys(by, "file_id", "row_order", "upc", "title", "release_type", "track_count", "release_name",
               "is_album_name_entry")
    )


def prepare_lines(lines: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Typed, store-classified and release-enriched lines; every report accepts them too."""
    typed = typed_lines(lines)
    return with_releases(with_streaming(with_album_names(typed, by), typed, by), typed, by)


# Every column of a line that some report groups by, filters on or counts.
REPORT_KEYS = [
    "sale_month",
    "month",
    "year",
    "quarter",
    "title",
    "store",
    "country",
    "upc",
    "team_percentage",
    "has_share_column",
]


def sum_lines(typed: DataFrame, keys: Sequence[str], by: Sequence[str] = CATALOG) -> DataFrame:
    """Units and earnings of typed lines per catalog and ``keys``, with the first month of each sum."""
    sums = [F.try_sum(c).alias(c) for c in ("quantity", "earnings", "gross_earnings")]
    if "sale_month" not in keys:
        sums.append(F.min("sale_month").alias("sale_month"))
    return typed.groupBy(*_keys(by, *keys)).agg(*sums)


def sale_cells(lines: DataFrame, keys: Sequence[str] = REPORT_KEYS, by: Sequence[str] = CATALOG) -> DataFrame:
    """Export lines summed per catalog and ``keys``, then classified.

    Reports sum units and earnings, count distinct values or take minima and
    maxima, so these sums give them the same result as the lines.  With
    ``store`` among the keys they carry ``is_streaming``, with ``upc`` the
    release's type, name and track count.  Unless ``sale_month`` is a key, it
    holds the first month of each sum.  Units that add up to more than 64 bits
    cannot be real: such a sum is null and counts nowhere, here and in all reports.
    """
    typed = typed_lines(lines)
    cells = sum_lines(typed, keys, by)
    if "store" in keys:
        cells = with_streaming(cells, typed, by)
    if "upc" in keys:
        cells = with_releases(cells, typed, by)
    return cells


def classified(sums: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Lines summed by all REPORT_KEYS, with the types of their stores and releases found from these sums alone."""
    return with_releases(with_streaming(sums, sums, by), sums, by)


def fewer_cells(cells: DataFrame, keys: Sequence[str], by: Sequence[str] = CATALOG) -> DataFrame:
    """Classified cells summed by fewer ``keys``, with the store's and release's attributes that go with them."""
    kept = [*keys, *(["is_streaming"] if "store" in keys else []), *(["release_type", "track_count", "release_name"] if "upc" in keys else [])]
    return sum_lines(cells, kept, by)


def one_by_one(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` dealt out by ``keys`` to twice as many tasks as shuffles have, for long work on each small group.

    Spark joins small partitions by their size, which would leave all this work to one task.
    It also drops a repartition that has the keys and the number of the shuffle before it.
    """
    return rows.repartition(2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def release_catalogs(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Catalogs with at least one valid release code."""
    return prepared.filter(F.col("upc").isNotNull()).select(*by).distinct()


def first_release(prepared: DataFrame, by: Sequence[str]) -> DataFrame:
    """Release type, name and track count of each title's first line by (sale_month, upc), nulls last."""
    order = F.struct(
        F.col("sale_month").isNull().alias("m_null"),
        F.col("sale_month"),
        F.col("upc").isNull().alias("u_null"),
        F.col("upc"),
    )
    return (
        prepared.filter(F.col("title").isNotNull())
        .groupBy(*by, "title")
        .agg(F.min_by(F.struct("release_type", "release_name", "track_count"), order).alias("first"))
        .select(*by, "title", "first.release_type", "first.release_name", "first.track_count")
    )


# DuckDB text of the same preparation, used as the shared prelude of the
# reference SQL that tests compare each report with.  It ends inside a WITH
# list, so a report appends ", name AS (...) SELECT ...".
_NUM = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
PREPARED_LINES_SQL = f"""
WITH typed0 AS (
  SELECT account_id, file_id, row_order, reporting_date, store, title, country,
    CASE WHEN regexp_full_match(trim(sale_month), '[0-9]{{4}}-[0-9]{{2}}')
           THEN CAST(try_strptime(trim(sale_month), '%Y-%m') AS DATE)
         WHEN regexp_full_match(trim(sale_month), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           THEN CAST(date_trunc('month', try_strptime(trim(sale_month), '%Y-%m-%d')) AS DATE)
    END AS sale_month,
    COALESCE(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(quantity), '{_NUM}')
                                 THEN TRY_CAST(trim(quantity) AS DOUBLE) END) AS BIGINT), 0) AS quantity,
    COALESCE(CASE WHEN regexp_full_match(trim(earnings_usd), '{_NUM}')
                  THEN TRY_CAST(trim(earnings_usd) AS DECIMAL(28,10)) END, CAST(0 AS DECIMAL(28,10))) AS earnings,
    CASE WHEN regexp_full_match(trim(team_percentage), '{_NUM}') AND TRY_CAST(trim(team_percentage) AS DOUBLE) > 0
         THEN TRY_CAST(trim(team_percentage) AS DOUBLE) ELSE CAST(100 AS DOUBLE) END AS team_percentage,
    team_percentage IS NOT NULL AS has_share_column,
    CASE WHEN upc IS NULL OR upc IN ('', 'nan') THEN NULL ELSE upc END AS upc
  FROM royalty_lines
), typed AS (
  SELECT *, strftime(sale_month, '%Y-%m') AS month, CAST(year(sale_month) AS INTEGER) AS year,
    CAST(year(sale_month) AS VARCHAR) || 'Q' || CAST(quarter(sale_month) AS VARCHAR) AS quarter,
    CAST(CAST(earnings AS DOUBLE) / (team_percentage / CAST(100 AS DOUBLE)) AS DECIMAL(28,10)) AS gross_earnings,
    team_percentage >= 100 AS full_ownership
  FROM typed0
), store_class AS (
  SELECT account_id, store, SUM(quantity) AS quantity, CAST(SUM(earnings) AS DECIMAL(28,10)) AS earnings,
    CASE WHEN SUM(quantity) = 0 THEN CAST(0 AS DOUBLE)
         ELSE CAST(SUM(earnings) AS DOUBLE) / CAST(SUM(quantity) AS DOUBLE) END AS net_rate,
    store IN ('iTunes', 'Amazon (Downloads)', 'iTunes Songs', 'Amazon Songs') AS listed
  FROM typed WHERE store IS NOT NULL GROUP BY account_id, store
), stores AS (
  SELECT *, listed OR net_rate > 0.5 AS is_purchase, NOT (listed OR net_rate > 0.5) AS is_streaming FROM store_class
), pairs AS (
  SELECT account_id, upc, title,
    bool_and(COALESCE(store IN ('iTunes', 'Amazon (Downloads)', 'iTunes Songs'), false)) AS only_download
  FROM typed WHERE upc IS NOT NULL GROUP BY account_id, upc, title
), album_names AS (
  SELECT account_id, upc, title, only_download,
    only_download AND bool_or(NOT only_download) OVER (PARTITION BY account_id, upc) AS is_album_name
  FROM pairs WHERE title IS NOT NULL
), releases0 AS (
  SELECT account_id, upc,
    COALESCE(bool_or(title IS NOT NULL AND NOT only_download), false) AS has_track,
    count(*) FILTER (WHERE title IS NOT NULL AND NOT only_download) AS n_tracks,
    count(title) AS n_titles,
    min(title) FILTER (WHERE title IS NOT NULL AND only_download) AS min_album,
    min(title) FILTER (WHERE title IS NOT NULL AND NOT only_download) AS min_track
  FROM pairs GROUP BY account_id, upc
), releases AS (
  SELECT account_id, upc,
    CAST(CASE WHEN has_track THEN n_tracks ELSE n_titles END AS INTEGER) AS track_count,
    CASE WHEN (CASE WHEN has_track THEN n_tracks ELSE n_titles END) <= 1 THEN 'Single'
         WHEN (CASE WHEN has_track THEN n_tracks ELSE n_titles END) <= 6 THEN 'EP' ELSE 'Album' END AS release_type,
    COALESCE(CASE WHEN has_track THEN min_album END, min_track, min_album, upc) AS release_name
  FROM releases0
), prepared AS (
  SELECT t.*, COALESCE(s.is_streaming, true) AS is_streaming,
    CASE WHEN t.upc IS NULL THEN 'Unknown' ELSE r.release_type END AS release_type,
    r.track_count AS track_count,
    CASE WHEN t.upc IS NULL THEN 'Unknown' ELSE r.release_name END AS release_name,
    COALESCE(a.is_album_name, false) AS is_album_name_entry
  FROM typed t
  LEFT JOIN stores s ON s.account_id = t.account_id AND s.store = t.store
  LEFT JOIN releases r ON r.account_id = t.account_id AND r.upc = t.upc
  LEFT JOIN album_names a ON a.account_id = t.account_id AND a.upc = t.upc AND a.title = t.title
), release_accounts AS (
  SELECT DISTINCT account_id FROM typed WHERE upc IS NOT NULL
)"""
