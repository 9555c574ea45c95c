"""Per-stream rate analysis over streaming lines.

Rates are gross earnings per unit (G/Q) over streaming stores.  All reports
aggregate first and rank aggregates; the per-song detail joins only the
chosen songs (at most ``top_n`` per catalog) back with a semi join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetally import CATALOG
from tunetally.functions.columns import as_double, round_even, round_money, stream_rate
from tunetally.operators.prepare import first_release, release_catalogs
from tunetally.operators.reports import top_k

_RENAMES = {"store": "platform"}


def _streaming(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("is_streaming"))


def _rate_or_null(g: str, q: str):
    return F.when(F.col(q) != 0, round_even(as_double(g) / as_double(q), 4))


def catalog_rate(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Gross earnings per stream over all streaming lines of each catalog."""
    g = _streaming(prepared).groupBy(*by).agg(F.try_sum("quantity").alias("Q"), F.sum("gross_earnings").alias("G"))
    return g.select(
        *by,
        F.col("Q").alias("streams"),
        as_double("G").alias("gross_earnings"),
        F.when(F.col("Q") > 0, round_even(as_double("G") / as_double("Q"), 4)).otherwise(0.0).alias("catalog_avg_per_stream"),
    )


def rate_by(
    prepared: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = CATALOG,
    *,
    min_streams: int | None = 1000,
    limit: int | None = None,
    round_earnings: bool = False,
    release_data_only: bool = False,
) -> DataFrame:
    """Streaming units, earnings and rate per key, with a volume floor and optional top-k by units."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    g = _streaming(prepared).filter(cond).groupBy(*by, *keys).agg(
        F.try_sum("quantity").alias("Q"), F.sum("earnings").alias("E"), F.sum("gross_earnings").alias("G")
    )
    if min_streams is not None:
        g = g.filter(F.col("Q") >= min_streams)
    if release_data_only:
        g = g.join(release_catalogs(prepared, by), list(by), "left_semi")
    cols = []
    if limit is not None:
        g = top_k(g, limit, [F.col("Q").desc(), *[F.col(k) for k in keys]], by)
        cols.append(F.col("rank").cast("int").alias("rank"))
    earnings = round_money("E") if round_earnings else as_double("E")
    return g.select(
        *by,
        *cols,
        *[F.col(k).alias(_RENAMES.get(k, k)) for k in keys],
        F.col("Q").alias("streams"),
        earnings.alias("earnings"),
        _rate_or_null("G", "Q").alias("per_stream"),
    )


def rate_by_platform(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return rate_by(prepared, ["store"], by, limit=10)


def rate_by_country(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return rate_by(prepared, ["country"], by, limit=15)


def rate_by_release_type(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return rate_by(prepared, ["release_type"], by, min_streams=None, release_data_only=True)


def rate_by_release_name(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return rate_by(prepared, ["release_name"], by, release_data_only=True)


def rate_by_quarter(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return rate_by(prepared, ["quarter"], by)


def rate_by_release_type_quarter(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return rate_by(prepared, ["release_type", "quarter"], by, release_data_only=True)


def rate_by_platform_month(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return rate_by(prepared, ["store", "month"], by, round_earnings=True)


def rate_by_country_month(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return rate_by(prepared, ["country", "month"], by, round_earnings=True)


def driver_songs(prepared: DataFrame, by: Sequence[str] = CATALOG, top_n: int = 10, min_streams: int = 10000) -> DataFrame:
    """Top songs by earnings among those with at least ``min_streams`` streaming units."""
    titled = prepared.filter(F.col("title").isNotNull())
    per = titled.groupBy(*by, "title").agg(
        F.sum("earnings").alias("E"), F.sum(F.when(F.col("is_streaming"), F.col("quantity"))).alias("SQ")
    )
    eligible = per.filter(F.col("SQ") >= min_streams)
    return top_k(eligible, top_n, [F.col("E").desc(), F.col("title")], by).select(*by, "title", "rank")


def song_rate_drivers(
    prepared: DataFrame, by: Sequence[str] = CATALOG, top_n: int = 10, countries: DataFrame | None = None
) -> DataFrame:
    """Why the top streaming songs earn more or less per stream than the catalog.

    ``countries`` holds the same sales by title and country when ``prepared`` is summed over countries.
    """
    songs = driver_songs(prepared, by, top_n)
    of_songs = lambda sales: _streaming(sales).join(songs.select(*by, "title"), [*by, "title"], "left_semi")
    streaming = of_songs(prepared)
    per = streaming.groupBy(*by, "title").agg(
        F.try_sum("quantity").alias("SQ"),
        F.sum("earnings").alias("SE"),
        F.sum("gross_earnings").alias("SG"),
        F.count_distinct("store").alias("platform_count"),
    )

    def primary(sales: DataFrame, key: str, name: str) -> DataFrame:
        cells = sales.filter(F.col(key).isNotNull()).groupBy(*by, "title", key).agg(F.try_sum("quantity").alias("kq"))
        lead = cells.groupBy(*by, "title").agg(F.min_by(F.struct(key, "kq"), F.struct((-F.col("kq")).alias("n"), F.col(key))).alias("p"))
        return lead.select(*by, "title", F.col(f"p.{key}").alias(name), F.col("p.kq").alias(f"{name}_q"))

    catalog = _streaming(prepared).groupBy(*by).agg(
        F.try_sum("quantity").alias("CQ"), F.sum("gross_earnings").alias("CG")
    ).withColumn("catalog", F.when(F.col("CQ") > 0, as_double("CG") / as_double("CQ")).otherwise(0.0))
    type_rates = (
        _streaming(prepared)
        .groupBy(*by, "release_type")
        .agg(F.try_sum("quantity").alias("TQ"), F.sum("gross_earnings").alias("TG"))
        .select(*by, "release_type", F.when(F.col("TQ") > 0, as_double("TG") / as_double("TQ")).otherwise(0.0).alias("type_rate"))
    )
    first = first_release(prepared.join(songs.select(*by, "title"), [*by, "title"], "left_semi"), by)
    first = first.join(release_catalogs(prepared, by), list(by), "left_semi").drop("track_count")
    out = (
        songs.join(per, [*by, "title"], "left")
        .join(catalog, list(by), "left")
        .join(primary(streaming, "store", "primary_platform"), [*by, "title"], "left")
        .join(primary(streaming if countries is None else of_songs(countries), "country", "primary_country"), [*by, "title"], "left")
        .join(first, [*by, "title"], "left")
        .join(type_rates, [*by, "release_type"], "left")
    )
    rate = F.when(F.col("SQ") > 0, as_double("SG") / as_double("SQ")).otherwise(0.0)
    c = F.col("catalog")

    def share(qcol: str):
        return F.when(F.col("SQ") > 0, round_even(F.lit(100.0) * as_double(qcol) / as_double("SQ"), 1)).otherwise(0.0)

    return out.select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        "title",
        round_even(rate, 4).alias("per_stream"),
        round_even(c, 4).alias("catalog_avg"),
        F.when(c > 0, round_even(F.lit(100.0) * (rate - c) / c, 1)).otherwise(0.0).alias("pct_diff_from_catalog"),
        F.col("SQ").alias("streams"),
        round_money("SE").alias("streaming_earnings"),
        "primary_platform",
        F.when(F.col("primary_platform").isNotNull(), share("primary_platform_q")).otherwise(0.0).alias("primary_platform_share_pct"),
        "primary_country",
        F.when(F.col("primary_country").isNotNull(), share("primary_country_q")).otherwise(0.0).alias("primary_country_share_pct"),
        "platform_count",
        "release_type",
        "release_name",
        F.when(F.col("release_type").isNotNull(), round_even(F.coalesce("type_rate", F.lit(0.0)), 4)).alias(
            "release_type_avg_per_stream"
        ),
    )


def _song_detail(prepared: DataFrame, key: str, by: Sequence[str], top_n: int, limit: int | None) -> DataFrame:
    songs = driver_songs(prepared, by, top_n).select(*by, "title")
    streaming = _streaming(prepared).join(songs, [*by, "title"], "left_semi")
    whole = streaming.groupBy(*by, "title").agg(F.try_sum("quantity").alias("WQ"))
    cells = (
        streaming.filter(F.col(key).isNotNull())
        .groupBy(*by, "title", key)
        .agg(F.try_sum("quantity").alias("Q"), F.sum("earnings").alias("E"), F.sum("gross_earnings").alias("G"))
        .filter(F.col("Q") >= 100)
    )
    cols = []
    if limit is not None:
        cells = top_k(cells, limit, [F.col("Q").desc(), F.col(key)], [*by, "title"])
        cols.append(F.col("rank").cast("int").alias("rank"))
    out = cells.join(whole, [*by, "title"])
    return out.select(
        *by,
        "title",
        *cols,
        F.col(key).alias(_RENAMES.get(key, key)),
        F.col("Q").alias("streams"),
        round_money("E").alias("earnings"),
        round_even(stream_rate("G", "Q"), 4).alias("per_stream"),
        F.when(F.col("WQ") > 0, round_even(F.lit(100.0) * as_double("Q") / as_double("WQ"), 1)).otherwise(0.0).alias(
            "pct_of_streams"
        ),
    )


def song_rate_by_platform(prepared: DataFrame, by: Sequence[str] = CATALOG, top_n: int = 10) -> DataFrame:
    """Per-store streaming detail of each rate-driver song."""
    return _song_detail(prepared, "store", by, top_n, None)


def song_rate_by_country(prepared: DataFrame, by: Sequence[str] = CATALOG, top_n: int = 10) -> DataFrame:
    """Per-country streaming detail of each rate-driver song, top 15 countries by units."""
    return _song_detail(prepared, "country", by, top_n, 15)


def matrix_cells(
    prepared: DataFrame, by: Sequence[str] = CATALOG, top_platforms: int = 5, top_countries: int = 10
) -> DataFrame:
    """Streaming cells of the leading stores and countries with at least 1000 units (unfiltered by earnings)."""
    streaming = _streaming(prepared)

    def leaders(key: str, k: int) -> DataFrame:
        per = streaming.filter(F.col(key).isNotNull()).groupBy(*by, key).agg(F.try_sum("quantity").alias("kq"))
        return top_k(per, k, [F.col("kq").desc(), F.col(key)], by).select(*by, key)

    cells = (
        streaming.join(leaders("store", top_platforms), [*by, "store"], "left_semi")
        .join(leaders("country", top_countries), [*by, "country"], "left_semi")
        .groupBy(*by, "store", "country")
        .agg(F.try_sum("quantity").alias("Q"), F.sum("earnings").alias("E"), F.sum("gross_earnings").alias("G"))
    )
    return cells.filter(F.col("Q") >= 1000)


def platform_country_matrix(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Streaming rate of each leading store and leading country pairing with enough volume."""
    cells = matrix_cells(prepared, by).withColumn("rate", round_even(as_double("G") / as_double("Q"), 4))
    kept = cells.filter((F.col("E") >= 50) & (F.col("rate") >= 0.0001))
    return kept.select(
        *by,
        F.col("store").alias("platform"),
        "country",
        F.col("Q").alias("streams"),
        round_money("E").alias("earnings"),
        F.col("rate").alias("per_stream"),
    )


def platform_country_extremes(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """The five best and five worst pairings by streaming rate."""
    cells = platform_country_matrix(prepared, by)
    best = top_k(cells, 5, [F.col("per_stream").desc(), F.col("platform"), F.col("country")], by).withColumn(
        "side", F.lit("best")
    )
    worst = top_k(cells, 5, [F.col("per_stream").asc(), F.col("platform"), F.col("country")], by).withColumn(
        "side", F.lit("worst")
    )
    return best.unionByName(worst).select(
        *by, "side", F.col("rank").cast("int").alias("rank"), "platform", "country", "streams", "earnings", "per_stream"
    )

