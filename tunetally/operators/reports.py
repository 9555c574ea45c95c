"""Core reports: overview, trends, breakdowns, concentration, growth, markets.

Each report groups prepared lines once, computing units (Q), net earnings (E)
and gross earnings (G) for all lines and for streaming lines in the same pass.
Windows run only over these aggregates, never over raw lines, and every
top-k is a ``row_number`` filter that Spark turns into a partial group limit
before the shuffle, so a catalog holding a third of all lines still sends
only its k best rows per partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally import CATALOG
from tunetally.functions.columns import (
    as_double,
    pct,
    ratio,
    round_even,
    round_money,
    stream_rate,
    sum_if,
    zero_if_null,
)

def _streaming() -> Column:
    """True on streaming lines."""
    return F.col("is_streaming")


def measures(prepared: DataFrame, keys: Sequence[str], by: Sequence[str] = CATALOG) -> DataFrame:
    """Q, E, G over all lines and SQ, SE, SG over streaming lines, per catalog and keys.

    SQ, SE and SG are null for a group without streaming lines.
    """
    return prepared.groupBy(*by, *keys).agg(
        F.try_sum("quantity").alias("Q"),
        F.sum("earnings").alias("E"),
        F.sum("gross_earnings").alias("G"),
        sum_if(_streaming(), "quantity").alias("SQ"),
        sum_if(_streaming(), "earnings").alias("SE"),
        sum_if(_streaming(), "gross_earnings").alias("SG"),
    )


def catalog_totals(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Per catalog: E and Q over all lines (null keys included)."""
    return prepared.groupBy(*by).agg(F.sum("earnings").alias("TE"), F.try_sum("quantity").alias("TQ"))


def top_k(df: DataFrame, k: int | None, order: Sequence[Column], partition: Sequence[str], name: str = "rank") -> DataFrame:
    """Rank rows within each partition by ``order`` and keep the first ``k``."""
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
    return ranked if k is None else ranked.filter(F.col(name) <= k)


def distinct_counts(prepared: DataFrame, columns: dict[str, str | Column], by: Sequence[str] = CATALOG) -> DataFrame:
    """Exact distinct non-null counts of several columns per catalog.

    One union of (catalog, column, value) rows is de-duplicated with a partial
    aggregate and counted per column, instead of one multi-distinct aggregate
    that expands every line once per column.
    """
    parts = None
    for name, column in columns.items():
        value = F.col(column) if isinstance(column, str) else column
        part = prepared.filter(value.isNotNull()).select(*by, F.lit(name).alias("_dim"), value.cast("string").alias("_v"))
        parts = part if parts is None else parts.unionByName(part)
    values = parts.distinct()
    return values.groupBy(*by).agg(*[F.count_if(F.col("_dim") == name).alias(name) for name in columns])


def overview(prepared: DataFrame, by: Sequence[str] = CATALOG, values: DataFrame | None = None) -> DataFrame:
    """Headline figures per catalog.

    ``values`` holds the titles, stores and countries to count when
    ``prepared`` is summed over them.
    """
    P = ~_streaming()
    agg = prepared.groupBy(*by).agg(
        F.sum("earnings").alias("E"),
        F.try_sum("quantity").alias("Q"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        sum_if(_streaming(), "quantity").alias("SQ"),
        sum_if(_streaming(), "gross_earnings").alias("SG"),
        sum_if(_streaming(), "earnings").alias("SE"),
        sum_if(P, "earnings").alias("PE"),
        sum_if(P, "quantity").alias("PQ"),
    )
    purchase = (
        prepared.filter(P & F.col("store").isNotNull())
        .select(*by, "store")
        .distinct()
        .groupBy(*by)
        .agg(F.array_sort(F.collect_list("store")).alias("non_streaming_platforms"))
    )
    counts = distinct_counts(
        prepared if values is None else values, {"unique_songs": "title", "unique_platforms": "store", "unique_countries": "country"}, by
    )
    out = agg.join(counts, list(by), "left").join(purchase, list(by), "left")
    return out.select(
        *by,
        round_money("E").alias("total_earnings"),
        F.col("Q").alias("total_streams"),
        *[zero_if_null(c).alias(c) for c in ("unique_songs", "unique_platforms", "unique_countries")],
        "first_month",
        "last_month",
        F.when(F.col("SQ") > 0, round_even(as_double("SG") / as_double("SQ"), 4)).otherwise(0.0).alias("avg_per_stream"),
        round_money(zero_if_null("SE", "decimal(38,10)")).alias("streaming_earnings"),
        round_money(zero_if_null("PE", "decimal(38,10)")).alias("download_earnings"),
        zero_if_null("PQ").alias("download_units"),
        F.coalesce("non_streaming_platforms", F.array().cast("array<string>")).alias("non_streaming_platforms"),
    )


def _change_pct(current: Column, previous: Column, *, first: Column, zero_prev: Column) -> Column:
    """r1(100 (current - previous) / previous) with explicit first-row and zero branches."""
    c, p = as_double(current), as_double(previous)
    return (
        F.when(first, F.lit(0.0))
        .when(p == 0.0, zero_prev)
        .otherwise(round_even(F.lit(100.0) * (c - p) / p, 1))
    )


def monthly_trend(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Monthly units, earnings and change from the previous month with sales."""
    m = prepared.filter(F.col("month").isNotNull()).groupBy(*by, "month").agg(
        F.try_sum("quantity").alias("streams"), F.bround(F.sum("earnings"), 2).alias("e")
    )
    prev = F.lag("e").over(Window.partitionBy(*by).orderBy("month"))
    m = m.withColumn("p", prev)
    change = _change_pct(
        F.col("e"), F.col("p"), first=F.col("p").isNull(), zero_prev=F.when(F.col("e") == 0, F.lit(0.0))
    )
    return m.select(*by, "month", "streams", as_double("e").alias("earnings"), change.alias("earnings_change_pct"))


def _leader(prepared: DataFrame, key: str, period: Sequence[str], by: Sequence[str], name: str) -> DataFrame:
    """Per catalog and period: the key value with the largest E, ties to the smallest."""
    per_key = prepared.filter(F.col(key).isNotNull()).groupBy(*by, *period, key).agg(F.sum("earnings").alias("E"))
    return per_key.groupBy(*by, *period).agg(F.min_by(key, F.struct((-F.col("E")).alias("neg"), F.col(key))).alias(name))


def yearly_trend(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Yearly units, earnings, growth, streaming rate, song count, best song and store."""
    dated = prepared.filter(F.col("year").isNotNull())
    y = dated.groupBy(*by, "year").agg(
        F.try_sum("quantity").alias("streams"),
        F.bround(F.sum("earnings"), 2).alias("e"),
        sum_if(_streaming(), "quantity").alias("SQ"),
        sum_if(_streaming(), "gross_earnings").alias("SG"),
        F.count_distinct("title").alias("song_count"),
    )
    y = y.withColumn("p", F.lag("e").over(Window.partitionBy(*by).orderBy("year")))
    songs = _leader(dated, "title", ["year"], by, "top_song")
    stores = _leader(dated, "store", ["year"], by, "top_platform")
    out = y.join(songs, [*by, "year"], "left").join(stores, [*by, "year"], "left")
    change = _change_pct(F.col("e"), F.col("p"), first=F.col("p").isNull(), zero_prev=F.lit(0.0))
    return out.select(
        *by,
        "year",
        "streams",
        as_double("e").alias("earnings"),
        change.alias("yoy_change_pct"),
        round_even(stream_rate("SG", "SQ"), 4).alias("per_stream"),
        "song_count",
        F.coalesce("top_song", F.lit("")).alias("top_song"),
        F.coalesce("top_platform", F.lit("")).alias("top_platform"),
    )


def _breakdown(prepared: DataFrame, key: str, limit: int, by: Sequence[str]) -> DataFrame:
    """Top keys by rounded earnings with units, rate and share of the catalog total."""
    per_key = measures(prepared.filter(F.col(key).isNotNull()), [key], by)
    totals = catalog_totals(prepared, by)
    ranked = top_k(
        per_key.withColumn("e_r2", F.bround("E", 2)),
        limit,
        [F.col("e_r2").desc(), F.col(key).asc()],
        by,
    )
    return ranked.join(totals, list(by), "left")


def song_breakdown(prepared: DataFrame, by: Sequence[str] = CATALOG, limit: int = 20) -> DataFrame:
    """Top songs by earnings with units, streaming rate and share of the catalog's earnings."""
    r = _breakdown(prepared, "title", limit, by)
    return r.select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        "title",
        F.col("Q").alias("streams"),
        as_double("e_r2").alias("earnings"),
        round_even(stream_rate("SG", "SQ", zero_units="null"), 4).alias("per_stream"),
        pct("E", "TE").alias("pct_of_total"),
    )


def platform_breakdown(prepared: DataFrame, by: Sequence[str] = CATALOG, limit: int = 15) -> DataFrame:
    """Top stores by earnings with units, streaming flag, rate and share of total."""
    r = _breakdown(prepared, "store", limit, by)
    streaming = F.col("SQ").isNotNull()
    return r.select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        F.col("store").alias("platform"),
        F.col("Q").alias("streams"),
        as_double("e_r2").alias("earnings"),
        streaming.alias("is_streaming"),
        F.when(streaming, round_even(stream_rate("G", "Q"), 4)).alias("per_stream"),
        pct("E", "TE").alias("pct_of_total"),
    )


def country_breakdown(prepared: DataFrame, by: Sequence[str] = CATALOG, limit: int = 20) -> DataFrame:
    """Top countries by earnings with units, streaming rate and share of total."""
    r = _breakdown(prepared, "country", limit, by)
    return r.select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        "country",
        F.col("Q").alias("streams"),
        as_double("e_r2").alias("earnings"),
        round_even(stream_rate("SG", "SQ", zero_units="null"), 4).alias("per_stream"),
        pct("E", "TE").alias("pct_of_total"),
    )


def concentration(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Shares of the leading songs, stores and countries; songs under one percent.

    One pass sums earnings by song, by store, by country and in all; also lines can be given.
    """
    names = {"song": "title", "platform": "store", "country": "country"}
    sets = [[*by, name] for name in names.values()] + [list(by)]
    dim = F.lit("all")
    for kind, name in names.items():
        dim = F.when(F.grouping(name) == 0, kind).otherwise(dim)
    sums = prepared.groupingSets(sets, *by, *names.values()).agg(dim.alias("dim"), F.sum("earnings").alias("E"))
    sums = sums.select(*by, "dim", F.coalesce(*names.values()).alias("name"), "E").filter("dim = 'all' or name is not null")
    ranked = sums.withColumns(
        {
            "TE": F.max(F.when(F.col("dim") == "all", F.col("E"))).over(Window.partitionBy(*by)),
            "rank": F.row_number().over(Window.partitionBy(*by, "dim").orderBy(F.desc("E"), "name")),
        }
    )

    def share(dim: str, k: int) -> Column:
        return F.sum(F.when((F.col("dim") == dim) & (F.col("rank") <= k), F.col("E")))

    def first(dim: str) -> Column:
        return F.max(F.when((F.col("dim") == dim) & (F.col("rank") == 1), F.col("name")))

    out = ranked.groupBy(*by).agg(
        F.max("TE").alias("TE"),
        F.count_if((F.col("dim") == "song") & (ratio("E", "TE") < 0.01)).alias("underperforming_songs"),
        share("song", 1).alias("s1"),
        share("song", 3).alias("s3"),
        share("song", 10).alias("s10"),
        share("platform", 1).alias("p1"),
        share("platform", 3).alias("p3"),
        share("country", 1).alias("c1"),
        share("country", 5).alias("c5"),
        first("song").alias("song_top1_name"),
        first("platform").alias("platform_top1_name"),
        first("country").alias("country_top1_name"),
    )

    def p(c: str) -> Column:
        return pct(zero_if_null(c, "decimal(38,10)"), "TE")

    return out.select(
        *by,
        p("s1").alias("song_top1_pct"),
        "song_top1_name",
        p("s3").alias("song_top3_pct"),
        p("s10").alias("song_top10_pct"),
        p("p1").alias("platform_top1_pct"),
        "platform_top1_name",
        p("p3").alias("platform_top3_pct"),
        p("c1").alias("country_top1_pct"),
        "country_top1_name",
        p("c5").alias("country_top5_pct"),
        "underperforming_songs",
    )


def latest_month(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    return prepared.groupBy(*by).agg(F.max("sale_month").alias("m"))


def growth_analysis(prepared: DataFrame, by: Sequence[str] = CATALOG, months: int = 3) -> DataFrame:
    """Largest earnings gains and losses between the last n months and the n before."""
    lines = prepared.filter(F.col("title").isNotNull()).join(latest_month(prepared, by), list(by))
    sm = F.col("sale_month")
    recent = (sm > F.add_months("m", -months)) & (sm <= F.col("m"))
    previous = (sm > F.add_months("m", -2 * months)) & (sm <= F.add_months("m", -months))
    per = lines.groupBy(*by, "title").agg(
        zero_if_null(sum_if(recent, "earnings"), "decimal(38,10)").alias("recent"),
        zero_if_null(sum_if(previous, "earnings"), "decimal(38,10)").alias("previous"),
        zero_if_null(sum_if(recent & _streaming(), "quantity")).alias("recent_streams"),
    )
    per = per.filter(F.col("recent_streams") >= 1000).withColumn("change", F.col("recent") - F.col("previous"))
    direction = F.when(F.col("change") > 0, "growing").otherwise("declining")
    moved = per.filter("change <> 0").withColumn("direction", direction)
    both = top_k(moved, 5, [F.abs("change").desc(), F.col("title")], [*by, "direction"])
    prev_d = as_double("previous")
    return both.select(
        *by,
        "direction",
        F.col("rank").cast("int").alias("rank"),
        "title",
        round_money("change").alias("change"),
        F.when(prev_d != 0.0, round_even(F.lit(100.0) * (as_double("recent") / prev_d - F.lit(1.0)), 1)).alias(
            "change_pct"
        ),
    )


def platform_song_matrix(prepared: DataFrame, by: Sequence[str] = CATALOG, top_songs: int = 5) -> DataFrame:
    """The best-earning stores of each catalog's top songs."""
    songs = top_k(
        prepared.filter(F.col("title").isNotNull()).groupBy(*by, "title").agg(F.sum("earnings").alias("TE")),
        top_songs,
        [F.col("TE").desc(), F.col("title")],
        by,
        "song_rank",
    )
    cells = (
        prepared.filter(F.col("store").isNotNull())
        .join(songs.select(*by, "title", "song_rank"), [*by, "title"], "left_semi")
        .groupBy(*by, "title", "store")
        .agg(
            F.sum("earnings").alias("E"),
            F.sum("gross_earnings").alias("G"),
            F.try_sum("quantity").alias("Q"),
            F.bool_and("is_streaming").alias("streaming"),
        )
    )
    cells = cells.withColumn("ST", F.sum("E").over(Window.partitionBy(*by, "title")))
    ranked = top_k(cells, 5, [F.col("E").desc(), F.col("store")], [*by, "title"], "store_rank")
    out = ranked.join(songs.select(*by, "title", "song_rank"), [*by, "title"])
    return out.select(
        *by,
        F.col("song_rank").cast("int").alias("song_rank"),
        "title",
        F.col("store_rank").cast("int").alias("store_rank"),
        F.col("store").alias("platform"),
        round_money("E").alias("earnings"),
        F.when(F.col("streaming"), round_even(stream_rate("G", "Q"), 4)).alias("per_stream"),
        pct("E", "ST").alias("pct_of_song_total"),
    )


def _markets(prepared: DataFrame, by: Sequence[str], min_streams: int, ascending: bool) -> DataFrame:
    per = (
        prepared.filter(_streaming() & F.col("country").isNotNull())
        .groupBy(*by, "country")
        .agg(F.try_sum("quantity").alias("Q"), F.sum("earnings").alias("E"), F.sum("gross_earnings").alias("G"))
        .filter(F.col("Q") > min_streams)
        .withColumn("rate", as_double("G") / as_double("Q"))
    )
    order = F.col("rate").asc() if ascending else F.col("rate").desc()
    ranked = top_k(per, 5, [order, F.col("country")], by)
    return ranked.select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        "country",
        round_even("rate", 4).alias("per_stream"),
        round_money("E").alias("earnings"),
        F.col("Q").alias("streams"),
    )


def high_value_markets(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Countries with the highest streaming rate among those above ten thousand streams."""
    return _markets(prepared, by, 10000, ascending=False)


def high_volume_low_value_markets(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Countries with the lowest streaming rate among those above one hundred thousand streams."""
    return _markets(prepared, by, 100000, ascending=True)


def catalog_excluding_top_song(prepared: DataFrame, by: Sequence[str] = CATALOG, limit: int = 10) -> DataFrame:
    """Earnings without the top song and all its versions, and the songs that lead then."""
    songs = measures(prepared.filter(F.col("title").isNotNull()), ["title"], by)
    top = songs.groupBy(*by).agg(F.min_by("title", F.struct((-F.col("E")).alias("neg"), F.col("title"))).alias("top"))
    base = F.trim(F.substring_index(F.col("top"), "(", 1))
    top = top.select(*by, F.col("top").alias("excluded_song"), F.when(base == "", F.col("top")).otherwise(base).alias("excluded_pattern"))
    lowered = F.lower(F.col("excluded_pattern"))
    excluded = F.coalesce(F.lower(F.col("title")).contains(lowered), F.lit(False))
    remaining = (
        prepared.join(top, list(by))
        .filter(~excluded)
        .groupBy(*by)
        .agg(F.sum("earnings").alias("R"))
    )
    kept = songs.join(top, list(by)).filter(~excluded)
    ranked = top_k(kept, limit, [F.col("E").desc(), F.col("title")], by)
    ranked = ranked.select(*by, "rank", "title", "Q", "E", "SQ", "SG")
    out = top.join(remaining, list(by), "left").join(ranked, list(by), "inner")
    return out.select(
        *by,
        "excluded_song",
        "excluded_pattern",
        round_money(zero_if_null("R", "decimal(38,10)")).alias("remaining_earnings"),
        F.col("rank").cast("int").alias("rank"),
        "title",
        F.col("Q").alias("streams"),
        round_money("E").alias("earnings"),
        round_even(stream_rate("SG", "SQ", zero_units="null"), 4).alias("per_stream"),
    )


def ownership_summary(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Fully and partly owned songs and earnings, gross earnings and partners' share."""
    full = F.col("team_percentage") >= 100.0
    agg = prepared.groupBy(*by).agg(
        F.bool_or("has_share_column").alias("has_share"),
        zero_if_null(sum_if(full, "earnings"), "decimal(38,10)").alias("FE"),
        zero_if_null(sum_if(~full, "earnings"), "decimal(38,10)").alias("PE"),
        F.sum("gross_earnings").alias("G"),
        F.sum("earnings").alias("E"),
    )
    songs = distinct_counts(
        prepared, {"full_songs": F.when(full, F.col("title")), "partial_songs": F.when(~full, F.col("title"))}, by
    )
    g = as_double("G")
    return agg.filter("has_share").join(songs, list(by), "left").select(
        *by,
        zero_if_null("full_songs").alias("full_songs"),
        round_money("FE").alias("full_earnings"),
        zero_if_null("partial_songs").alias("partial_songs"),
        round_money("PE").alias("partial_earnings"),
        round_money("G").alias("gross_earnings"),
        round_money("E").alias("net_earnings"),
        round_money(F.col("G") - F.col("E")).alias("partner_share"),
        F.when(g > 0.0, round_even(F.lit(100.0) * as_double("E") / g, 1)).otherwise(100.0).alias("effective_ownership_pct"),
    )
