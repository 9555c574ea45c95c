"""Release analysis: per-release and per-type reports and release-strategy advice.

Release attributes (type, name, track count) are constant per release code,
so reports group by them directly instead of joining the release dimension
again.  Reports that apply only to catalogs with release data are restricted
with a semi join against the (small, per-catalog) set of such catalogs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally import CATALOG
from tunetally.functions.columns import as_double, round_even, round_money, stream_rate, sum_if, zero_if_null
from tunetally.operators.prepare import RELEASE_TYPES, release_catalogs
from tunetally.operators.reports import distinct_counts, top_k

def _streaming() -> Column:
    """True on streaming lines."""
    return F.col("is_streaming")


# Order in which equal rates are resolved: the earlier type wins.
def _type_order() -> Column:
    return F.when(F.col("release_type") == "Single", 0).when(F.col("release_type") == "EP", 1).otherwise(2)


def _with_release_data(df: DataFrame, prepared: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.join(release_catalogs(prepared, by), list(by), "left_semi")


def release_breakdown(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Units and earnings per release with its name, type and track count."""
    g = prepared.filter(F.col("upc").isNotNull()).groupBy(*by, "upc", "release_name", "release_type", "track_count").agg(
        F.try_sum("quantity").alias("streams"), F.sum("earnings").alias("E")
    )
    return g.select(*by, "upc", "release_name", "release_type", "track_count", "streams", round_money("E").alias("earnings"))


def cross_released_songs(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Titles on more than one release code."""
    g = (
        prepared.filter(F.col("upc").isNotNull() & F.col("title").isNotNull())
        .groupBy(*by, "title")
        .agg(F.count_distinct("upc").alias("release_count"))
    )
    return g.filter(F.col("release_count") > 1)


def release_type_summary(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Units, earnings, release and track counts, shares and rate per release type."""
    g = prepared.groupBy(*by, "release_type").agg(
        F.try_sum("quantity").alias("Q"),
        F.sum("earnings").alias("E"),
        sum_if(_streaming(), "quantity").alias("SQ"),
        sum_if(_streaming(), "gross_earnings").alias("SG"),
    )
    counts = distinct_counts(prepared, {"release_count": "upc", "track_count": "title"}, [*by, "release_type"])
    g = g.join(counts, [*by, "release_type"], "left").withColumns(
        {"release_count": zero_if_null("release_count"), "track_count": zero_if_null("track_count")}
    )
    totals = prepared.groupBy(*by).agg(F.sum("earnings").alias("TE"), F.try_sum("quantity").alias("TQ"))
    out = _with_release_data(g, prepared, by).join(totals, list(by))
    e = F.bround("E", 2)
    te, tq = as_double("TE"), as_double("TQ")
    return out.select(
        *by,
        "release_type",
        F.col("Q").alias("streams"),
        as_double(e).alias("earnings"),
        "release_count",
        "track_count",
        F.when(te > 0.0, round_even(F.lit(100.0) * as_double(e) / te, 1)).otherwise(0.0).alias("pct_of_earnings"),
        F.when(tq > 0.0, round_even(F.lit(100.0) * as_double("Q") / tq, 1)).otherwise(0.0).alias("pct_of_streams"),
        round_even(stream_rate("SG", "SQ"), 4).alias("per_stream"),
    )


def release_type_monthly_trend(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Monthly units, earnings, song count and streaming rate per release type."""
    g = prepared.filter(F.col("month").isNotNull()).groupBy(*by, "month", "release_type").agg(
        F.try_sum("quantity").alias("streams"),
        F.sum("earnings").alias("E"),
        F.count_distinct("title").alias("song_count"),
        sum_if(_streaming(), "quantity").alias("SQ"),
        sum_if(_streaming(), "gross_earnings").alias("SG"),
    )
    return _with_release_data(g, prepared, by).select(
        *by,
        "month",
        "release_type",
        "streams",
        round_money("E").alias("earnings"),
        "song_count",
        round_money(zero_if_null("SG", "decimal(38,10)")).alias("gross_earnings"),
        round_even(stream_rate("SG", "SQ"), 4).alias("per_stream"),
    )


def release_type_performance(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Streaming performance of singles, EPs and albums."""
    streaming = prepared.filter(_streaming())
    g = streaming.filter(F.col("release_type").isin(RELEASE_TYPES)).groupBy(*by, "release_type").agg(
        F.count_distinct("upc").alias("count"),
        F.try_sum("quantity").alias("Q"),
        F.sum("earnings").alias("E"),
        F.sum("gross_earnings").alias("G"),
    )
    totals = streaming.groupBy(*by).agg(F.sum("earnings").alias("TE"))
    te = as_double("TE")
    return g.join(totals, list(by)).select(
        *by,
        "release_type",
        "count",
        F.col("Q").alias("total_streams"),
        round_money("E").alias("total_earnings"),
        F.when(F.col("Q") > 0, round_even(as_double("G") / as_double("Q"), 4)).otherwise(0.0).alias("per_stream"),
        F.when(te > 0.0, round_even(F.lit(100.0) * as_double("E") / te, 1)).otherwise(0.0).alias("pct_of_catalog_earnings"),
    )


def release_type_rate_gap(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Best and worst paying release types and the gap between them."""
    perf = release_type_performance(prepared, by).filter(F.col("per_stream") > 0).withColumn("o", _type_order())
    g = perf.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.min_by("release_type", F.struct((-F.col("per_stream")).alias("r"), F.col("o"))).alias("best"),
        F.min_by("release_type", F.struct(F.col("per_stream").alias("r"), F.col("o"))).alias("worst"),
        F.max("per_stream").alias("hi"),
        F.min("per_stream").alias("lo"),
    )
    out = release_catalogs(prepared, by).join(g, list(by), "left")
    ok = F.coalesce(F.col("n"), F.lit(0)) >= 2
    return out.select(
        *by,
        F.when(ok, F.col("best")).alias("best_type"),
        F.when(ok, F.col("worst")).alias("worst_type"),
        F.when(ok, round_even(F.lit(100.0) * (F.col("hi") / F.col("lo") - F.lit(1.0)), 0)).alias("gap_pct"),
    )


def _capture_verdict(capture: Column) -> Column:
    return (
        F.when(capture > 75, "single_dominates")
        .when(capture > 50, "single_leads")
        .when(capture > 0, "album_leads")
        .otherwise("album_only")
    )


def cross_release_performance(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Songs out both as singles and on longer releases: single against album versions."""
    single = F.col("release_type") == "Single"
    longer = F.col("release_type").isin("Album", "EP")
    g = (
        prepared.filter(_streaming() & F.col("title").isNotNull())
        .groupBy(*by, "title")
        .agg(
            F.count_distinct("release_type").alias("types"),
            F.try_sum("quantity").alias("Q"),
            zero_if_null(sum_if(single, "quantity")).alias("sq"),
            zero_if_null(sum_if(single, "earnings"), "decimal(38,10)").alias("se"),
            sum_if(single, "gross_earnings").alias("sg"),
            zero_if_null(sum_if(longer, "quantity")).alias("aq"),
            zero_if_null(sum_if(longer, "earnings"), "decimal(38,10)").alias("ae"),
            sum_if(longer, "gross_earnings").alias("ag"),
        )
        .filter((F.col("types") >= 2) & (F.col("Q") >= 1000))
    )
    capture = round_even(F.lit(100.0) * as_double("sq") / as_double("Q"), 0)
    return g.select(
        *by,
        "title",
        F.col("sq").alias("single_streams"),
        round_money("se").alias("single_earnings"),
        round_even(stream_rate("sg", "sq"), 4).alias("single_per_stream"),
        F.col("aq").alias("album_streams"),
        round_money("ae").alias("album_earnings"),
        round_even(stream_rate("ag", "aq"), 4).alias("album_per_stream"),
        capture.alias("single_capture_pct"),
        _capture_verdict(capture).alias("verdict"),
    )


def single_capture_summary(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Mean share of streams singles capture across cross-released songs."""
    cross = cross_release_performance(prepared, by).filter(F.col("single_streams") > 0)
    g = cross.groupBy(*by).agg(F.count("*").alias("songs"), F.avg("single_capture_pct").alias("avg"))
    out = release_catalogs(prepared, by).join(g, list(by), "left")
    return out.select(
        *by,
        zero_if_null("songs").alias("songs"),
        F.coalesce(round_even("avg", 0), F.lit(0.0)).alias("avg_single_capture_pct"),
    )


def platform_by_release_type(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Best-earning store per release type with its rate and share of the type's earnings."""
    typed = prepared.filter(_streaming() & F.col("release_type").isin(RELEASE_TYPES))
    totals = typed.groupBy(*by, "release_type").agg(F.sum("earnings").alias("TE"))
    stores = (
        typed.filter(F.col("store").isNotNull())
        .groupBy(*by, "release_type", "store")
        .agg(F.try_sum("quantity").alias("Q"), F.sum("earnings").alias("E"), F.sum("gross_earnings").alias("G"))
        .filter(F.col("Q") >= 1000)
    )
    best = top_k(stores, 1, [F.col("E").desc(), F.col("store")], [*by, "release_type"])
    te = as_double("TE")
    return best.join(totals, [*by, "release_type"]).select(
        *by,
        "release_type",
        F.col("store").alias("top_platform"),
        round_even(stream_rate("G", "Q"), 4).alias("per_stream"),
        F.when(te > 0.0, round_even(F.lit(100.0) * as_double("E") / te, 1)).otherwise(0.0).alias("pct_of_type_earnings"),
    )


def release_recommendations(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Release-strategy advice from seven fixed rules."""
    perf = release_type_performance(prepared, by)
    pivot = perf.groupBy(*by).agg(
        *[F.max(F.when(F.col("release_type") == t, F.col("per_stream"))).alias(t.lower()) for t in RELEASE_TYPES],
        F.max(F.when(F.col("release_type") == "Album", F.col("pct_of_catalog_earnings"))).alias("album_share"),
    )
    capture = single_capture_summary(prepared, by)
    base = capture.join(pivot, list(by), "left").select(
        *by,
        F.col("avg_single_capture_pct").alias("c"),
        *[F.coalesce(F.col(t.lower()), F.lit(0.0)).alias(t.lower()) for t in RELEASE_TYPES],
        F.coalesce("album_share", F.lit(0.0)).alias("share"),
    )
    s, e, a, share, c = (F.col(x) for x in ("single", "ep", "album", "share", "c"))

    def rule(n: int, cond: Column, priority: str, value: Column | None = None) -> Column:
        v = value if value is not None else F.lit(None).cast("double")
        return F.when(cond, F.struct(F.lit(n).alias("rule"), F.lit(priority).alias("priority"), v.alias("value")))

    rules = F.array(
        rule(1, c > 70, "high"),
        rule(2, (s > a) & (a > 0), "high", round_even(F.lit(100.0) * (s / a - F.lit(1.0)), 0)),
        rule(3, (share > 0) & (share < 30), "medium"),
        rule(4, share >= 30, "medium"),
        rule(5, (e > 0) & (s > 0) & (e > F.lit(0.95) * s), "medium"),
        rule(6, (e > 0) & (s > 0) & (e < F.lit(0.8) * s), "low", round_even(F.lit(100.0) * (F.lit(1.0) - e / s), 0)),
    )
    fired = (
        base.select(*by, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("r"))
        .select(
            *by,
            F.col("r.rule").cast("int").alias("rule"),
            F.col("r.priority").alias("priority"),
            F.lit(None).cast("string").alias("release_type"),
            F.lit(None).cast("string").alias("platform"),
            F.col("r.value").alias("value"),
        )
    )
    affinity = platform_by_release_type(prepared, by).filter(F.col("pct_of_type_earnings") > 40).select(
        *by,
        F.lit(7).alias("rule"),
        F.lit("low").alias("priority"),
        "release_type",
        F.col("top_platform").alias("platform"),
        F.lit(None).cast("double").alias("value"),
    )
    return fired.unionByName(affinity)


# Title words that mark a remix, remaster or other version of a song; matched
# inside the lower-cased title, also inside longer words.
VARIANT_WORDS = ["remix", "remaster", "acoustic", "slowed", "sped up", "live", "instrumental"]


def _is_variant(title: Column) -> Column:
    lowered = F.lower(title)
    cond = F.lit(False)
    for word in VARIANT_WORDS:
        cond = cond | lowered.contains(word)
    return cond


def variant_performance(prepared: DataFrame, by: Sequence[str] = CATALOG, limit: int = 15) -> DataFrame:
    """Earnings of variant versions against their original songs."""
    songs = (
        prepared.filter(F.col("title").isNotNull())
        .groupBy(*by, "title")
        .agg(F.sum("earnings").alias("E"), F.try_sum("quantity").alias("Q"))
        .withColumn("is_variant", _is_variant(F.col("title")))
    )
    base = F.trim(F.substring_index(F.substring_index(F.col("title"), "(", 1), " - ", 1))
    variants = top_k(songs.filter("is_variant"), limit, [F.col("E").desc(), F.col("title")], by).withColumn(
        "base", F.lower(base)
    )
    others = songs.select(
        *[F.col(k).alias(f"o_{k}") for k in by],
        F.col("title").alias("o_title"),
        F.lower(F.col("title")).alias("o_lower"),
        F.col("E").alias("o_E"),
        F.col("is_variant").alias("o_variant"),
    )
    same_catalog = F.lit(True)
    for k in by:
        same_catalog = same_catalog & (variants[k] == others[f"o_{k}"])
    exact = others["o_lower"] == variants["base"]
    prefix = others["o_lower"].startswith(variants["base"]) & ~others["o_variant"]
    matched = variants.join(others, same_catalog & (exact | prefix), "left")
    preference = F.struct(F.when(exact, 0).otherwise(1).alias("p"), F.col("o_title"))
    best = matched.groupBy(*by, "rank", "title", "E", "Q").agg(
        F.min_by(F.struct("o_title", "o_E"), preference).alias("o")
    )
    oe = F.col("o.o_E")
    return best.select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        F.col("title").alias("variant_title"),
        round_money("E").alias("earnings"),
        F.col("Q").alias("streams"),
        F.col("o.o_title").alias("original_title"),
        round_money(oe).alias("original_earnings"),
        F.when(F.col("o.o_title").isNull(), F.lit(None).cast("double"))
        .when(as_double(oe) > 0.0, round_even(F.lit(100.0) * as_double("E") / as_double(oe), 1))
        .otherwise(0.0)
        .alias("variant_pct_of_original"),
    )


def release_type_yearly_trend(prepared: DataFrame, by: Sequence[str] = CATALOG) -> DataFrame:
    """Earnings and release count per sale year and release type."""
    g = prepared.filter(F.col("year").isNotNull()).groupBy(*by, "year", "release_type").agg(
        F.sum("earnings").alias("E"), F.count_distinct("upc").alias("release_count")
    )
    return _with_release_data(g, prepared, by).select(
        *by, "year", "release_type", round_money("E").alias("earnings"), "release_count"
    )

