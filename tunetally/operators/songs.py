"""Titles that are one song: equal but for case, spaces and Unicode form, or with a shared recording code.

Titles are nodes. Every recording code and every normalised title links its titles to the
smallest of them, never to each other, so the links grow with the titles. Songs are the
connected parts: links are pulled towards the smallest title until every part is a star.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tunetally.functions.columns import MONEY, parse_money
from tunetally.sources.tables import stored

NO_CODE = ["", "nan"]


@pandas_udf(T.StringType())
def normal_title(titles: pd.Series) -> pd.Series:
    """Titles composed, lower-cased and with single spaces between words."""
    return titles.map(lambda title: " ".join(unicodedata.normalize("NFC", title).lower().split()))


def _links(titles: DataFrame, codes: DataFrame) -> DataFrame:
    """``account_id, title, other``: each title with the smallest one that has a code or a normalised form in common."""
    names = titles.select("account_id", "title", F.concat(F.lit("title "), normal_title("title")).alias("mark"))
    marks = names.unionByName(codes.select("account_id", "title", F.concat(F.lit("code "), "isrc").alias("mark")))
    first = marks.groupBy("account_id", "mark").agg(F.min("title").alias("other"), F.count("*").alias("n")).filter("n > 1")
    return marks.join(first, ["account_id", "mark"]).filter("title <> other").select("account_id", "title", "other").distinct()


def _pulled(links: DataFrame) -> DataFrame:
    """Every title linked with the smallest title beside it, itself included, in place of its own links."""
    smallest = links.groupBy("account_id", "title").agg(F.min("other").alias("low"))
    return links.join(smallest, ["account_id", "title"]).withColumn("low", F.least("title", "low"))


def _round(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each title on its smallest neighbour, then the smaller ones."""
    turned = links.select("account_id", F.col("other").alias("title"), F.col("title").alias("other"))
    larger = _pulled(links.unionByName(turned)).filter("other > title").select("account_id", F.col("other").alias("title"), F.col("low").alias("other"))
    smaller = _pulled(larger.distinct()).select("account_id", F.explode(F.array("title", "other")).alias("title"), F.col("low").alias("other"))
    return smaller.filter("title <> other").distinct()


def connected_titles(links: DataFrame) -> DataFrame:
    """``account_id, title, other``: the smallest title reachable from each linked title, for chains of any length.

    The rounds needed grow with the logarithm of the longest chain. A title with very
    many links is an ordinary skewed join key, never one group in one task.
    """
    links = stored(links, "title-links")
    while True:
        # Done if no title hangs on two others and none that others hang on hangs itself.
        hanging = links.groupBy("account_id", "title").agg(F.count("*").alias("n"))
        holding = links.select("account_id", F.col("other").alias("title")).distinct()
        if hanging.filter("n > 1").isEmpty() and hanging.join(holding, ["account_id", "title"], "left_semi").isEmpty():
            return links
        links = stored(_round(links), "title-links")


def resolve_songs(lines: DataFrame) -> DataFrame:
    """One row per account and exact title with the song it belongs to.

    Returns ``account_id, title, earnings, song_title, title_count, song_earnings``. The
    song is named by its title with the largest earnings. Lines without a title are left
    out; blank recording codes and ``nan`` link nothing.
    """
    named = lines.filter(F.col("title").isNotNull())
    titles = stored(named.groupBy("account_id", "title").agg(F.sum(parse_money("earnings_usd")).cast(MONEY).alias("earnings")), "titles")
    codes = named.filter(~F.trim("isrc").isin(NO_CODE)).select("account_id", "title", "isrc").distinct()
    roots = connected_titles(_links(titles, codes)).withColumnRenamed("other", "root")
    rooted = titles.join(roots, ["account_id", "title"], "left").withColumn("root", F.coalesce("root", "title"))
    songs = rooted.groupBy("account_id", "root").agg(
        F.min(F.struct((-F.col("earnings")).alias("less"), "title")).alias("best"), F.count("*").alias("title_count"), F.sum("earnings").cast(MONEY).alias("song_earnings")
    )
    return rooted.join(songs, ["account_id", "root"]).select("account_id", "title", "earnings", F.col("best.title").alias("song_title"), "title_count", "song_earnings")
