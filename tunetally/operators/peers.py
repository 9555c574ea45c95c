"""What an account is paid per stream at each store, beside what all other accounts are paid there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetally.functions.columns import as_double

MIN_STREAMS = 1000
# Rates are ranked inside steps of this width, so no task sorts all accounts of a store.
RATE_STEP = 1e-5


def _ranked(rates: DataFrame) -> DataFrame:
    """Accounts of a store by rate: ``position`` from 0, ``lower`` (accounts paid strictly less) and ``accounts``."""
    stepped = rates.withColumn("step", F.floor(F.col("per_stream") / RATE_STEP))
    counts = stepped.groupBy("platform", "step").agg(F.count("*").alias("n"))
    store = Window.partitionBy("platform")
    before = F.sum("n").over(store.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    steps = counts.select("platform", "step", before.alias("before"), F.sum("n").over(store).alias("accounts"))
    inside = Window.partitionBy("platform", "step").orderBy("per_stream")
    places = {"position": F.row_number().over(inside) - 1, "lower": F.rank().over(inside) - 1}
    ranked = stepped.withColumns(places).join(steps, ["platform", "step"])
    return ranked.withColumns({name: F.col(name) + F.col("before") for name in places}).drop("step", "before")


def peer_rate_benchmark(prepared: DataFrame) -> DataFrame:
    """Rate of each account and streaming store with at least 1,000 streams, and how it compares with its peers.

    Peers are the other accounts with as many streams at the store. Their median is
    exact: without the account itself it lies among the three rates in the middle of
    the store's ranking.
    """
    sums = prepared.filter("is_streaming and store is not null").groupBy("account_id", F.col("store").alias("platform"))
    sums = sums.agg(F.try_sum("quantity").alias("streams"), F.sum("gross_earnings").alias("G")).filter(F.col("streams") >= MIN_STREAMS)
    ranked = _ranked(sums.select("account_id", "platform", "streams", (as_double("G") / as_double("streams")).alias("per_stream")))
    first = F.expr("greatest((accounts - 2) div 2, 0)")
    middle = (
        ranked.filter((F.col("position") >= first) & (F.col("position") <= F.expr("(accounts - 1) div 2 + 1")))
        .groupBy("platform")
        .agg(F.min("position").alias("first"), F.array_sort(F.collect_list("per_stream")).alias("rates"))
    )
    # Places count from the first middle rate; the account's own place is passed over.
    without_own = lambda place: F.expr(f"get(rates, cast({place} + if({place} >= position, 1, 0) - first as int))")
    median = (without_own("(accounts - 2) div 2") + without_own("(accounts - 1) div 2")) / 2
    compared = ranked.join(middle, "platform").withColumn("peers", F.col("accounts") - 1)
    compared = compared.withColumn("peer_median", F.when(F.col("peers") > 0, median))
    return compared.select(
        "account_id",
        "platform",
        "streams",
        "per_stream",
        "peers",
        "peer_median",
        F.when(F.col("peer_median") != 0, 100 * (F.col("per_stream") / F.col("peer_median") - 1)).alias("gap_pct"),
        F.when(F.col("peers") > 0, 100 * F.col("lower") / F.col("peers")).alias("peers_below_pct"),
    )
