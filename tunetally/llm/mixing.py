"""Mix sources of a corpus to target weights with hash thresholds.

Every document has a random but fixed place in [0, 2**24) from a hash. A source
takes each document a whole number of times, and once more those whose place lies
below the source's threshold. Thresholds come from sums of words by source and
hash bucket: the first sum finds the bucket in which the budget ends, the second
refines only that bucket. Nothing is sorted, and a source of any size is spread
over all tasks. A smaller budget always keeps a subset of what a larger one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.llm.tables import written
from tunetally.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Share the total size among sources by weight, at most ``most`` times a source's own size.

    ``sizes`` has ``source, source_size``; weights go to the sources in code-point
    order, null last, and repeat. What a capped source leaves is shared again by
    weight: with the common level L, a source gets min(weight * L, most * size).
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    ratio = Window.orderBy("cap_level", F.col("source").isNull(), "source")
    total = Window.partitionBy()
    listed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(in_order) - 1) % len(weights) + 1))
    listed = listed.withColumn("cap", F.col("source_size") * F.lit(float(most))).withColumn("cap_level", F.col("cap") / F.col("weight"))
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    # The level if exactly the sources before this one were capped. It rises while
    # capped sources are passed and falls after them, so the highest is the common one.
    level = (F.sum("source_size").over(total) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levelled = listed.withColumn("level", level).withColumn("level", F.max("level").over(total))
    return levelled.select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def _ends_in(cells: DataFrame, bucket: str, budget: str) -> DataFrame:
    """Per source, the bucket in which the running sum of words passes the budget, and the sum before it."""
    running = Window.partitionBy("source").orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    passed = cells.withColumn("through", F.sum("words").over(running)).filter(F.col("through") > F.col(budget))
    return passed.groupBy("source").agg(F.min(bucket).alias(bucket), F.min(F.col("through") - F.col("words")).alias("before"))


def _place(doc_id: Column, text: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(BUCKETS * BUCKETS))


def _copies() -> Column:
    """Copies of a row from its place and its source's row of the plan."""
    return F.col("whole") + (F.col("place") < F.col("threshold")).cast("int")


def _sizes_and_plan(docs: DataFrame, weights: Sequence[float], most: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Place and size of every row, and one row per source: size, target, whole copies, threshold."""
    text = F.col("text").cast("string")
    sized = written(
        docs.select(
            F.col("doc_id"),
            F.col("source").cast("string").alias("source"),
            _place(F.col("doc_id"), text, seed).alias("place"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    coarse = F.floor(F.col("place") / BUCKETS)
    cells = written(sized.groupBy("source", coarse.alias("bucket")).agg(F.sum("size").alias("words")), "size-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    times = F.col("target") / F.col("source_size")
    whole = F.when(F.col("source_size") > 0, F.floor(times + 1e-12)).otherwise(0)
    budgets = written(
        targets.withColumn("whole", whole.cast("int")).withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))),
        "source-budgets",
    )
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    budgeted = cells.join(budgets, same(cells, budgets)).select(cells["*"], "budget")
    edge = written(_ends_in(budgeted, "bucket", "budget"), "edge-buckets")
    inside = sized.join(edge, same(sized, edge) & (coarse == edge["bucket"])).select(sized["source"], "place", "size", "before")
    fine = inside.groupBy("source", "place").agg(F.sum("size").alias("words"), F.min("before").alias("before"))
    fine = fine.join(budgets, same(fine, budgets)).select(fine["*"], (F.col("budget") - F.col("before")).alias("rest"))
    running = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # The place at which the sum crosses the budget is taken if that comes nearer to it.
    crossing = fine.withColumn("through", F.sum("words").over(running)).filter("through > rest")
    threshold = crossing.groupBy("source").agg(F.min(F.struct("place", "through", "words", "rest")).alias("at"))
    nearer = F.col("at.through") - F.col("at.rest") < F.col("at.rest") - (F.col("at.through") - F.col("at.words"))
    threshold = threshold.select("source", (F.col("at.place") + nearer.cast("int")).alias("threshold"))
    plan = budgets.join(threshold, same(budgets, threshold), "left").select(budgets["*"], "threshold")
    # No budget beyond the whole copies: nobody is taken once more, empty texts neither.
    once_more = F.when(F.col("budget") > 0, F.coalesce("threshold", F.lit(BUCKETS * BUCKETS))).otherwise(0)
    return sized, written(plan.withColumn("threshold", once_more), "mix-plan")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 1) -> DataFrame:
    """How often the mix takes each row of ``docs`` (columns ``doc_id``, ``text``, ``source``).

    Returns ``doc_id, source, size, source_size, target, copies, taken``: words of
    the text, of its source, the source's target, how many copies the mix holds and
    their words. A null or empty text has size 0. Rows equal in id and text get the
    same number of copies. A null source is a source of its own. A source's taken
    words miss its target by at most about the words of one hash place (a 2**24th
    of the source, or one document). Other columns are ignored; an empty table
    gives an empty result.
    """
    sized, plan = _sizes_and_plan(docs, weights, most, seed)
    return sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        "doc_id", sized["source"], "size", "source_size", "target", _copies().alias("copies"), (_copies() * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 1) -> DataFrame:
    """The mixed corpus itself: every row of ``docs``, all its columns, as often as the mix takes it."""
    _, plan = _sizes_and_plan(docs, weights, most, seed)
    plan = plan.select(F.col("source").alias("plan_source"), "whole", "threshold")
    whole_row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    placed = whole_row.withColumn("place", _place(F.col("doc.doc_id"), F.col("doc.text").cast("string"), seed))
    taken = placed.join(plan, F.col("doc.source").cast("string").eqNullSafe(F.col("plan_source"))).withColumn("copies", _copies())
    return taken.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents with source weights 5, 2, 1 and at most three copies of a document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
