"""Deal documents into shards that all hold the same mixture of sources.

Documents are shuffled within their source by a seeded hash; a document's
fractional rank is its place in that order divided by the source's size. Sorting
all documents by fractional rank interleaves the sources in proportion, and
cutting the sorted corpus into equal runs gives the shards.

Ranks are counted in two steps so that no task sorts a whole source: hash buckets
are counted and their running totals give every bucket's first rank, then rows are
numbered inside their bucket only. The global order is numbered the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.llm.tables import written
from tunetally.sources.tables import read_table

ROWS_PER_BUCKET = 64
MOST_BUCKETS = 1 << 16


def _numbered(rows: DataFrame, groups: list[str], bucket: str, order: list[str | Column], name: str) -> DataFrame:
    """Number rows from 0 within ``groups`` by ``bucket``, then ``order``."""
    counts = rows.groupBy(*groups, bucket).agg(F.count("*").alias("rows"))
    running = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    firsts = written(counts.withColumn("first", F.sum("rows").over(running) - F.col("rows")).drop("rows"), f"{name}-firsts")
    inside = rows.withColumn(name, F.row_number().over(Window.partitionBy(*groups, bucket).orderBy(*order)) - 1)
    matches = F.lit(True)
    for key in [*groups, bucket]:
        matches &= inside[key].eqNullSafe(firsts[key])
    return inside.join(firsts, matches).select(*[inside[c] for c in rows.columns], (inside[name] + firsts["first"]).alias(name))


def stratified_shards(docs: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """Shard and slot of every row of ``docs`` (columns ``doc_id``, ``text``, ``source``).

    Returns ``doc_id, source, size, text_crc32, shard, slot``: the text's UTF-8 bytes
    plus 1, its CRC-32, the shard (0 to ``shards - 1``) and the gapless place in it.
    Shards differ by at most one row, and a source's rows are spread over them as
    evenly as its size allows. A null text counts as empty, a null source is a
    source of its own, and repeated rows are dealt like any others. Other columns
    are ignored; an empty table gives an empty result.
    """
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = written(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
        ),
        "shard-rows",
    )
    total = rows.count()
    buckets = max(1, min(MOST_BUCKETS, total // ROWS_PER_BUCKET))
    drawn = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    drawn = drawn.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    ranked = _numbered(drawn, ["source"], "bucket", ["draw", "doc_id", "text_crc32"], "rank").drop("bucket")
    source_sizes = written(rows.groupBy("source").agg(F.count("*").alias("source_rows")), "source-rows")
    joined = ranked.join(source_sizes, ranked["source"].eqNullSafe(source_sizes["source"])).select(ranked["*"], "source_rows")
    placed = joined.withColumn("fraction", (F.col("rank") + 0.5) / F.col("source_rows"))
    placed = written(placed.withColumn("stretch", F.floor(F.col("fraction") * buckets)).drop("source_rows"), "placed-rows")
    ordered = _numbered(placed, [], "stretch", ["fraction", F.xxhash64(F.lit(seed), "source"), "source", "rank"], "position")
    # Shard k starts at position ceil(k * total / shards), so sizes differ by one at most.
    shard = F.expr(f"cast(position * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", "shard", (F.col("position") - first).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards with equal row counts and equal mixtures of sources."""
    dealt = stratified_shards(read_table(spark, tables_dir, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
