"""Exact deduplication of texts that keep arriving, as a stream with state on disk.

The stream reads new files only. Its state, one entry for each distinct text, is kept
in RocksDB and never expires: the digest of the text, the row that stays, where that
row's text lies (file and row) and how many rows share the text. A digest alone proves
nothing, so every row that hits an entry is compared with the full text found there.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm.tables import written
from tunetally.session import scratch_path

# State on disk, with changes alone written at each batch and no space reserved ahead for many small parts.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _located(rows: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``row`` (id, file, position in it), ``digest`` and ``text`` of every row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"))
    return rows.select(place.alias("row"), digest(text).alias("digest"), text.alias("text"))


def _follow(spark: SparkSession, path: str, state_dir: str, digest: Callable[[Column], Column], files_per_batch: int | None) -> None:
    """Take all files of ``path`` that the state has not seen and store each batch's changed entries."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream needs a folder or a pattern; this pattern matches the path alone.
    rows = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    entries = _located(rows, digest).groupBy("digest").agg(F.max("row").alias("stays"), F.count("*").alias("copies"))

    def store(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(state_dir, "entries", f"batch={number}"))

    before = {name: spark.conf.get(name, None) for name in _STATE}
    for name, value in _STATE.items():
        spark.conf.set(name, value)
    try:
        writer = entries.writeStream.outputMode("update").foreachBatch(store).trigger(availableNow=True)
        query = writer.option("checkpointLocation", os.path.join(state_dir, "checkpoint")).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def exact_copies(
    spark: SparkSession, path: str, state_dir: str, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None
) -> DataFrame:
    """Which rows of the Parquet table at ``path`` (``doc_id``, ``text``) are copies of which.

    Returns one row per row: ``doc_id, keep_id, group_size, kept, digest``. Of equal
    texts the row with the largest ``doc_id`` stays; a null id is smaller than any other,
    and of rows with one id the one in the last file and place stays. A null text is
    empty. Texts are compared as they are, in full, so even texts with one digest are
    told apart. Call it again with the same ``state_dir`` when files were added: only
    those enter the state. An empty table gives an empty result.
    """
    _follow(spark, path, state_dir, digest, files_per_batch)
    # An entry grows with each change, so its last state is the one with most copies.
    entries = spark.read.parquet(os.path.join(state_dir, "entries")).groupBy("digest")
    latest = entries.agg(F.max_by("stays", "copies").alias("stays"), F.max("copies").alias("copies"))
    shared = written(latest.filter("copies > 1"), "shared-texts")

    rows = _located(spark.read.parquet(path), digest)
    # Joined by a shuffle at every size: the shared texts grow with the corpus.
    hits = written(rows.join(shared.hint("merge"), "digest"), "texts-with-a-shared-digest")
    found = hits.filter("row = stays").select("digest", F.col("text").alias("stored"))
    other = written(hits.join(found, "digest").filter("text <> stored").select("row", "digest", "text"), "texts-with-a-taken-digest")

    # Rows whose digest belongs to another text: none with a sound digest, grouped by full text if there are any.
    groups = other.groupBy("text").agg(F.max("row").alias("own_stays"), F.count("*").alias("own_copies"))
    apart = other.join(groups, "text").select(F.col("row").alias("apart"), "own_stays", "own_copies")
    taken = other.groupBy("digest").agg(F.count("*").alias("others"))
    shared = shared.join(taken, "digest", "left").select("digest", "stays", (F.col("copies") - F.coalesce("others", F.lit(0))).alias("copies"))
    placed = rows.drop("text").join(shared, "digest", "left").join(apart, F.col("row") == F.col("apart"), "left")
    stays = F.coalesce("own_stays", "stays", "row")
    return placed.select(
        F.col("row.doc_id").alias("doc_id"),
        stays["doc_id"].alias("keep_id"),
        F.coalesce("own_copies", "copies", F.lit(1)).alias("group_size"),
        (F.col("row") == stays).alias("kept"),
        "digest",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    copies = exact_copies(spark, os.path.join(tables_dir, "documents.parquet"), scratch_path(spark, "text-state"))
    return copies.withColumnRenamed("digest", "text_sha256")
