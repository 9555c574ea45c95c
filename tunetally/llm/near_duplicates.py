"""Groups of near-duplicate documents by SuperMinHash signatures, banding and exact checks.

A document is the set of its distinct word shingles (runs of neighbouring words,
ASCII letters lower-cased). Documents whose sets have a Jaccard similarity of at
least the threshold are linked; linked documents form components.

How the work is laid out:

1. One pass over the texts writes, per document, its set's size and digest and
   one key per signature band. Equal sets become one class at once, so thousands
   of copies count as a single member below.
2. Classes that share a band key are candidates. Each bucket of a band links its
   members to one hub, chosen anew in every band, never all pairs.
3. Candidates are confirmed on the full sets, and union-find joins what is linked.
4. Buckets that still hold several components are looked at again: members
   outside the bucket's largest component are compared with all members, in
   cells of bounded size, so no link is lost because it did not touch a hub.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm.blocks import TextBlock, mix, text_blocks, windows
from tunetally.llm.components import connected_components
from tunetally.llm.tables import prepare_workers, written
from tunetally.sources.tables import read_table

BANDS, BAND_ROWS = 24, 4
CELL_DOCUMENTS = 512


def super_min_hash(elements: np.ndarray, owners: np.ndarray, count: int, size: int) -> np.ndarray:
    """SuperMinHash signatures of ``count`` sets, one row of ``size`` values each.

    ``elements`` are hashes and ``owners`` the row of the set that each belongs to.
    In step j every element proposes ``j + r`` (r random in [0, 1)) for the next
    place of its own random permutation of the signature; each place keeps its
    minimum. A set is done as soon as all its places are below ``j + 1``, for most
    sets after a few steps. Values are fixed-point numbers with 32 fraction bits.
    """
    signature = np.full((count, size), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.reshape(-1)
    places = None
    for step in range(size):
        draw = mix(elements + np.uint64((step + 1) * 0xA0761D6478BD642F % 2**64))
        value = (draw & np.uint64(0xFFFFFFFF)) | np.uint64(step << 32)
        chosen = step + (((draw >> np.uint64(32)) * np.uint64(size - step)) >> np.uint64(32)).astype(np.int64)
        if places is None:
            place = chosen
        else:
            at = np.arange(len(elements))
            place = places[at, chosen].astype(np.int64)
            places[at, chosen] = places[:, step]
        np.minimum.at(flat, owners * size + place, value)
        waiting = signature.max(axis=1) >= np.uint64((step + 1) << 32)
        more = waiting[owners]
        if not more.any():
            break
        if places is None:
            places = np.tile(np.arange(size, dtype=np.uint16), (int(more.sum()), 1))
            places[np.arange(len(places)), chosen[more]] = 0
        elif not more.all():
            places = places[more]
        elements, owners = elements[more], owners[more]
    return signature


def _distinct_sets(block: TextBlock, shingle_words: int) -> list[np.ndarray]:
    words = block.words(lower=True)
    shingles, bounds = windows(words.hashes(), words.bounds, shingle_words, short=True)
    return [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    """Equal sets share a 64-bit digest, which names their class."""
    return np.array([int.from_bytes(blake2b(s, digest_size=8).digest(), "little", signed=True) for s in sets], np.int64)


def _describe(shingle_words: int, bands: int, rows: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = _distinct_sets(block, shingle_words)
            sizes = np.array([len(s) for s in sets], np.int64)
            signature = super_min_hash(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets), bands * rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sets), bands)).copy()
            for row in range(rows):
                keys = mix(keys * np.uint64(31) + signature[:, row::rows])
            ends = np.arange(len(sets) + 1, dtype=np.int32) * bands
            empty = sizes == 0
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(sizes),
                    pa.array(_digests(sets), mask=empty),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "class", "bands"],
            )

    return describe


def _sets(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = _distinct_sets(block, shingle_words)
            ends = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
            shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(_digests(found)), shingles], names=["class", "shingles"])

    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    return both.filter(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def _links_in_cell(percent: int):
    def links(cell: pa.Table) -> pa.Table:
        """One link from each ``row`` member to every other component it is similar to."""
        cell = cell.combine_chunks()
        classes, components = cell["class"].to_numpy(), cell["component"].to_numpy()
        shingles = cell["shingles"].combine_chunks()
        bounds = shingles.offsets.to_numpy()
        values = shingles.values.to_numpy()
        sizes = np.diff(bounds)
        order = np.argsort(values)
        ordered, owner = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        found: list[tuple[int, int]] = []
        for i in np.flatnonzero(cell["is_row"].to_numpy()):
            own = values[bounds[i] : bounds[i + 1]]
            first, last = np.searchsorted(ordered, own, "left"), np.searchsorted(ordered, own, "right")
            runs = last - first
            at = np.repeat(first - np.concatenate(([0], np.cumsum(runs)[:-1])), runs) + np.arange(runs.sum())
            shared = np.bincount(owner[at], minlength=len(sizes))
            near = 100 * shared >= percent * (sizes[i] + sizes - shared)
            near &= components != components[i]
            _, one_each = np.unique(components[near], return_index=True)
            found += [(int(classes[i]), int(b)) for b in classes[near][one_each]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return links


def _second_look(members: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that met in a band's bucket but not at its hub.

    A bucket is dealt out to cells of about CELL_DOCUMENTS rows and columns: rows
    are members outside its largest component, columns are all members.
    """
    node = joined.select(F.col("node").alias("class"), "component")
    labelled = members.select("key", "class").join(node, "class", "left").withColumn("component", F.coalesce("component", "class"))
    mixed = (
        labelled.groupBy("key", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
        .filter("parts > 1 and n > 2")
        .select(
            "key",
            F.col("main.component").alias("main"),
            F.ceil((F.col("n") - F.col("main.n")) / CELL_DOCUMENTS).cast("int").alias("row_cells"),
            F.ceil(F.col("n") / CELL_DOCUMENTS).cast("int").alias("column_cells"),
        )
    )
    # Stored first, so that the join below can split a bucket with very many members.
    placed = labelled.join(written(mixed, "mixed-buckets"), "key").withColumns(
        {
            "outside": F.col("component") != F.col("main"),
            "own_row": F.pmod(F.xxhash64("class"), "row_cells").cast("int"),
            "own_column": F.pmod(F.xxhash64("class"), "column_cells").cast("int"),
        }
    )
    as_column = F.transform(F.sequence(F.lit(0), F.col("row_cells") - 1), lambda r: F.struct(r.alias("r"), F.col("own_column").alias("c")))
    as_row = F.transform(F.sequence(F.lit(0), F.col("column_cells") - 1), lambda c: F.struct(F.col("own_row").alias("r"), c.alias("c")))
    cells = placed.withColumn("cell", F.explode(F.when(F.col("outside"), F.array_union(as_column, as_row)).otherwise(as_column)))
    dealt = cells.select("key", "cell.r", "cell.c", "class", "component", (F.col("outside") & (F.col("cell.r") == F.col("own_row"))).alias("is_row"))
    return dealt.join(sets, "class").groupBy("key", "r", "c").applyInArrow(_links_in_cell(percent), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Component of near duplicates for every row of ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the row's set,
    the smallest ``doc_id`` of its component, and whether the row carries that id.
    ``similarity`` counts in whole percent. A text with fewer words than a shingle
    has one shingle, all its words; a text without words (or null) has none and is
    linked with nothing. Repeated rows are linked as equal texts. A row without
    ``doc_id`` is compared by equal sets only. Other columns are ignored; an empty
    table gives an empty result.

    With 24 bands of 4 values, a pair at exactly 0.8 goes unnoticed with a chance of
    3 in a million, a closer pair far more rarely.
    """
    prepare_workers(docs.sparkSession)
    percent = round(similarity * 100)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = written(
        texts.mapInArrow(_describe(shingle_words, bands, band_rows), "doc_id long, n_shingles long, class long, bands array<long>"),
        "shingle-sets",
    )
    classes = described.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_doc"), F.first("bands").alias("bands"))
    classes = written(classes, "classes")
    keyed = classes.select("class", F.explode("bands").alias("key"))
    hubs = (
        keyed.groupBy("key")
        .agg(F.min(F.struct(F.xxhash64("key", "class").alias("draw"), F.col("class"))).alias("hub"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("key", F.col("hub.class").alias("hub"))
    )
    members = written(keyed.join(hubs, "key"), "band-members")
    tried = members.filter("class <> hub").select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b")).distinct()
    involved = members.select("class").distinct().join(classes, "class").select(F.col("first_doc").alias("doc_id")).distinct()
    chosen = texts.join(involved.hint("shuffle_hash"), "doc_id", "left_semi")
    sets = written(chosen.mapInArrow(_sets(shingle_words), "class long, shingles array<long>").dropDuplicates(["class"]), "sets")
    joined = connected_components(_confirmed(tried, sets, percent))
    late = written(_second_look(members, joined, sets, percent), "late-links")
    if not late.isEmpty():
        joined = connected_components(late.union(joined))
    linked = joined.union(joined.select("component", "component").distinct()).toDF("class", "component")
    first = linked.join(classes.select("class", "first_doc"), "class").groupBy("component").agg(F.min("first_doc").alias("component_id"))
    moved = linked.join(first, "component").select("class", "component_id")
    named = classes.select("class", "first_doc").join(moved, "class", "left").select("class", F.coalesce("component_id", "first_doc").alias("component_id"))
    return (
        described.select("doc_id", "n_shingles", "class")
        .join(named, "class", "left")
        .withColumn("component_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents over four-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4)
