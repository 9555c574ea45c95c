"""Mine phrases: word sequences that occur far more often together than their parts do.

Texts are parsed prefix-free: wherever a window of words has a hash that triggers, a new
chunk starts, and the chunk before it ends after that same window. As only the words
themselves decide, repeated passages fall into the same chunks wherever they stand. The
distinct chunks with their frequencies then replace the corpus: each is read once, counts
as often as it occurs, and leaves what starts in its last window to the next chunk.

Phrases are counted by length. A longer one is counted only where both shorter ones inside
it may be frequent. A bit map of fixed size tells; it errs on the side of counting, so
nothing frequent is missed, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.llm.blocks import TextBlock, mix, text_blocks, windows
from tunetally.llm.spelling import lower_ascii
from tunetally.llm.tables import prepare_workers, written
from tunetally.sources.tables import read_table

LONGEST = 4
WINDOW = LONGEST - 1
CHUNK_WORDS = 24  # on average
MAP_BITS = 27
SALTS = 64
_BLOCK = 1 << 22
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), list(b" \t"))


class _Words:
    """Words of a block and the piece each lies in; pieces end at punctuation, line breaks and the ends of texts."""

    def __init__(self, block: TextBlock) -> None:
        heads = np.zeros(len(block.bytes) + 1, bool)
        heads[block.bounds] = True
        inside = _IN_WORD[block.bytes]
        joined = inside[1:] & inside[:-1] & ~heads[1:-1]
        self.starts = np.flatnonzero(inside & ~np.concatenate(([False], joined))[: len(inside)])
        self.ends = np.flatnonzero(inside & ~np.concatenate((joined, [False]))[: len(inside)]) + 1
        self.piece = np.cumsum(heads[:-1] | _BREAK[block.bytes])[self.starts]
        self.bounds = np.searchsorted(self.starts, block.bounds)
        self.text = np.repeat(np.arange(len(block)), np.diff(self.bounds))


def _spans(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Spans of bytes as an array of texts."""
    lengths = ends - starts
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    data = block.bytes[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).cast(pa.string())


def _parse(chunk_words: int):
    """Distinct chunks of each block of texts; a chunk owns all its words but those of its last window."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=_BLOCK):
            words = _Words(block)
            marks, bounds = windows(block.hashes(words.starts, words.ends), words.bounds, WINDOW)
            text = np.repeat(np.arange(len(block)), np.diff(bounds))
            triggers = np.flatnonzero(marks % np.uint64(chunk_words) == 0)
            triggers = triggers - bounds[text[triggers]] + words.bounds[text[triggers]]
            first = np.union1d(triggers, words.bounds[:-1][np.diff(words.bounds) > 0]).astype(np.int64)
            after = np.append(first[1:], len(words.starts))[: len(first)]
            last = np.minimum(after + WINDOW, words.bounds[words.text[first] + 1]) - 1
            starts, ends, own = words.starts[first], words.ends[last], after - first
            language = block.column("language").to_numpy().view(np.uint64)[words.text[first]]
            codes = mix(block.hashes(starts, ends) ^ language) + own.astype(np.uint64)
            _, one, copies = np.unique(codes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(language[one].view(np.int64)), _spans(block, starts[one], ends[one]), pa.array(own[one]), pa.array(copies)],
                names=["language", "chunk", "own", "copies"],
            )

    return parse


def _places(phrases: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Bit of each phrase of a language in the map of frequent ones."""
    return (mix(phrases ^ languages) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _count(size: int, frequent):
    """Occurrences of the phrases of ``size`` words of which both shorter parts may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "chunk", _BLOCK):
            words = _Words(block)
            languages = block.column("language").to_numpy().view(np.uint64)[words.text]
            at = np.arange(max(len(words.starts) - size + 1, 0))
            wanted = words.piece[at] == words.piece[at + size - 1]
            if size > 1:
                part = np.arange(len(at) + 1 if len(at) else 0)
                place = _places(block.hashes(words.starts[part], words.ends[part + size - 2]), languages[part])
                maybe = (frequent.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
                wanted &= maybe[:-1] & maybe[1:]
            wanted &= at - words.bounds[words.text[at]] < block.column("own").to_numpy()[words.text[at]]
            at = at[wanted]
            starts, ends, language = words.starts[at], words.ends[at + size - 1], languages[at]
            codes, one, group = np.unique(mix(block.hashes(starts, ends) ^ language), return_index=True, return_inverse=True)
            n = np.bincount(group, block.column("copies").to_numpy()[words.text[at]], len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(language[one].view(np.int64)), _spans(block, starts[one], ends[one]), pa.array(n)], names=["language", "phrase", "n"])

    return count


def _mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "phrase", _BLOCK):
        place = _places(block.hashes(block.bounds[:-1], block.bounds[1:]), block.column("language").to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(place)], names=["place"])


def _frequent_map(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase; 16 MB, however many there are."""
    place = F.col("place") + 1  # Spark counts the bits of a bit map from one
    parts = phrases.select("language", "phrase").mapInArrow(_mapped, "place long").groupBy(F.bitmap_bucket_number(place).alias("part"))
    bits = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow().to_pylist():
        found = np.frombuffer(row["bits"], np.uint8)
        start = (row["part"] - 1) * len(found)
        bits[start : start + len(found)] = found
    return bits


def _frequent_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """``language, phrase, size, n`` of all phrases of 1 to LONGEST words that occur ``least`` times."""
    tables, frequent = [], None
    for size in range(1, LONGEST + 1):
        counted = chunks.mapInArrow(_count(size, frequent), "language long, phrase string, n long").groupBy("language", "phrase").agg(F.sum("n").alias("n"))
        tables.append(written(counted.filter(F.col("n") >= least).select("language", "phrase", F.lit(size).alias("size"), "n"), "frequent-phrases"))
        if size < LONGEST:
            frequent = chunks.sparkSession.sparkContext.broadcast(_frequent_map(tables[-1]))
    return reduce(DataFrame.union, tables)


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Candidates with ``l, r`` and ``score`` of the cut in two that explains them best."""
    cuts = phrases.filter("size > 1").select("language", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    part = lambda name, n: phrases.select("language", F.col("phrase").alias(name), F.col("n").alias(n))
    both = cuts.join(part("first", "l"), ["language", "first"]).join(part("rest", "r"), ["language", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    return both.groupBy("language", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("language", "phrase", "a", "cut.*")


def _covering(phrases: DataFrame) -> DataFrame:
    """``language, phrase, longer``: for phrases inside longer ones, how often the most frequent of those occurs."""
    words = F.split("phrase", " ", -1)
    inner = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    parts = F.array(*[F.when(F.col("size") >= F.greatest(F.lit(start + size - 1), F.lit(size + 1)), F.array_join(F.slice(words, start, size), " ")) for start, size in inner])
    inside = phrases.filter("size > 2").select("language", "n", F.explode(parts).alias("phrase")).filter("phrase is not null")
    return inside.groupBy("language", "phrase").agg(F.max("n").alias("longer"))


def _first(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` best phrases of each language with their ``rank``; a language is first ranked in parts."""
    order = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("language", part).orderBy(*order))).filter(F.col("rank") <= most)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order))).filter(F.col("rank") <= most)


def phrases_by_language(docs: DataFrame, least: int = 30, most: int = 2000, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The ``most`` tightest phrases of two to four words of each language.

    ``docs`` has ``text`` and ``lang``; texts without a language form their own, ``und``.
    A-Z are lower-cased. Words end at spaces and tabs, phrases also at ``.,;:!?`` and line
    breaks. A phrase must occur ``least`` times. It is cut in two where that gives the
    lowest score: twice a million times its count ``a`` by the counts ``l`` and ``r`` of the
    parts. Phrases that occur in a longer one at least four times in five are left out.
    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts all words of the language.
    Ties go to the more frequent phrase, then by code points. Null and empty texts have no
    words, repeated rows count again, other columns are ignored, and an empty table gives
    an empty result. Chunks and phrases of one task are told apart by 64-bit hashes.
    """
    prepare_workers(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    spaced = F.regexp_replace(lower_ascii(F.col("text").cast("string")), r"[ \t]{2,}|\t", " ")
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), spaced.alias("text"))
    parsed = texts.select("language", "text").mapInArrow(_parse(chunk_words), "language long, chunk string, own long, copies long")
    chunks = written(parsed.groupBy("language", "chunk", "own").agg(F.sum("copies").alias("copies")), "chunks")
    names = texts.select("lang", "language").distinct()
    totals = written(chunks.groupBy("language").agg(F.sum(F.col("own") * F.col("copies")).alias("n")).join(names, "language"), "languages")
    phrases = _frequent_phrases(chunks, least)
    covered = F.coalesce(F.col("longer"), F.lit(0)).cast("decimal(20, 0)") * 5 >= F.col("a").cast("decimal(20, 0)") * 4
    free = _weakest_cuts(phrases).join(_covering(phrases), ["language", "phrase"], "left").filter(~covered)
    return _first(free, most).join(totals, "language").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tightest phrases of each language in all documents."""
    return phrases_by_language(read_table(spark, tables_dir, "documents"))
