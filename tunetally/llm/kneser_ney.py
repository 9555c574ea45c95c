"""Interpolated Kneser-Ney character models of several languages.

Spark counts the character n-grams of each language and turns the counts into chances,
one order after the other. Every n-gram counts, however rare. The chances of the most
used ones travel to the tasks in sorted hash arrays; texts are joined with the others.

Characters become symbols of 16 bits, so an n-gram of up to four is one 64-bit code.
Characters beyond 65,535 share the 2,048 symbols that stand for no character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetally.llm.blocks import TextBlock, text_blocks
from tunetally.llm.tables import written

BITS, SYMBOLS = 16, 1 << 16
_EDGE = 1  # stands before the first character of a text
_NO_CHARACTERS = 0xD800, 2048
# At most so many chances travel to the tasks that score.
MOST_CHANCES = 4_000_000


@lru_cache(maxsize=2)
def _symbols(letters_only: bool) -> np.ndarray:
    points = np.arange(0x110000, dtype=np.uint32)
    first, n = _NO_CHARACTERS
    table = np.where(points < SYMBOLS, points, first + points % n).astype(np.uint16)
    if letters_only:
        for point in range(len(table)):
            char = chr(point)
            if not char.isalpha():
                table[point] = 32
            elif len(low := char.lower()) == 1 and low != char:
                table[point] = table[ord(low)]
    return table


def symbols_of(block: TextBlock, letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in a row and their bounds; with ``letters_only``, letters are
    lower-cased and everything else is a space."""
    points = np.frombuffer(block.bytes.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum((block.bytes & 0xC0) != 0x80)))[block.bounds]
    return _symbols(letters_only)[points], bounds


def ngram_codes(symbols: np.ndarray, bounds: np.ndarray, order: int, bits: int = BITS, edge: int = _EDGE) -> np.ndarray:
    """For each symbol, the code of it and the ``order - 1`` before it in its text; ``edge`` stands before a text."""
    codes = symbols.astype(np.uint64)
    place = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
    for k in range(1, order):
        before = np.full(len(symbols), edge, np.uint64)
        np.copyto(before[k:], symbols[:-k], where=place[k:] >= k)
        codes |= before << np.uint64(bits * k)
    return codes


class Tally:
    """Sums counts by code; ``add`` takes codes as they come."""

    def __init__(self) -> None:
        self.codes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, codes: np.ndarray) -> None:
        if len(codes):
            self._new.append(np.unique(codes, return_counts=True))
            self.waiting += len(self._new[-1][0])
            if self.waiting > max(len(self.codes), 1 << 18):
                self.settle()

    def settle(self) -> None:
        if self._new:
            codes = np.concatenate([self.codes, *(found for found, _ in self._new)])
            counts = np.concatenate([self.counts, *(n for _, n in self._new)])
            order = np.argsort(codes, kind="stable")
            codes = codes[order]
            first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
            self.codes, self.counts, self._new, self.waiting = codes[first], np.add.reduceat(counts[order], first), [], 0


def _count(order: int, letters_only: bool, learn: Callable[[TextBlock], np.ndarray]):
    def count(batches: Iterator[pa.RecordBatch], flush: int = 1 << 21) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str | None, bool], Tally] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (language, learned), tally in held.items():
                tally.settle()
                names = pa.array([language] * len(tally.codes), pa.string())
                columns = [names, pa.array(tally.codes.view(np.int64)), pa.array(tally.counts * learned), pa.array(tally.counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["language", "code", "n", "uses"])
            held.clear()

        for block in text_blocks(batches):
            symbols, bounds = symbols_of(block, letters_only)
            codes = ngram_codes(symbols, bounds, order, BITS)
            group, languages = pd.factorize(np.array(block.column("language").to_pylist(), object), use_na_sentinel=False)
            group = 2 * group + learn(block)
            owner = np.repeat(group, np.diff(bounds))
            for i in np.unique(group):
                language = languages[i // 2]
                held.setdefault((None if pd.isna(language) else language, bool(i % 2)), Tally()).add(codes[owner == i])
            if sum(len(tally.codes) for tally in held.values()) > flush:
                yield from rows()
        yield from rows()

    return count


def count_ngrams(texts: DataFrame, order: int, letters_only: bool, learn: Callable[[TextBlock], np.ndarray]) -> DataFrame:
    """``language, code, n, uses`` of all n-grams in ``texts`` (``text``, ``language``).

    ``uses`` counts all texts, ``n`` only those that ``learn`` flags in a block.
    """
    counted = texts.select("text", "language").mapInArrow(_count(order, letters_only, learn), "language string, code long, n long, uses long")
    return written(counted.groupBy("language", "code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "ngram-counts")


def _discounts(modified: bool) -> Column:
    """What is taken off counts of 1, 2 and 3 or more; the same for all unless ``modified``."""
    seen = [F.count_if(F.col("n") == k) for k in range(1, 5)]
    share = F.try_divide(seen[0], seen[0] + 2 * seen[1])
    plain = F.when((seen[0] > 0) & (seen[1] > 0), share).otherwise(0.5)
    if not modified:
        return F.array(plain, plain, plain)
    enough = F.least(*seen) > 0
    own = [F.lit(k) - (k + 1) * share * F.try_divide(seen[k], seen[k - 1]) for k in (1, 2, 3)]
    return F.array(*[F.when(enough, F.greatest(F.lit(0.05), F.least(F.lit(k - 0.05), off))).otherwise(plain) for k, off in enumerate(own, 1)])


def ngram_chances(grams: DataFrame, order: int, modified: bool) -> DataFrame:
    """Add ``log`` to ``grams`` (``language, code, n, uses``): the natural-log chance of the last character after the others.

    The top order uses the counts ``n``; an n-gram of a lower order counts the different
    characters seen before it. Every order is interpolated with the next lower one,
    the lowest with equal chances for all symbols. An n-gram with ``n`` 0 gets the
    chance that its language leaves for it.

    All n-grams of one context lie in one group, which has at most one row per symbol.
    """
    levels = [grams]
    for size in range(order - 1, 0, -1):
        shorter = F.col("code").bitwiseAND(F.lit((1 << BITS * size) - 1)).alias("code")
        levels.insert(0, written(levels[0].groupBy("language", shorter).agg(F.count_if(F.col("n") > 0).alias("n")), "shorter-ngrams"))
    every = reduce(DataFrame.union, [level.select(F.lit(size).alias("size"), "language", "n") for size, level in enumerate(levels, 1)])
    discounts = written(every.groupBy("size", F.col("language").alias("of")).agg(_discounts(modified).alias("off")), "discounts")
    lower = None
    for size, level in enumerate(levels, 1):
        off = discounts.filter(F.col("size") == size).drop("size")
        level = level.join(off, level["language"].eqNullSafe(off["of"])).drop("of")
        level = level.withColumn("off", F.when(F.col("n") > 0, F.col("off")[(F.least("n", F.lit(3)) - 1).cast("int")]).otherwise(0.0))
        context = Window.partitionBy("language", F.shiftrightunsigned("code", BITS))
        level = level.withColumns({"total": F.sum("n").over(context), "spare": F.sum("off").over(context)})
        if lower is None:
            level = level.withColumn("below", F.lit(1 / SYMBOLS))
        else:
            short = F.col("code").bitwiseAND(F.lit((1 << BITS * (size - 1)) - 1))
            level = level.join(lower, level["language"].eqNullSafe(lower["of"]) & (short == lower["ending"])).drop("of", "ending")
        chance = F.when(F.col("total") > 0, (F.col("n") - F.col("off") + F.col("spare") * F.col("below")) / F.col("total")).otherwise(F.col("below"))
        lower = level.select(F.col("language").alias("of"), F.col("code").alias("ending"), chance.alias("below"))
    return level.select("language", "code", "n", "uses", F.log(chance).alias("log"))


def codes_by_text(codes: np.ndarray, wanted: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """For each text, its codes that are ``wanted``."""
    ends = np.concatenate(([0], np.cumsum(wanted)))[bounds].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(codes[wanted].view(np.int64)))
