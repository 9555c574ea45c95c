"""Reject documents by form and by n-gram perplexity.

Two rules on form come first: too few words, or too many words in repeated passages.
The rest is judged by a modified Kneser-Ney character model of its language, counted
by Spark over all reference texts: texts long enough, mostly lower case and nearly
free of symbols. A text is kept if its perplexity lies inside its language's band,
which follows from the perplexities of the reference texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm.blocks import SortedHashes, TextBlock, span_sums, text_blocks
from tunetally.llm.kneser_ney import BITS, MOST_CHANCES, codes_by_text, count_ngrams, ngram_chances, ngram_codes, symbols_of
from tunetally.llm.tables import frequent_from, prepare_workers, written
from tunetally.llm.text_statistics import SYMBOLS, byte_flags, text_statistics
from tunetally.sources.tables import read_table

ORDER = 4
LEAST_WORDS, MOST_REPEATED = 20, 30
# A band reaches this much further from the median than all but a thousandth of the
# reference texts do, and at least LEAST_BITS (per character) from it.
REACH, LEAST_BITS = 1.5, 0.6
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = byte_flags(SYMBOLS)
_CAPITAL, _SMALL = (byte_flags(bytes(range(ord(a), ord(a) + 26))) for a in "Aa")


def is_reference(block: TextBlock) -> np.ndarray:
    """Texts of at least 20 words with under a symbol in 20 words and under half of A-Z in capitals."""
    n_words = block.words().counts
    capitals, small = block.per_text(_CAPITAL[block.bytes]), block.per_text(_SMALL[block.bytes])
    return (n_words >= LEAST_WORDS) & (20 * block.per_text(_SYMBOL[block.bytes]) < n_words) & (capitals <= small)


def _frequent(chances: DataFrame) -> dict[str | None, tuple[SortedHashes, np.ndarray]]:
    """For each language, the places of its n-grams in ``chances`` and their logs, with a 0 at the end for all others."""
    rows = chances.select("language", "code", "log").toArrow()
    owner, languages = pd.factorize(rows["language"].to_pandas(), use_na_sentinel=False)
    codes, logs = rows["code"].to_numpy().view(np.uint64), rows["log"].to_numpy().astype(np.float32)
    tables = {}
    for i, language in enumerate(languages):
        places = SortedHashes(codes[owner == i])
        tables[None if pd.isna(language) else language] = places, np.append(logs[owner == i][places.order], np.float32(0))
    return tables


def _judge(frequent, order: int):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches):
            symbols, bounds = symbols_of(block, letters_only=False)
            codes = ngram_codes(symbols, bounds, order, BITS)
            group, languages = pd.factorize(np.array(block.column("language").to_pylist(), object), use_na_sentinel=False)
            owner = np.repeat(group, np.diff(bounds))
            logs, rare = np.zeros(len(codes)), np.ones(len(codes), bool)
            for i, language in enumerate(languages):
                if table := frequent.value.get(None if pd.isna(language) else language):
                    places, values = table
                    own = np.flatnonzero(owner == i)
                    at = places.find(codes[own])
                    logs[own], rare[own] = values[at], at < 0
            statistics = text_statistics(block)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((part << 40) + row + np.arange(len(block))),
                    block.column("doc_id"),
                    block.column("language"),
                    *[pa.array(statistics[name].astype(np.int64)) for name in STATISTICS],
                    pa.array(is_reference(block)),
                    pa.array(np.diff(bounds)),
                    pa.array(span_sums(logs, bounds)),
                    codes_by_text(codes, rare, bounds),
                ],
                names=["row", "doc_id", "language", *STATISTICS, "reference", "length", "logs", "rare"],
            )
            row += len(block)

    return judge


def _judged(texts: DataFrame, order: int) -> DataFrame:
    """The statistics of every text, whether it is a reference, and its ``bits`` per character in its language."""
    grams = count_ngrams(texts, order, letters_only=False, learn=is_reference)
    chances = written(ngram_chances(grams, order, modified=True), "ngram-chances")
    least = frequent_from(chances, "uses", MOST_CHANCES)
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent(chances.filter(F.col("uses") >= least)))
    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = f"row long, doc_id {kind}, language string, {', '.join(f'{name} long' for name in STATISTICS)}, reference boolean, length long, logs double, rare array<long>"
    scored = written(texts.mapInArrow(_judge(frequent, order), columns), "scored-texts")
    others = chances.filter(F.col("uses") < least).select(F.col("language").alias("of"), F.col("code").alias("gram"), "log")
    rare = scored.select("row", "language", F.explode("rare").alias("code"))
    more = rare.join(others, rare["language"].eqNullSafe(others["of"]) & (rare["code"] == others["gram"])).groupBy("row").agg(F.sum("log").alias("more"))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0))
    bits = F.when(F.col("length") > 0, -logs / F.col("length") / float(np.log(2)))
    return written(scored.drop("rare").join(more, "row", "left").select("doc_id", "language", *STATISTICS, bits.alias("bits"), "reference"), "judged-texts")


def quality_verdicts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Judge every row of ``docs`` (columns ``doc_id``, ``text``, ``lang``).

    Returns ``doc_id``, the counts of :func:`text_statistics`, ``base_failed``,
    ``perplexity`` (per character), ``lower``, ``upper`` and ``kept``. Null and empty
    texts have no words and fail. Texts without a language share a model of their
    own. A language without reference texts has no band, so only form counts. Other
    columns are ignored; an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("language"))
    judged = _judged(texts, order)
    spread = judged.filter("reference").groupBy("language").agg(F.percentile_approx("bits", [0.001, 0.5, 0.999], 10000).alias("q"))
    low, middle, high = (F.col("q")[i] for i in range(3))
    bands = written(
        spread.select(
            F.col("language").alias("band"),
            (middle - F.greatest(F.lit(LEAST_BITS), REACH * (middle - low))).alias("low"),
            (middle + F.greatest(F.lit(LEAST_BITS), REACH * (high - middle))).alias("high"),
        ),
        "perplexity-bands",
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    inside = F.coalesce(F.col("bits").between(F.col("low"), F.col("high")), F.lit(True))
    return judged.join(bands, judged["language"].eqNullSafe(bands["band"]), "left").select(
        "doc_id",
        *STATISTICS,
        failed.alias("base_failed"),
        (~failed & inside).alias("kept"),
        F.when(F.col("low").isNotNull(), F.pow(F.lit(2.0), "bits")).alias("perplexity"),
        F.pow(F.lit(2.0), "low").alias("lower"),
        F.pow(F.lit(2.0), "high").alias("upper"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, perplexity and verdict of all documents."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
