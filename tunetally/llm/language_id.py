"""Identify the language of texts with one Kneser-Ney character model per language.

The models see letters only, lower-cased, with everything else as spaces. A text gets
the language whose model has the lowest cross-entropy per character. A text that fits
even its best language far worse than the texts it was learned from is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm.blocks import SortedHashes, TextBlock, span_sums, text_blocks
from tunetally.llm.kneser_ney import BITS, MOST_CHANCES, codes_by_text, count_ngrams, ngram_chances, ngram_codes, symbols_of
from tunetally.llm.tables import crc_fold, frequent_from, prepare_workers, written
from tunetally.sources.tables import read_table

ORDER = 4
UNDETERMINED = "und"
# Rejection starts at this many times the distance from a language's median
# cross-entropy to that of its 999th of 1,000 learned texts, and at least LEAST_BITS.
REACH, LEAST_BITS = 3.0, 1.5
# At most so many characters count as independent evidence for a language.
EVIDENCE = 20
_SPACE = 32


def _has_language(block: TextBlock) -> np.ndarray:
    return block.column("language").is_valid().to_numpy(zero_copy_only=False)


def _chances_by_language(grams: DataFrame, languages: list[str], order: int) -> DataFrame:
    """``code, uses, logs``: the log chance of every n-gram in each of ``languages``, in their order."""
    counts = F.map_from_entries(F.collect_list(F.when(F.col("n") > 0, F.struct("language", "n"))))
    by_code = grams.groupBy("code").agg(F.sum("uses").alias("uses"), counts.alias("counts"))
    every = by_code.select("code", "uses", "counts", F.explode(F.array(*map(F.lit, languages))).alias("language"))
    n = F.coalesce(F.try_element_at("counts", F.col("language")), F.lit(0))
    every = written(every.select("language", "code", n.alias("n"), "uses"), "ngrams-by-language")
    chances = ngram_chances(every, order, modified=False)
    logs = F.array_sort(F.collect_list(F.struct("language", "log")))["log"]
    return written(chances.groupBy("code").agg(F.first("uses").alias("uses"), logs.alias("logs")), "ngram-chances")


def _add_up(frequent, order: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, logs = frequent.value
        part, row = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches):
            symbols, bounds = symbols_of(block, letters_only=True)
            # Runs of spaces say nothing about a language.
            told = np.ones(len(symbols), bool)
            told[1:] = (symbols[1:] != _SPACE) | (symbols[:-1] != _SPACE)
            codes = ngram_codes(symbols, bounds, order, BITS)
            at = places.find(codes)
            sums = np.stack([span_sums(column[at] * told, bounds) for column in logs], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((part << 40) + row + np.arange(len(block))),
                    block.column("doc_id"),
                    block.column("language"),
                    block.column("learn"),
                    pa.array(span_sums(symbols != _SPACE, bounds) > 0),
                    pa.array(np.maximum(span_sums(told, bounds), 1)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * len(logs)), pa.array(sums.ravel())),
                    codes_by_text(codes, told & (at < 0), bounds),
                ],
                names=["row", "doc_id", "language", "learn", "has_letter", "length", "logs", "rare"],
            )
            row += len(block)

    return add_up


def _log_chances(texts: DataFrame, languages: list[str], grams: DataFrame, order: int) -> DataFrame:
    """``texts`` with ``has_letter``, ``length`` and ``logs``, the log chance of each text in each of ``languages``."""
    spark = texts.sparkSession
    chances = _chances_by_language(grams, languages, order)
    least = frequent_from(chances, "uses", MOST_CHANCES // len(languages))
    often = chances.filter(F.col("uses") >= least).select("code", *[F.col("logs")[i].alias(f"log_{i}") for i in range(len(languages))]).toArrow()
    places = SortedHashes(often["code"].to_numpy().view(np.uint64))
    # The zero at the end is for all other n-grams.
    logs = [np.append(column.to_numpy()[places.order], 0.0).astype(np.float32) for column in often.columns[1:]]
    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = f"row long, doc_id {kind}, language string, learn boolean, has_letter boolean, length long, logs array<double>, rare array<long>"
    scored = written(texts.mapInArrow(_add_up(spark.sparkContext.broadcast((places, logs)), order), columns), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("code")).join(chances.filter(F.col("uses") < least), "code")
    more = rare.groupBy("row").agg(F.array(*[F.sum(F.col("logs")[i]) for i in range(len(languages))]).alias("more"))
    both = F.when(F.col("more").isNull(), F.col("logs")).otherwise(F.zip_with("logs", "more", lambda a, b: a + b))
    return scored.drop("rare").join(more, "row", "left").withColumn("logs", both)


def identify_languages(docs: DataFrame, learn: Column | None = None, order: int = ORDER) -> DataFrame:
    """Language of every row of ``docs`` (columns ``doc_id``, ``text``, ``lang``).

    Models are counted over all rows where ``learn`` holds (default: all) and ``lang``
    is not null; ``lang`` serves nothing else. Returns ``doc_id, learn, lang_pred, score,
    rejected``. A text that is null or has no letter is ``und``, with score 0, and
    rejected. Ties go to the first language by name. Without anything to learn from,
    every text is ``und``. Other columns are ignored; an empty table gives an empty result.

    All n-grams count, however rare, so a small language keeps its whole model beside
    a large one.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("language"),
        F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"),
    )
    grams = count_ngrams(texts.select("text", F.when(F.col("learn"), F.col("language")).alias("language")), order, letters_only=True, learn=_has_language)
    languages = sorted(row["language"] for row in grams.filter("n > 0").select("language").distinct().collect())
    if not languages:
        return texts.select("doc_id", "learn", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    entropy = F.transform("logs", lambda log: -log / F.col("length"))
    least = F.array_min("entropy")
    apart = F.transform("entropy", lambda one: F.exp((least - one) * F.least("length", F.lit(EVIDENCE))))
    name = F.element_at(F.array(*map(F.lit, languages)), F.array_position("entropy", least).cast("int"))
    found = written(
        _log_chances(texts, languages, grams, order)
        .withColumn("entropy", entropy)
        .select(
            "doc_id",
            "language",
            "learn",
            F.when(F.col("has_letter"), name).otherwise(UNDETERMINED).alias("lang_pred"),
            F.when(F.col("has_letter"), 1 / F.aggregate(apart, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0).alias("score"),
            (least / float(np.log(2))).alias("bits"),
        ),
        "identified-languages",
    )
    learned = found.filter("learn and language = lang_pred").groupBy("lang_pred").agg(F.percentile_approx("bits", [0.5, 0.999], 10000).alias("q"))
    middle, high = F.col("q")[0], F.col("q")[1]
    limits = written(
        learned.select(F.col("lang_pred").alias("of"), (middle + F.greatest(F.lit(LEAST_BITS), REACH * (high - middle))).alias("limit")), "language-limits"
    )
    rejected = (F.col("lang_pred") == UNDETERMINED) | F.coalesce(F.col("bits") > F.col("limit"), F.lit(False))
    return found.join(limits, found["lang_pred"] == limits["of"], "left").select("doc_id", "learn", "lang_pred", "score", rejected.alias("rejected"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them."""
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    found = identify_languages(read_table(spark, tables_dir, "documents"), learn=~held_out)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "lang_pred", "score", "rejected")
