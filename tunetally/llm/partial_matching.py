"""Score texts by prediction by partial matching (PPM) over bytes.

Spark counts which byte follows which context of up to five bytes in the texts to
learn from. The counts form a trie, held level by level in sorted hash arrays. Contexts
that end alike share a task, so each task needs only its own part of the trie and the
contexts of up to two bytes to find the chance of every byte in its context. A byte
is coded in the longest context that knows it. Each context that does not know it
costs an escape. Of n times that a byte was seen in a context, half a time counts for
escaping (method D), so contexts with many different bytes escape more. The bytes a context does know are excluded from the shorter ones.
A text ends with an end mark, so the chances of all texts sum to one.

A word model with add-one smoothing over the same texts serves as the plain baseline.
For both models, what is frequent travels to the tasks; the rest is joined by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm.blocks import SortedHashes, TextBlock, span_sums, text_blocks
from tunetally.llm.kneser_ney import Tally, ngram_codes
from tunetally.llm.tables import crc_fold, frequent_from, prepare_workers, whole_groups, written
from tunetally.sources.tables import read_table

CONTEXT = 5
BITS, MARK = 9, 256  # the mark ends a text and stands before its first byte
NEAR = 3  # contexts that agree in so many last bytes share a task
# At most so many bytes in context travel to the tasks that score.
MOST_CONTEXTS = 1_500_000
# A word counts as frequent from one in so many tokens on, so there are never more frequent words.
FREQUENT = 2_000_000


def _marked(block: TextBlock, context: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each byte and end mark with their contexts, and their bounds by text."""
    bounds = block.bounds + np.arange(len(block) + 1)
    symbols = np.full(bounds[-1], MARK, np.uint16)
    inside = np.ones(len(symbols), bool)
    inside[bounds[1:] - 1] = False
    symbols[inside] = block.bytes
    return ngram_codes(symbols, bounds, context + 1, BITS, MARK), bounds


def _count(context: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By whether the codes are words and whether they are learned from.
        held = {(True, True): Tally(), (False, True): Tally(), (False, False): Tally()}

        def rows(word: bool, learn: bool) -> pa.RecordBatch:
            tally = held[word, learn]
            tally.settle()
            held[word, learn] = Tally()
            columns = [pa.array(np.full(len(tally.codes), word)), pa.array(tally.codes.view(np.int64)), pa.array(tally.counts * learn), pa.array(tally.counts)]
            return pa.RecordBatch.from_arrays(columns, names=["word", "code", "n", "uses"])

        for block in text_blocks(batches):
            learn = np.array(block.column("learn").to_pylist(), bool)
            codes, bounds = _marked(block, context)
            learned = np.repeat(learn, np.diff(bounds))
            held[False, True].add(codes[learned])
            held[False, False].add(codes[~learned])
            words = block.words(lower=True)
            held[True, True].add(words.hashes()[np.repeat(learn, words.counts)])
            for (word, kind), tally in list(held.items()):
                if len(tally.codes) > 1 << (20 if word else 21):
                    yield rows(word, kind)
        for kind in list(held):
            yield rows(*kind)

    return count


class ByteTrie:
    """Chances of bytes after their contexts, from codes of whole contexts and their counts.

    With ``shorter``, a trie of the shorter contexts over all texts, the codes may be a
    part of all, if it holds every code whose context ends like one of its own.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, context: int = CONTEXT, shorter: ByteTrie | None = None) -> None:
        self.context = context
        levels = [(codes, counts)]
        for size in range(context, len(shorter.levels) if shorter else 0, -1):
            short, where = np.unique(levels[0][0] & np.uint64((1 << BITS * size) - 1), return_inverse=True)
            levels.insert(0, (short, np.bincount(where, levels[0][1], len(short)).astype(np.int64)))
        self.levels = list(shorter.levels) if shorter else []
        below = shorter.longest if shorter else None
        for codes, counts in levels:
            counts = 2 * counts - 1
            owners, where = np.unique(codes >> np.uint64(BITS), return_inverse=True)
            total, kinds = np.bincount(where, counts, len(owners)), np.bincount(where, minlength=len(owners)).astype(float)
            left = np.zeros(len(owners))
            if below is not None:
                short_codes, short_counts, short_owners, short_total, short_kinds = below
                size = np.uint64(BITS * len(self.levels))
                known = short_counts[np.searchsorted(short_codes, codes & ((np.uint64(1) << size) - np.uint64(1)))]
                parent = np.searchsorted(short_owners, owners & ((np.uint64(1) << (size - np.uint64(BITS))) - np.uint64(1)))
                # What the next shorter context weighs once the bytes known here are excluded.
                left = short_total[parent] + short_kinds[parent] - np.bincount(where, known, len(owners)) - kinds
            below = codes, counts, owners, total, kinds
            grams, contexts = SortedHashes(codes), SortedHashes(owners)
            self.levels.append(
                (
                    grams,
                    counts[grams.order].astype(np.float32),
                    np.log(counts / (total + kinds)[where]).astype(np.float32)[grams.order],
                    contexts,
                    # The last row is for contexts that are not there.
                    np.append(np.stack([total + kinds, kinds, left], axis=1)[contexts.order], np.zeros((1, 3)), axis=0),
                )
            )
        self.longest = below

    def log_chances(self, codes: np.ndarray) -> np.ndarray:
        """Natural-log chance of the last byte of each code after the bytes before it."""
        which = np.arange(len(codes))
        out = np.zeros(len(codes))
        weight = excluded = None
        for size in range(self.context, -1, -1):
            grams, counts, own, contexts, facts = self.levels[size]
            codes = codes & np.uint64((1 << BITS * (size + 1)) - 1)
            at = grams.find(codes)
            found = at >= 0
            if weight is None:
                out[found] = own[at[found]]
                weight = excluded = np.zeros(len(codes))
            else:
                # A context entered without exclusions weighs what it weighs by itself.
                free = found & (weight == 0)
                out[which[free]] += own[at[free]]
                bound = found & (weight > 0)
                out[which[bound]] += np.log(counts[at[bound]] / weight[bound])
            lost = ~found
            which, codes, weight, excluded = which[lost], codes[lost], weight[lost], excluded[lost]
            if not len(which):
                return out
            at = contexts.find(codes >> np.uint64(BITS))
            known = at >= 0
            total, kinds, left = facts[at].T
            new = kinds - excluded
            # If exclusion leaves no byte here, escaping is certain and costs nothing.
            pays = known & (new > 0)
            out[which[pays]] += np.log(new[pays] / np.where(weight > 0, weight, total)[pays])
            weight, excluded = left, kinds
        out[which] -= np.log(np.maximum(MARK + 1 - excluded, 1))
        return out


def _chances(models, context: int):
    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            codes, n = group["code"].to_numpy().view(np.uint64), group["n"].to_numpy()
            learned = n > 0
            trie = ByteTrie(codes[learned], n[learned], context, models.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), pa.array(group["uses"].to_numpy()), pa.array(trie.log_chances(codes) / np.log(10))], names=["code", "uses", "log"]
            )

    return chances


def _byte_chances(counts: DataFrame, context: int) -> DataFrame:
    """``code, uses, log``: the log10 chance of every byte in its context, from all of ``counts`` (``code, n, uses``)."""
    near = min(context, NEAR)
    ending = lambda code: code.bitwiseAND(F.lit((1 << BITS * near) - 1))
    shorter = None
    if near:
        short = counts.filter("n > 0").groupBy(ending(F.col("code")).alias("code")).agg(F.sum("n").alias("n")).toArrow().sort_by("code")
        shorter = ByteTrie(short["code"].to_numpy().view(np.uint64), short["n"].to_numpy(), near - 1)
    together = counts.select(ending(F.shiftrightunsigned("code", BITS)).alias("ending"), "code", "n", "uses").repartition("ending").sortWithinPartitions("ending")
    return together.mapInArrow(_chances(counts.sparkSession.sparkContext.broadcast(shorter), context), "code long, uses long, log double")


def _frequent(table: DataFrame) -> tuple[SortedHashes, np.ndarray]:
    """Places of the codes of ``table`` (``code, log``), and their logs with a 0 at the end for all others."""
    rows = table.select("code", "log").toArrow()
    places = SortedHashes(rows["code"].to_numpy().view(np.uint64))
    return places, np.append(rows["log"].to_numpy()[places.order], 0.0)


def _look_up(table: tuple[SortedHashes, np.ndarray], codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """For each text, the sum of the logs of its frequent codes, and its other codes."""
    places, logs = table
    at = places.find(codes)
    rare = at < 0
    rare_bounds = np.concatenate(([0], np.cumsum(rare)))[bounds].astype(np.int32)
    return span_sums(logs[at], bounds), pa.ListArray.from_arrays(pa.array(rare_bounds), pa.array(codes[rare].view(np.int64)))


def _score(models, context: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_bytes, frequent_words = models.value
        part, row = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches):
            scores, rare_bytes = _look_up(frequent_bytes, *_marked(block, context))
            words = block.words(lower=True)
            word_logs, rare_words = _look_up(frequent_words, words.hashes(), words.bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((part << 40) + row + np.arange(len(block))),
                    block.column("doc_id"),
                    block.column("learn"),
                    pa.array(words.counts + 1),
                    pa.array(words.counts - np.diff(rare_words.offsets.to_numpy())),
                    pa.array(word_logs),
                    pa.array(scores),
                    rare_words,
                    rare_bytes,
                ],
                names=["row", "doc_id", "learn", "n_tokens", "n_frequent", "frequent_logs", "frequent_score", "rare_words", "rare_bytes"],
            )
            row += len(block)

    return score


def score_texts(docs: DataFrame, learn: Column | None = None, context: int = CONTEXT) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) after learning from rows where ``learn`` holds (default: all).

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score``.
    ``score`` is the log10 chance of the whole text; ``base_score`` that of its words
    (A-Z lower-cased) and one end token under the word model. A null text is empty:
    one token, the end. With nothing to learn from, all bytes are equally likely.
    Other columns are ignored; an empty table gives an empty result.

    All contexts and words count, however rare. Up to MOST_CONTEXTS frequent bytes in
    context travel to the tasks; texts are joined with the chances of the others.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"))
    counted = texts.select("text", "learn").mapInArrow(_count(context), "word boolean, code long, n long, uses long")
    counts = written(counted.groupBy("word", "code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "context-counts")
    ends = texts.filter("learn").count()
    words = counts.filter("word").select("code", "n", F.log10(F.col("n") + 1).alias("log"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    tokens, kinds = ends + total["n"], (ends > 0) + total["kinds"]
    often = max(2, -(-tokens // FREQUENT))
    chances = written(_byte_chances(counts.filter(~F.col("word")).drop("word"), context), "byte-chances")
    least = frequent_from(chances, "uses", MOST_CONTEXTS)
    models = spark.sparkContext.broadcast((_frequent(chances.filter(F.col("uses") >= least)), _frequent(words.filter(F.col("n") >= often))))
    kind = texts.schema["doc_id"].dataType.simpleString()
    columns = f"row long, doc_id {kind}, learn boolean, n_tokens long, n_frequent long, frequent_logs double, frequent_score double, rare_words array<long>, rare_bytes array<long>"
    scored = written(texts.mapInArrow(_score(models, context), columns), "scored-texts")
    rare_words = scored.select("row", F.explode("rare_words").alias("code")).join(words.filter(F.col("n") < often), "code")
    rare_bytes = scored.select("row", F.explode("rare_bytes").alias("code")).join(chances.filter(F.col("uses") < least), "code")
    rare = rare_words.select("row", F.col("log").alias("word_log"), F.lit(None).cast("double").alias("byte_log")).unionByName(
        rare_bytes.select("row", F.lit(None).cast("double").alias("word_log"), F.col("log").alias("byte_log"))
    )
    known = rare.groupBy("row").agg(F.count("word_log").alias("n_rare"), F.sum("word_log").alias("rare_logs"), F.sum("byte_log").alias("rare_score"))
    end_log = float(np.log10(ends + 1))
    return scored.drop("rare_words", "rare_bytes").join(known, "row", "left").select(
        "doc_id",
        "learn",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0)) + end_log - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), learn=crc_fold(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
