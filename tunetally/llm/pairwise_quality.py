"""Score document quality with a Bradley-Terry model learned from preference pairs.

Each pair holds a good and a poor text; the chance that the good one wins is the
logistic function of the difference of their scores, and a score is a weighted sum of
features of the text's form. The cut between good and poor is a quantile of the scores
of all labelled texts: as many lie below it as are labelled poor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetally.llm.blocks import TextBlock, span_sums, text_blocks
from tunetally.llm.tables import crc_fold, prepare_workers, written
from tunetally.llm.text_statistics import byte_flags, text_statistics
from tunetally.sources.tables import read_table

# At most this many labelled texts per label are used to learn the weights from.
LABELLED = 20_000
PAIRS_PER_TEXT = 8
# The cut is off by at most one labelled text in so many.
PRECISION = 1_000_000
_GROUPS = {
    "capitals": byte_flags(bytes(range(65, 91))),
    "digits": byte_flags(b"0123456789"),
    "stops": byte_flags(b".,;:"),
    "calls": byte_flags(b"!?"),
    "bars": byte_flags(b"|<>/\\_=+~^"),
    "marks": byte_flags(b"#*$%&@"),
    "breaks": byte_flags(b"\n"),
}

FEATURES = len(_GROUPS) + 8


def features(block: TextBlock) -> np.ndarray:
    """One row of features per text; all are shares or logarithms, so long texts do not stand out."""
    counts = text_statistics(block)
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(np.diff(block.bounds), 1)
    groups = [np.sqrt(np.minimum(block.per_text(flags[block.bytes]) / words, 4)) for flags in _GROUPS.values()]
    split = block.words()
    hashes = split.hashes()
    again = np.concatenate(([False], hashes[1:] == hashes[:-1]))[: len(hashes)]
    lines = block.per_text(_GROUPS["breaks"][block.bytes]) + 1
    return np.stack(
        [
            *groups,
            np.log1p(counts["n_words"]),
            np.log1p(counts["word_chars"] / words),
            np.sqrt(counts["n_dup_lines"] / lines),
            np.sqrt(counts["n_repeat_words"] / words),
            counts["n_repeat_words"] * 10 > 3 * words,
            np.sqrt(span_sums(again, split.bounds) / words),
            counts["n_words"] < 5,
            counts["word_chars"] / chars,
        ],
        axis=1,
    ).astype(np.float64)


class PairwiseModel:
    """Bradley-Terry scores of feature rows, as a chance of being good; a row at ``cut`` scores 0.5."""

    cut = 0.0

    def __init__(self, good: np.ndarray, poor: np.ndarray, seed: int = 1, penalty: float = 1e-3, steps: int = 50) -> None:
        both = np.concatenate([good, poor])
        self.centre, self.scale = both.mean(axis=0), both.std(axis=0) + 1e-6
        self.weights = np.zeros(both.shape[1])
        if len(good) and len(poor):
            random = np.random.default_rng(seed)
            pairs = PAIRS_PER_TEXT * max(len(good), len(poor))
            # Differences of the pairs' features; the good text comes first.
            apart = (good[random.integers(len(good), size=pairs)] - poor[random.integers(len(poor), size=pairs)]) / self.scale
            for _ in range(steps):
                lose = 1 / (1 + np.exp(np.clip(apart @ self.weights, -30, 30)))
                slope = apart.T @ lose / pairs - penalty * self.weights
                curve = (apart.T * (lose * (1 - lose))) @ apart / pairs + penalty * np.eye(len(slope))
                step = np.linalg.solve(curve, slope)
                self.weights += step * min(1, 5 / (np.abs(step).max() + 1e-12))
                if np.abs(step).max() < 1e-6:
                    break

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre) / self.scale @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.cut - self.raw(rows), -30, 30)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        rows = features(block)
        ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        yield pa.RecordBatch.from_arrays([block.column("label"), pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))], names=["label", "features"])


def _score(model, raw: bool = False):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.value.raw if raw else model.value.score
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores(features(block)))], names=["doc_id", "score"])

    return score


def clear_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, label`` of every document labelled 0 or 1; one labelled both teaches nothing and is left out."""
    clear = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
    return written(clear.filter("label = other").select("doc_id", F.col("label").cast("int").alias("label")), "labels")


def sampled_labels(clear: DataFrame, most: int = LABELLED) -> DataFrame:
    """About ``most`` rows of each label, chosen by a hash of ``doc_id``; all if there are fewer."""
    counts = {row["label"]: row["n"] for row in clear.groupBy("label").agg(F.count("*").alias("n")).collect()}
    parts = [F.when(F.col("label") == label, F.lit(min(1.0, most / n))) for label, n in counts.items()]
    share = F.coalesce(*parts, F.lit(0.0))
    return written(clear.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000), "sampled-labels")


def _cut(texts: DataFrame, clear: DataFrame, model: PairwiseModel) -> float:
    """The raw score below which as many labelled texts lie as are labelled poor."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    scores = texts.mapInArrow(_score(texts.sparkSession.sparkContext.broadcast(model), raw=True), f"doc_id {kind}, score double")
    labelled = written(scores.join(clear, "doc_id").select("label", "score"), "labelled-scores")
    n, good = labelled.agg(F.count("*"), F.sum("label")).first()
    below = min(max(n - good, 1), n - 1)
    # Halfway between the neighbours at the quantile, so equal scores stay together.
    return sum(labelled.agg(F.percentile_approx("score", [(below - 0.5) / n, (below + 0.5) / n], PRECISION)).first()[0]) / 2


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> PairwiseModel:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label``) marks 1 (good) or 0 (poor).

    The weights come from about ``most`` texts per label, the cut from all. Without texts of both labels every text scores 0.5.
    """
    prepare_workers(docs.sparkSession)
    texts, clear = docs.select("doc_id", F.col("text").cast("string").alias("text")), clear_labels(labels)
    chosen = texts.join(sampled_labels(clear, most), "doc_id")
    table = chosen.select("text", "label").mapInArrow(_features, "label int, features array<double>").toPandas()
    if table["label"].nunique() < 2:
        return PairwiseModel(np.zeros((1, FEATURES)), np.zeros((1, FEATURES)))
    rows, good = np.stack(table["features"]), table["label"].to_numpy() == 1
    model = PairwiseModel(rows[good], rows[~good])
    model.cut = _cut(texts, clear, model)
    return model


def quality_scores(docs: DataFrame, model: PairwiseModel) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty; an empty text has a score like any other. Other
    columns are ignored; an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), f"doc_id {kind}, score double")


def document_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    learned = labels.filter(crc_fold(F.col("doc_id"), 3) != 1)
    model = learn_quality(docs, learned)
    scores = quality_scores(docs, model)
    return scores.select("doc_id", (crc_fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
