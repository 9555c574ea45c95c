"""Document fingerprints by consistent weighted sampling.

A text is a bag of words (ASCII letters lower-cased), each weighted by how often it
occurs. Every sample picks one word and a weight level with the gamma-based scheme
for real weights: for word x with weight w, draw r and c from Gamma(2, 1) and b from
[0, 1), all fixed by x and the sample's number; with t = floor(ln w / r + b), the word
with the least ln c - r * (t - b) - r is picked. Two texts pick the same word and
level with a probability equal to the generalised Jaccard similarity of their bags,
so the share of equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tunetally.llm.blocks import TextBlock, mix, text_blocks
from tunetally.llm.tables import prepare_workers

SAMPLES = 128
_SLICE = 16


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """65,536 equally likely values each of ln c, r and b, indexed by bits of a hash."""
    random = np.random.Generator(np.random.PCG64(20240229))
    return np.log(random.gamma(2.0, 1.0, 1 << 16)).astype(np.float32), random.gamma(2.0, 1.0, 1 << 16), random.random(1 << 16)


@lru_cache(maxsize=1024)
def _levels(weight: int) -> np.ndarray:
    """-r * (t - b) - r of a word with this weight, for each draw of r and b."""
    _, r, b = _draws()
    return (-r * (np.floor(np.log(weight) / r + b) - b + 1)).astype(np.float32)


def weighted_samples(block: TextBlock, samples: int = SAMPLES) -> np.ndarray:
    """One row of 16-bit sample ids per text; a text without words has only zeros."""
    words = block.words(lower=True)
    out = np.zeros((len(block), samples), np.uint16)
    filled = np.flatnonzero(words.counts)
    if not len(filled):
        return out
    index, terms = pd.factorize(words.hashes())
    owner = np.repeat(np.arange(len(block)), words.counts)
    # One element per text and distinct word; equal (count, word) pairs share their scores.
    keys, counts = np.unique(owner * len(terms) + index, return_counts=True)
    owners, places = np.divmod(keys, len(terms))
    element, pairs = pd.factorize(counts * len(terms) + places)
    weights, places = np.divmod(pairs, len(terms))
    order = np.argsort(weights, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    element, hashes, starts = rank[element], terms[places[order]], np.searchsorted(owners, filled)
    levels, firsts = np.unique(weights[order], return_index=True)
    spans = list(zip(levels.tolist(), firsts, [*firsts[1:], len(order)], strict=True))
    log_c = _draws()[0]
    scores = np.empty((len(order), _SLICE), np.float32)
    for start in range(0, samples, _SLICE):
        width = min(_SLICE, samples - start)
        for k in range(width):
            draw = hashes * (mix(np.array([start + k + 1], np.uint64)) | np.uint64(1))
            scores[:, k] = log_c[(draw >> np.uint64(48)).view(np.int64)]
            other = ((draw >> np.uint64(32)) & np.uint64(0xFFFF)).view(np.int64)
            for weight, first, last in spans:
                scores[first:last, k] += _levels(weight)[other[first:last]]
        least = np.minimum.reduceat(scores[element], starts, axis=0)[:, :width]
        # A word's level fixes its score, so equal scores stand for equal picks.
        out[filled, start : start + width] = mix(least.view(np.uint32).astype(np.uint64)) >> np.uint64(48)
    return out


def fingerprint_batches(columns: list[str], samples: int = SAMPLES) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task function of :func:`text_fingerprints`; the text columns come last in its result."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, columns[0]):
            names = [name for name in block.rows.schema.names if name not in columns]
            # All text columns together: words that they share are scored once.
            texts = pa.concat_arrays([block.column(column).cast(pa.large_string()) for column in columns])
            raw = weighted_samples(TextBlock(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"), samples).astype(">u2")
            prints = pa.array([row.tobytes().hex() if there else None for row, there in zip(raw, texts.is_valid().to_pylist(), strict=True)], pa.string())
            arrays = [prints.slice(i * len(block), len(block)) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*map(block.column, names), *arrays], names=[*names, *columns])

    return fingerprints


def text_fingerprints(rows: DataFrame, columns: list[str], samples: int = SAMPLES) -> DataFrame:
    """Replace each text column by the fingerprints of its texts; other columns stay.

    A fingerprint is hexadecimal, four digits a sample. Null stays null; a text without
    words has only zeros. Equal texts have equal fingerprints in every run.
    """
    prepare_workers(rows.sparkSession)
    kept = [field for field in rows.schema.fields if field.name not in columns]
    schema = ", ".join([f"`{field.name}` {field.dataType.simpleString()}" for field in kept] + [f"`{c}` string" for c in columns])
    return rows.select(*[f"`{field.name}`" for field in kept], *[f"`{c}`" for c in columns]).mapInArrow(fingerprint_batches(columns, samples), schema)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal samples of two fingerprints, an estimate of generalised Jaccard similarity; null if one is null."""
    there = (a.notna() & b.notna()).to_numpy()
    near = np.full(len(a), np.nan)
    if there.any():
        left, right = (np.frombuffer("".join(x[there]).encode(), np.uint32).reshape(there.sum(), -1) for x in (a, b))
        near[there] = (left == right).mean(axis=1)
    return pd.Series(near).astype("Float64")
