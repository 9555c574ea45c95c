"""Pack tokenised documents into fixed-length training sequences: concatenate and cut.

The first pass tokenises every document once and writes its ids together with
running totals inside its partition. Prefix sums over the partitions' totals then
place every document on one global line of tokens, and the line is cut every
``length`` ids. Only the last sequence has padding. Each document is cut where it lies.
A document that crosses a cut leaves a boundary record on each side, so no text moves
for the cutting; putting the pieces of a sequence together is a separate step.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetally.llm.blocks import TextBlock, text_blocks
from tunetally.llm.tables import prepare_workers, written
from tunetally.sources.tables import read_table

# Each core has a Python worker with a cache of its own, so its size counts once per core.
CACHED_UNITS = 1 << 19
CACHED_IDS = 1 << 22
ENCODED_AT_ONCE = 4_000

# A cached unit is known by its bytes and, in the last place, their number.
_KEY_BYTES = 32
_OWN_BYTES = np.tril(np.full((_KEY_BYTES, _KEY_BYTES), 255, np.uint8), -1).view(np.uint64)
_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)

_PROBES = ("Word", "straße", "Été,", "naïve...", "end\").", "ÀÿÖ")
_SPACE, _LETTER, _MARK, _OTHER = range(4)


def _kinds() -> np.ndarray:
    """What each byte is when it stands alone: space, ASCII letter, ASCII punctuation or anything else."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[33:127] = _MARK
    kinds[48:58] = _OTHER
    kinds[65:91] = kinds[97:123] = _LETTER
    kinds[[32, *range(9, 14)]] = _SPACE
    return kinds


_KINDS = _kinds()


def _visible_bytes() -> dict[int, str]:
    """Characters that byte-level vocabularies write for the 256 bytes: printable ones as they are, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


class _Units:
    """Parts of a block's words that are tokenised on their own.

    A word of Latin letters is one unit, in lower case, and punctuation after it another.
    Any other word is ``whole``: one unit as it stands. So are all words without ``split``.
    """

    def __init__(self, block: TextBlock, split: bool) -> None:
        words = block.words()
        self.bytes = np.concatenate([block.bytes, np.zeros(_KEY_BYTES, np.uint8)])
        kinds = _KINDS[self.bytes]
        kinds[-_KEY_BYTES:] = _SPACE
        lower = self.bytes + ((kinds == _LETTER) & (self.bytes < 97)) * np.uint8(32)
        # Letters from À to ÿ have two bytes; × and ÷ lie among them.
        lead = np.flatnonzero(self.bytes == 0xC3)
        second = self.bytes[lead + 1]
        letters = lead[(second != 0x97) & (second != 0xB7)] + 1
        kinds[letters - 1] = kinds[letters] = _LETTER
        lower[letters] += (self.bytes[letters] < 0x9F) * np.uint8(32)
        odd = kinds == _OTHER if split else kinds != _SPACE
        odd[1:] |= (kinds[1:] == _LETTER) & (kinds[:-1] == _MARK)
        whole = np.logical_or.reduceat(odd, words.starts)
        steps = np.zeros(len(self.bytes), np.int8)
        steps[words.starts[whole]] += 1
        steps[words.ends[whole]] -= 1
        as_is = np.cumsum(steps, dtype=np.int8).view(bool)
        self.bytes = np.where(as_is, self.bytes, lower)
        cuts = np.flatnonzero((kinds[1:] == _MARK) & (kinds[:-1] == _LETTER) & ~as_is[1:]) + 1
        opens, closes = np.zeros((2, len(self.bytes)), bool)
        opens[words.starts] = opens[cuts] = closes[words.ends] = closes[cuts] = True
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes)
        self.whole = as_is[self.starts]
        self.bounds = np.searchsorted(self.starts, block.bounds)

    def keys(self) -> np.ndarray:
        """Four numbers for each unit that tell it from all others of fewer than 32 bytes."""
        lengths = np.minimum(self.ends - self.starts, _KEY_BYTES - 1)
        runs = np.ndarray(len(self.bytes) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", self.bytes, strides=(1,))
        keys = runs[self.starts].view(np.uint64).reshape(-1, _KEY_BYTES // 8) & _OWN_BYTES[lengths]
        keys.view(np.uint8)[:, -1] = lengths
        return keys


class UnitTokenizer:
    """Token ids of whole texts from a tokenizer that never joins text across spaces.

    Each distinct unit is tokenised once while it stays in the cache, a table in which
    a new unit takes the place of the one that had its slot. Latin words go straight to
    the vocabulary's merges if that gives the same ids as the whole tokenizer.
    """

    def __init__(self, path: str, cached: int = CACHED_UNITS, cached_ids: int = CACHED_IDS) -> None:
        """``cached`` is a power of two."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._visible = _visible_bytes()
        self._shift, self._most_ids = np.uint64(65 - cached.bit_length()), cached_ids
        self._keys = np.zeros((cached, _KEY_BYTES // 8), np.uint64)
        self._starts, self._lengths = np.zeros((2, cached), np.int64)
        self._ids, self._used = np.zeros(0, np.uint32), 0
        probes = TextBlock(pa.RecordBatch.from_pydict({"text": _PROBES}), "text")
        self._split = True
        ids, _ = self.encode(probes, 0)
        self._split = ids.tolist() == [i for found in self._encoded(_PROBES) for i in (*found, 0)]
        self._forget()

    def _forget(self) -> None:
        self._keys[:] = 0
        self._ids, self._used = np.zeros(0, np.uint32), 0

    def _encoded(self, texts: Sequence[str]) -> Iterator[array]:
        """Ids of each text from the whole tokenizer, whose results take far more room than their ids."""
        for some in batched(texts, ENCODED_AT_ONCE):
            for encoding in self._tokenizer.encode_batch_fast(list(some), add_special_tokens=False):
                yield array("I", encoding.ids)

    def _merged(self, unit: bytes) -> array:
        return array("I", [token.id for token in self._model.tokenize(unit.decode("latin-1").translate(self._visible))])

    def _learn(self, units: dict[bytes, bool]) -> tuple[np.ndarray, np.ndarray]:
        """Add the ids of ``units`` (and whether each is whole); returns where they start and their numbers."""
        encoded = self._encoded([unit.decode() for unit, whole in units.items() if whole])
        found = [next(encoded) if whole else self._merged(unit) for unit, whole in units.items()]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ends = self._used + np.cumsum(lengths)
        if ends[-1] > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(ends[-1], np.uint32)])
        self._ids[self._used : ends[-1]] = np.frombuffer(b"".join(found), np.uint32)
        self._used = int(ends[-1])
        return ends - lengths, lengths

    def encode(self, block: TextBlock, last_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``last_id``, and their bounds."""
        if self._used > self._most_ids:
            self._forget()
        units = _Units(block, self._split)
        keys = units.keys()
        mixed = sum(keys[:, i] * np.uint64(factor) for i, factor in enumerate(_FACTORS))
        slots = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(_FACTORS[0]) >> self._shift).astype(np.int64)
        there = self._keys[slots]
        short = units.ends - units.starts < _KEY_BYTES
        known = short.copy()
        for i in range(keys.shape[1]):
            known &= there[:, i] == keys[:, i]
        starts, lengths = self._starts[slots], self._lengths[slots]
        new = np.flatnonzero(~known)
        if len(new):
            data = units.bytes.tobytes()
            texts = [data[a:b] for a, b in zip(units.starts[new].tolist(), units.ends[new].tolist(), strict=True)]
            distinct = dict(zip(texts, units.whole[new].tolist(), strict=True))
            learned = self._learn(distinct)
            number = dict(zip(distinct, range(len(distinct)), strict=True))
            at = np.fromiter(map(number.__getitem__, texts), np.int64, len(texts))
            starts[new], lengths[new] = learned[0][at], learned[1][at]
            # Of several units for one slot the last one stays, in all three arrays.
            kept = new[short[new]]
            owner = dict(zip(slots[kept].tolist(), kept.tolist(), strict=True))
            kept = np.fromiter(owner.values(), np.int64, len(owner))
            self._keys[slots[kept]], self._starts[slots[kept]], self._lengths[slots[kept]] = keys[kept], starts[kept], lengths[kept]
        ends = np.cumsum(lengths)
        found = self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate(([0], ends))[units.bounds] + np.arange(len(block) + 1)
        ids = np.full(bounds[-1], last_id, np.uint32)
        own = np.ones(len(ids), bool)
        own[bounds[1:] - 1] = False
        ids[own] = found
        return ids, bounds


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> UnitTokenizer:
    """One tokenizer for all tasks of a Python worker, with what it has learned."""
    return UnitTokenizer(path)


def _tokenise(path: str, name: str, last_id: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A path on this machine serves as it is; otherwise the file came with the job.
        from pyspark import SparkFiles

        tokenizer = _tokenizer(path if os.path.exists(path) else SparkFiles.get(name))
        part, before = TaskContext.get().partitionId(), 0
        for block in text_blocks(batches):
            ids, bounds = tokenizer.encode(block, last_id)
            raw = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.full(len(block), part)), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), raw],
                names=["doc_id", "part", "place", "doc_tokens", "ids"],
            )
            before += int(bounds[-1])

    return tokenise


def token_line(docs: DataFrame, tokenizer_file: str, last_id: int) -> DataFrame:
    """Every document's ids and its place on the global line of tokens.

    Returns ``doc_id, part, place, doc_tokens, ids``; ``ids`` are little-endian
    unsigned 32-bit numbers, ``last_id`` included. A null text is empty.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    spark.sparkContext.addFile(tokenizer_file)
    tokenise = _tokenise(tokenizer_file, os.path.basename(tokenizer_file), last_id)
    tokens = written(texts.mapInArrow(tokenise, f"doc_id {kind}, part long, place long, doc_tokens long, ids binary"), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    offsets = written(totals.select("part", (F.sum("tokens").over(earlier) - F.col("tokens")).alias("first")), "token-offsets")
    return tokens.join(offsets, "part").withColumn("place", F.col("place") + F.col("first")).drop("first")


def _cut(length: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, counts = batch.column("place").to_numpy(), batch.column("doc_tokens").to_numpy()
            first, last = places // length, (places + counts - 1) // length
            pieces = last - first + 1
            row = np.repeat(np.arange(len(places)), pieces)
            sequence = np.repeat(first - np.cumsum(pieces) + pieces, pieces) + np.arange(pieces.sum())
            start = np.maximum(sequence * length, places[row])
            stop = np.minimum((sequence + 1) * length, (places + counts)[row])
            ids = [memoryview(x.as_buffer()) for x in batch.column("ids")]
            spans = [ids[r][4 * a : 4 * b] for r, a, b in zip(row.tolist(), (start - places[row]).tolist(), (stop - places[row]).tolist(), strict=True)]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "start": pa.array(start - places[row]),
                "length": pa.array(stop - start),
                "ids_crc32": pa.array(np.array([zlib.crc32(x) for x in spans], np.int64)),
                "doc_tokens": pa.array(counts[row]),
                "sequence_id": pa.array(sequence),
                "offset": pa.array(start - sequence * length),
            }
            if with_ids:
                columns["ids"] = pa.array([bytes(x) for x in spans], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def packed_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096, last_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Where each piece of each row of ``docs`` (columns ``doc_id``, ``text``) lies in the packed sequences.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and,
    on request, the piece's ``ids``. Every id lies in exactly one piece and every
    sequence but the last is full. A null or empty text still has its ``last_id``;
    repeated rows are packed each on its own. Other columns are ignored; an empty
    table gives an empty result.
    """
    line = token_line(docs, tokenizer_file, last_id)
    kind = line.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return line.select("doc_id", "place", "doc_tokens", "ids").mapInArrow(_cut(length, with_ids), columns + ", ids binary" * with_ids)


def packed_sequences(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """The sequences themselves: ``sequence_id, ids`` with the ids of all pieces in order.

    ``pieces`` come from :func:`packed_pieces` with their ids. A sequence gathers at
    most ``length`` ids, whatever the size of the corpus.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids")
    )


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens of the word BPE vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_pieces(read_table(spark, tables_dir, "documents"), vocabulary, with_ids=False)
