"""Counts that describe the form of whole texts: words, symbols, repeated lines and passages."""

from __future__ import annotations

import numpy as np

from tunetally.llm.blocks import TextBlock, Words, mix, span_sums, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def byte_flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = byte_flags(SYMBOLS)


def _per_text_keys(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same text."""
    return mix(values + owners.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))


def duplicate_lines(block: TextBlock, words: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(block.bytes == 10)
    starts = np.union1d(breaks + 1, block.bounds[:-1])
    starts = starts[starts < len(block.bytes)]
    after = np.concatenate([starts[1:], [len(block.bytes)]]) if len(starts) else starts
    # A line ends before its line feed; the last line of a text has none.
    ends = after - (block.bytes[after - 1] == 10) if len(starts) else after
    has_word = span_sums(words.inside, np.append(starts, len(block.bytes))) > 0
    starts, ends = starts[has_word], ends[has_word]
    owners = np.searchsorted(block.bounds, starts, "right") - 1
    _, first = np.unique(_per_text_keys(block.hashes(starts, ends), owners), return_index=True)
    return np.bincount(owners, minlength=len(block)) - np.bincount(owners[first], minlength=len(block))


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, words inside a window of ``size`` words that occurs twice or more in the text."""
    hashes, bounds = windows(words.hashes(), words.bounds, size)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = _per_text_keys(hashes, owners)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.starts) + 1, np.int64)
    if len(twice):
        found = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys)
        at = found - bounds[owners[found]] + words.bounds[owners[found]]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + size, -1)
    return span_sums(np.cumsum(covered[:-1]) > 0, words.bounds)


def text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every text."""
    words = block.words()
    return {
        "n_words": words.counts,
        "word_chars": block.per_text(words.inside & ((block.bytes & 0xC0) != 0x80)),
        "n_symbols": block.per_text(_SYMBOL[block.bytes]),
        "n_dup_lines": duplicate_lines(block, words),
        "n_repeat_words": repeated_words(words),
    }
