"""Counts, scores, links and targets of corpus operators against a few lines of plain Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunetally.llm.mixing import mix_sources
from tunetally.llm.near_duplicates import near_duplicate_groups
from tunetally.llm.partial_matching import score_texts
from tunetally.llm.quality_rules import quality_verdicts

WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts():
    """Texts of few words with repeated lines, symbols, odd spaces, near copies and odd rows."""
    rng = np.random.default_rng(11)
    words = np.array(["the", "The", "of", "ünï", "日本", "a#b", "$5", "|", "x<y>", "end.", "of", "and", *(f"w{i}" for i in range(40))])
    texts = []
    for _ in range(50):
        lines = [" ".join(rng.choice(words, rng.integers(0, 14))) for _ in range(rng.integers(1, 6))]
        lines += [lines[i] for i in rng.integers(0, len(lines), rng.integers(0, 4))]
        texts.append("\n".join(lines).replace(" the", "\t the\r\x0b"))
    for text in texts[:20]:
        parts = text.split(" ")
        parts[int(rng.integers(len(parts)))] = "changed"
        texts.append(" ".join(parts))
    return [*texts, texts[3], "", None, " \n", "one", "ONE", "two words", "\n\nsame\n\nsame\nsame "]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ["en", None][i % 2], ["b", "a", None, "c", "ä"][int(i**0.5) % 5]) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def test_counts_of_the_quality_rules(docs, texts):
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        passages = defaultdict(list)
        for at in range(len(words) - 7):
            passages[tuple(words[at : at + 8])].append(at)
        repeated = {at + k for places in passages.values() if len(places) > 1 for at in places for k in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_word_scores(docs, texts):
    tokens = {i: [*WORD.findall(lower(text)), None] for i, text in enumerate(texts)}
    counts = Counter(token for i, words in tokens.items() if i % 3 for token in words)
    total = sum(counts.values())
    for row in score_texts(docs, learn=F.col("doc_id") % 3 != 0).collect():
        words = tokens[row.doc_id]
        expected = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[word] > 0 for word in words), total)
        assert row.base_score == pytest.approx(expected, rel=1e-9)


def test_near_duplicates_of_all_pairs(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[at : at + 4]) for at in range(max(len(words) - 3, 1))} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if root == old else root for i, root in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, shingle_words=4).collect()}
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert sum(component[i] != i for i in component) > 5


def test_targets_of_a_mix(docs):
    rows = mix_sources(docs).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    capped = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        free = sum(weight for source, weight in weights.items() if source not in capped)
        targets = {source: 3 * sizes[source] if source in capped else weights[source] * rest / free for source in sizes}
        above = {source for source in sizes if targets[source] > 3 * sizes[source] * (1 + 1e-12)}
        if not above:
            break
        capped |= above
    taken = Counter()
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        taken[row.source] += row.taken
    largest = max(row.size for row in rows)
    assert all(abs(taken[source] - targets[source]) <= largest for source in sizes)
