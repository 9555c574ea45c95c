"""Character models against a plain Python version, and with hardly any n-gram sent to the tasks."""

import math
from collections import Counter

import numpy as np
import pytest

from tunetally.llm import language_id, quality_rules
from tunetally.llm.kneser_ney import BITS, SYMBOLS, count_ngrams, ngram_chances
from tunetally.llm.language_id import identify_languages
from tunetally.llm.quality_rules import quality_verdicts

TEXTS = [
    ("abracadabra, abracadabra and a banana", "en"),
    ("banana bandana cabana", "en"),
    ("中文字元 中文字母 字元字元", "zh"),
    ("", "zh"),
    (None, None),
    ("no language, no banana 😀", None),
]


def discounts(counts, modified):
    n = [sum(count == k for count in counts.values()) for k in range(1, 5)]
    if not (n[0] and n[1]):
        return [0, 0.5, 0.5, 0.5]
    share = n[0] / (n[0] + 2 * n[1])
    if not (modified and all(n)):
        return [0, share, share, share]
    return [0, *(min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))]


def chance(counts, gram, modified):
    if not gram:
        return 1 / SYMBOLS
    shorter = chance(Counter(other[1:] for other in counts), gram[1:], modified)
    after = {other: n for other, n in counts.items() if other[:-1] == gram[:-1]}
    if not after:
        return shorter
    off = discounts(counts, modified)
    left = sum(off[min(n, 3)] for n in after.values())
    n = after.get(gram, 0)
    return (n - off[min(n, 3)] + left * shorter) / sum(after.values())


@pytest.mark.parametrize("modified", [False, True])
def test_chances_of_all_ngrams(spark, modified):
    docs = spark.createDataFrame(TEXTS, "text string, language string").repartition(2)
    grams = count_ngrams(docs, 3, letters_only=False, learn=lambda block: block.words().counts != 3)
    found = {(r.language, r.code): r for r in ngram_chances(grams, 3, modified).collect()}
    uses, learned = Counter(), {"en": Counter(), "zh": Counter(), None: Counter()}
    for text, language in TEXTS:
        # Characters beyond 65,535 take a symbol that stands for no character.
        marked = "\x01\x01" + (text or "").replace("😀", chr(0xD800 + ord("😀") % 2048))
        for at in range(2, len(marked)):
            gram = marked[at - 2 : at + 1]
            uses[language, gram] += 1
            learned[language][gram] += len((text or "").split()) != 3
    assert len(found) == len(uses)
    for (language, gram), n in uses.items():
        row = found[language, sum(ord(char) << BITS * i for i, char in enumerate(reversed(gram)))]
        counts = +learned[language]
        assert (row.uses, row.n) == (n, counts[gram])
        assert row.log == pytest.approx(math.log(chance(counts, gram, modified)))


@pytest.fixture(scope="module")
def uneven(spark):
    """Made-up texts: 400 of a large language, 12 of a small one and 12 without a language."""
    rng = np.random.default_rng(3)
    words = {"large": [f"{a}{b}a" for a in "bcdfghklmnprst" for b in ("a", "e", "i", "on", "ur")], "small": ["øst", "vøkk", "trøv", "skøy", "øyk", "bøvt"], None: ["zu", "xu", "qux"]}
    rows = [(i, " ".join(rng.choice(words[lang], 25)), lang) for i, lang in enumerate(["large"] * 400 + ["small"] * 12 + [None] * 12)]
    rows += [(900, "", "small"), (901, None, "large"), (902, "|# 77 ##", "small")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


def test_languages_with_few_ngrams_sent_to_tasks(uneven, monkeypatch):
    whole = {r.doc_id: r for r in identify_languages(uneven, uneven["doc_id"] % 2 == 0).collect()}
    monkeypatch.setattr(language_id, "MOST_CHANCES", 40)
    parts = {r.doc_id: r for r in identify_languages(uneven, uneven["doc_id"] % 2 == 0).collect()}
    assert all(whole[i].lang_pred == "small" and not whole[i].rejected for i in range(400, 412))
    assert parts.keys() == whole.keys()
    for i, row in whole.items():
        assert (parts[i].lang_pred, parts[i].rejected) == (row.lang_pred, row.rejected)
        assert parts[i].score == pytest.approx(row.score, abs=1e-5)


def test_verdicts_with_few_ngrams_sent_to_tasks(uneven, monkeypatch):
    whole = {r.doc_id: r for r in quality_verdicts(uneven).collect()}
    monkeypatch.setattr(quality_rules, "MOST_CHANCES", 40)
    parts = {r.doc_id: r for r in quality_verdicts(uneven).collect()}
    assert sum(row.kept for row in whole.values()) > 350 and parts.keys() == whole.keys()
    for i, row in whole.items():
        assert parts[i].kept == row.kept
        assert parts[i].perplexity == (row.perplexity and pytest.approx(row.perplexity, rel=1e-4))
