"""Exact copies, spelling variants and phrases against brute force on small made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunetally.llm.exact_copies import exact_copies
from tunetally.llm.phrases import phrases_by_language
from tunetally.llm.spelling import spelling_variants

# Extra columns carry names that the operators use for their results.
SCHEMA = "doc_id long, text string, lang string, n long, word string, digest string, copies long, phrase string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, 1, "x", "x", 1, "x") for i, text, lang in rows], SCHEMA)


COPIES = [(1, "same", None), (2, None, "en"), (3, "", "en"), (4, "same", "en"), (5, "Same", "en"), (6, "size", "en"), (4, "same", "de"), (None, "same", "en"), (7, "long " * 50_000, "en")]


def grouped(rows):
    texts = defaultdict(list)
    for i, text, _ in rows:
        texts[text or ""].append(i)
    largest = {text: max((i for i in ids if i is not None), default=None) for text, ids in texts.items()}
    return Counter((i, largest[text or ""], len(texts[text or ""])) for i, text, _ in rows)


def found_groups(found):
    return Counter((r.doc_id, r.keep_id, r.group_size) for r in found)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_as_files_arrive(spark, tmp_path, weak):
    """With a digest that only tells the length, many different texts share one and are still told apart."""
    path, state = str(tmp_path / "texts.parquet"), str(tmp_path / "state")
    digest = {"digest": lambda text: F.length(text).cast("string")} if weak else {}
    table(spark, COPIES[:5]).repartition(2).write.parquet(path)
    first = exact_copies(spark, path, state, files_per_batch=1, **digest).collect()
    assert found_groups(first) == grouped(COPIES[:5])
    table(spark, COPIES[5:]).repartition(2).write.mode("append").parquet(path)
    for _ in range(2):  # the second time, no file is new
        found = exact_copies(spark, path, state, files_per_batch=1, **digest).collect()
        assert found_groups(found) == grouped(COPIES)
        assert sum(r.kept for r in found) == len({text or "" for _, text, _ in COPIES})
        assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_copies_of_an_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "texts.parquet"))
    assert exact_copies(spark, str(tmp_path / "texts.parquet"), str(tmp_path / "state")).count() == 0


def spelling_rows():
    """Words with all their small edits, chains of ever rarer forms, doubled letters and ties."""
    rng = np.random.default_rng(5)
    words = Counter({"letters": 900, "lettters": 50, "letttters": 3, "leters": 3, "betters": 900, "éclairs": 30, "eclairs": 3, "short": 50, "aaaaaaa": 20, "aaaaaaaa": 2, "once-only": 1})
    for word in ("letters", "balloon", "aaaaaaa"):
        for _ in range(60):
            at, letter = int(rng.integers(len(word))), "abelt"[rng.integers(5)]
            words[[word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]][rng.integers(3)]] += int(rng.integers(1, 4))
    text = [word for word, n in words.items() for _ in range(n)]
    rng.shuffle(text)
    parts = [" ".join(text[i::7]) for i in range(7)]
    return [*enumerate(parts), (7, parts[0].upper(), None), (8, None, None), (9, "", None), (9, "1234567 x_ééééééé", None)]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rows = [(row[0], row[1], None) for row in spelling_rows()]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(word for _, text, _ in rows for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)))
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    found = spelling_variants(table(spark, rows).repartition(3)).collect()
    assert len(found) == len(counts) and len(forms) > 5
    for r in found:
        root = r.word
        while root in forms:
            root = forms[root]
        form = forms.get(r.word)
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form, root, counts[r.word], len(near[r.word]), counts.get(form))
    assert any(r.root != r.form for r in found if r.form)
    assert spelling_variants(table(spark, [])).count() == 0


def phrase_rows():
    rng = np.random.default_rng(3)
    words = np.array("the of and New York City red blue sky  , . ; stream data".split(" "))
    weights = np.arange(len(words), 0, -1.0)
    texts = [" ".join(rng.choice(words, 80, p=weights / weights.sum())) for _ in range(60)]
    passage = " ".join(f"p{i}" for i in range(60))  # occurs often, so its chunks are shared
    texts += [f"{texts[i]}\t{passage}  {texts[i + 1]}\n{passage}" for i in range(20)] + ["ha " * 3000, "", " \t ", None, "one"]
    return [(i, text, ["en", "de", None][i % 3]) for i, text in enumerate(texts)]


@pytest.mark.parametrize("chunk_words", [1, 24])
def test_phrases(spark, chunk_words):
    rows = phrase_rows()
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    expected = []
    for lang, n in counts.items():
        frequent = {phrase: a for phrase, a in n.items() if len(phrase) > 1 and a >= 15}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 5 * a >= 4 * frequent[p[i : i + k]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, _, left, right = min((2_000_000 * a // (n[phrase[:k]] + n[phrase[k:]]), k, n[phrase[:k]], n[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        expected += [(lang, i, phrase.decode(), -a, left, right, totals[lang], -score) for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:40], 1)]
    found = phrases_by_language(table(spark, rows).repartition(3), least=15, most=40, chunk_words=chunk_words)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert len(expected) > 40


def test_phrases_of_an_empty_table(spark):
    assert phrases_by_language(table(spark, [])).count() == 0
