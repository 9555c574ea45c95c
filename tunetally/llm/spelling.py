"""Group spelling variants: words that differ by one letter, found by permuterm rotations.

A word gets an end mark, and all rotations of it are listed: ``$word``, ``d$wor``,
``rd$wo`` and so on. The last character of a rotation is the one to edit. Words with one
character replaced share everything before it, and a word without that character is the
shared part itself. So all neighbours by one edit lie under one prefix, and no two words
are ever compared. A prefix holds at most one word for each letter of the alphabet.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetally.llm.tables import written

LETTERS = "a-zÀ-ÿ"
END = "$"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word, n`` of all runs of letters that are long and frequent enough."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text").cast("string")), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, near``: how many words are one edit away, and the most frequent of them as (-n, word)."""
    turns = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    shared = F.concat(F.substr("word", F.col("i") + 1), F.lit(END), F.substr("word", F.lit(1), F.col("i") - 1))
    edited = F.substr("word", F.col("i"), F.lit(1))
    whole = F.concat(F.substr("word", F.col("i") + 1), F.lit(END), F.substr("word", F.lit(1), F.col("i")))
    entry = lambda prefix, letter: F.struct(prefix.alias("prefix"), letter.alias("letter"))
    entries = F.when(F.col("i") > 0, F.array(entry(whole, F.lit("")), entry(shared, edited))).otherwise(F.array(entry(whole, F.lit(""))))
    under = turns.select("n", F.inline(entries)).groupBy("prefix").agg(F.collect_list(F.struct("n", "letter")).alias("words")).filter(F.size("words") > 1)

    before, after = F.substring_index("prefix", END, -1), F.substring_index("prefix", END, 1)
    # Of equal letters in a row any one can be left out with the same result; only the first counts.
    first = lambda letter: letter != F.right("prefix", F.lit(1))
    named = F.transform(
        "words",
        lambda x: F.struct((-x["n"]).alias("less"), F.concat(before, x["letter"], after).alias("word"), (x["letter"] == "").alias("whole"), first(x["letter"]).alias("first")),
    )
    ranked = under.select(F.array_sort(named).alias("words"))
    near = lambda x: F.filter("words", lambda y: (x["word"] != y["word"]) & ((x["whole"] == y["whole"]) | (x["first"] & y["first"])))
    found = ranked.select(F.inline(F.transform("words", lambda x: F.struct(x["word"].alias("word"), near(x).alias("near"))))).filter(F.size("near") > 0)
    best = F.struct(F.col("near")[0]["less"].alias("less"), F.col("near")[0]["word"].alias("word"))
    return found.select("word", F.size("near").alias("n"), best.alias("best")).groupBy("word").agg(F.sum("n").alias("n_near"), F.min("best").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from ``word`` by following ``forms`` (``word, form``).

    Each round doubles the steps taken. A form is far more frequent than its word, so chains are short and end.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """The common form of every word in the ``text`` column of ``docs``.

    Words are runs of Latin letters with A-Z lower-cased, of ``least_length`` letters and
    ``least_count`` occurrences at least. Returns ``word, form, root, n, n_near, form_n``.
    ``n_near`` counts the words one inserted, deleted or replaced letter away. The most
    frequent of them (of equally frequent ones the first by code points) is the ``form``
    if it is ``times`` as frequent as the word. ``root`` is the end of the chain of forms,
    the word itself if it has none. Null and empty texts have no words, repeated rows
    count again, other columns are ignored, and an empty table gives an empty result.
    """
    words = written(_word_counts(docs, least_length, least_count), "word-counts")
    near = words.join(_neighbours(words), "word", "left")
    common = -F.col("near.less") >= times * F.col("n")
    formed = written(
        near.select("word", F.when(common, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("near.less")).alias("form_n")),
        "word-forms",
    )
    roots = _roots(formed.filter("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
