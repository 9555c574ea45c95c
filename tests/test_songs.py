"""Songs under several titles against union-find, and unit counts that no catalog can have."""

import unicodedata
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from tunetally.operators.songs import resolve_songs

SCHEMA = "account_id long, title string, isrc string, earnings_usd string"


def sale_rows():
    """Chains through codes and spellings, one account with most titles, and odd values."""
    rng = np.random.default_rng(2)
    rows = [(1, f"Link {i:03}", f"C{i + step}", str(i % 7)) for i in range(120) for step in (0, 1)]
    rows += [(int(rng.choice([2, 2, 3])), f"Song {rng.integers(90)}", f"R{rng.integers(60)}", f"{rng.integers(100) / 8}") for _ in range(150)]
    rows += [(4, title, code, "2") for title, code in [("Été", "a"), ("Été ", None), ("ÉTÉ", " "), ("  été", "nan"), ("Ete", " "), ("No  code", "nan"), ("no\tCODE", ""), ("", "b")]]
    return [*rows, (4, None, "a", "5"), (4, "Odd", "c", "$1"), (5, "Link 001", "C1", "1")]


def test_songs_are_the_connected_titles(spark):
    rows = sale_rows()
    parent, earned = {}, defaultdict(Decimal)

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for account, title, code, earnings in rows:
        if title is not None:
            earned[account, title] += Decimal(earnings) if "$" not in earnings else 0
            marks = ["title " + " ".join(unicodedata.normalize("NFC", title).lower().split())]
            marks += ["code " + code] if code and code.strip() not in ("", "nan") else []
            for mark in marks:
                parent[root((account, "mark", mark))] = root((account, "title", title))
    songs = defaultdict(list)
    for account, title in earned:
        songs[root((account, "title", title))].append((account, title))
    expected = {}
    for members in songs.values():
        best = min(members, key=lambda key: (-earned[key], key[1]))[1]
        expected |= {key: (earned[key], best, len(members), sum(earned[member] for member in members)) for key in members}
    found = resolve_songs(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {(r.account_id, r.title): (r.earnings, r.song_title, r.title_count, r.song_earnings) for r in found} == expected
    assert len(found) == len(expected) and max(r.title_count for r in found) == 120


def test_songs_of_no_lines(spark):
    assert resolve_songs(spark.createDataFrame([], SCHEMA)).count() == 0
