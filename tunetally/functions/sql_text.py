"""Text helpers for the DuckDB reference SQL kept beside the queries.

They spell the same rounding and rate rules as ``tunetally.functions.columns``
in DuckDB syntax: half-to-even rounding of doubles by scaling, decimals
rounded exactly, and explicit zero-denominator branches.
"""

from __future__ import annotations


def dbl(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def r_even(x: str, digits: int) -> str:
    """Half-to-even rounding of a double at ``digits`` decimals."""
    scale = f"CAST({10 ** digits} AS DOUBLE)"
    return f"(round_even({dbl(x)} * {scale}, 0) / {scale})"


def money(x: str, digits: int = 2) -> str:
    """Half-to-even rounding of a decimal, as a double."""
    return f"CAST(round_even({x}, {digits}) AS DOUBLE)"


def pct(num: str, den: str, digits: int = 1) -> str:
    """Rounded 100 * num / den; null when den is 0."""
    return r_even(f"CAST(100 AS DOUBLE) * {dbl(num)} / NULLIF({dbl(den)}, 0)", digits)


def rate(g: str, q: str, zero_units: str = "zero") -> str:
    """Unrounded g / q; 0 for no lines or 0/0; 0 or null for x/0."""
    on_zero = "CAST(0 AS DOUBLE)" if zero_units == "zero" else f"CASE WHEN COALESCE({dbl(g)}, 0) = 0 THEN CAST(0 AS DOUBLE) END"
    return f"(CASE WHEN COALESCE({dbl(q)}, 0) = 0 THEN {on_zero} ELSE {dbl(g)} / {dbl(q)} END)"


def big(x: str) -> str:
    return f"CAST({x} AS BIGINT)"
