"""Exact integer allocation of places among classes (largest remainder)."""

from __future__ import annotations

import math
from fractions import Fraction


def exact_fraction(value: float | str | Fraction) -> Fraction:
    """The decimal the caller wrote (0.2 means 1/5, not the nearest double)."""
    if isinstance(value, Fraction):
        return value
    return Fraction(str(value))


def ceil_share(fraction: float | str | Fraction, total: int) -> int:
    return math.ceil(exact_fraction(fraction) * total)


def largest_remainder(places: int, sizes: dict[str, int]) -> dict[str, int]:
    """Share ``places`` among classes in proportion to ``sizes``.

    Each class gets the floor of its exact share; the places left go one each
    to the largest fractional parts, ties by class name ascending.
    """
    total = sum(sizes.values())
    if places < 0 or places > total:
        raise ValueError(f"cannot allocate {places} places among {total} items")
    if total == 0:
        return {c: 0 for c in sizes}
    shares = {c: Fraction(places * n, total) for c, n in sizes.items()}
    out = {c: math.floor(s) for c, s in shares.items()}
    left = places - sum(out.values())
    order = sorted(sizes, key=lambda c: (-(shares[c] - out[c]), c))
    for c in order[:left]:
        out[c] += 1
    return out
