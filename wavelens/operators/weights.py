"""Weights that make a part of the survey stand for the whole."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

import numpy as np

# Totals are met within a millionth; the search goes on to less, so that sums in another order agree.
TOLERANCE = 1e-6
AIM = 1e-10


def raking_factors(cells: Mapping[tuple[Hashable, ...], float], totals: Sequence[Mapping[Hashable, float]],
                   rounds: int = 10_000) -> dict[tuple[Hashable, ...], float] | None:
    """The factor for each cell's weights that brings every category to its total; None if there is none.

    ``cells`` are the weights per combination of categories, ``totals`` the wanted sums per variable.  A
    cell's factor is the product of one factor per category, found by scaling one variable after the
    other.  Categories without a cell are left out, and the other totals of their variable grow to keep the sum.
    """
    keys = list(cells)
    weights = start = np.array([cells[k] for k in keys])
    variables = []
    for v, wanted in enumerate(totals):
        names = sorted({k[v] for k in keys}, key=str)
        target = np.array([wanted[name] for name in names])
        place = np.array([names.index(k[v]) for k in keys])
        variables.append((place, target * (sum(wanted.values()) / target.sum())))
    for _ in range(rounds):
        for place, target in variables:
            weights = weights * (target / np.bincount(place, weights))[place]
        error = max(np.max(np.abs(np.bincount(place, weights) / target - 1)) for place, target in variables)
        if error < AIM:
            break
    if not error < TOLERANCE:
        return None
    return dict(zip(keys, (weights / start).tolist(), strict=True))
