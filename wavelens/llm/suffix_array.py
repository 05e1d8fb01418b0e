"""Suffix arrays by the difference-cover algorithm."""

from __future__ import annotations

import math

import numpy as np


def _order(*keys: np.ndarray) -> np.ndarray:
    """Order by several keys below 2^21, the first one first; packed into one number where they fit."""
    if len(keys) <= 3 and all(k.max(initial=0) < 1 << 21 for k in keys):
        packed = np.zeros(len(keys[0]), np.int64)
        for k in keys:
            packed = packed << 21 | k
        return np.argsort(packed, kind="stable")
    return np.lexsort(keys[::-1])


def _smaller(ranked: tuple[np.ndarray, ...], others: tuple[np.ndarray, ...]) -> np.ndarray:
    """How many rows of ``ranked`` come before each row of ``others``; both are sorted, by the first key first.

    Rows are compared as single numbers where those fit 63 bits, and else key by key in a common sort.
    """
    widths = [int(max(a.max(initial=0), b.max(initial=0))) + 1 for a, b in zip(ranked, others, strict=True)]
    if math.prod(widths) >= 1 << 63:
        order = np.lexsort([np.concatenate(k) for k in zip(others, ranked, strict=True)][::-1])
        return np.flatnonzero(order < len(others[0])) - np.arange(len(others[0]))
    a, b = ranked[0], others[0]
    for width, x, y in zip(widths[1:], ranked[1:], others[1:], strict=True):
        a, b = a * width + x, b * width + y
    return np.searchsorted(a, b)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (positive numbers) in lexicographic order.

    Suffixes that do not start at a multiple of three are the sample: their triples are sorted and
    named, and the names' own suffix array ranks them.  A remaining suffix is its first symbol and a
    ranked one; it is placed among the sample by counting the smaller ones of either residue.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    t = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    # One more sample position after the text keeps the two residues' names apart.
    ones = np.arange(1, n + (n % 3 == 1), 3)
    twos = np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triple = t[sample], t[sample + 1], t[sample + 2]
    order = _order(*triple)
    new = np.zeros(len(sample), bool)
    for key in triple:
        new[1:] |= key[order][1:] != key[order][:-1]
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(new) + 1
    if names[order[-1]] < len(sample):
        order = suffix_array(names)
    sample = sample[order]
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]

    rest = np.arange(0, n, 3)
    rest = rest[_order(t[rest], rank[rest + 1])]
    first, second = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = _smaller((t[first], rank[first + 1]), (t[rest], rank[rest + 1]))
    before += _smaller((t[second], t[second + 1], rank[second + 2]), (t[rest], t[rest + 1], rank[rest + 2]))
    merged = np.empty(n, np.int64)
    places = before + np.arange(len(rest))
    merged[places] = rest
    others = np.ones(n, bool)
    others[places] = False
    merged[others] = sample
    return merged


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each position on also start at another position.

    Equal prefixes are neighbours in the suffix array, so only adjacent suffixes are compared.
    """
    order = suffix_array(symbols)
    # As many symbols as fit one number are compared at a time; nothing equals the 0 after the end.
    bits = int(symbols.max(initial=1)).bit_length()
    width = min(63 // bits, length)
    words = np.zeros(len(symbols) + length, np.int64)
    words[:len(symbols)] = symbols
    padded = words.copy()
    for at in range(1, width):
        words <<= bits
        words[:-at] |= padded[at:]
    a, b = order[:-1], order[1:]
    for at in [*range(0, length - width, width), length - width]:
        same = words[a + at] == words[b + at]
        if not same.all():
            a, b = a[same], b[same]
    repeated = np.zeros(len(symbols), bool)
    repeated[a] = repeated[b] = True
    return repeated
