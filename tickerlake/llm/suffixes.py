"""Suffix arrays by induced sorting, a bucket of suffixes at a time."""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one that starts a symbol later.

    Runs of one symbol go by what follows them; the last suffix counts as larger.
    """
    step = np.append(np.sign(np.diff(text.astype(np.int32))), -1)
    changes = np.flatnonzero(step)
    return step[changes[np.searchsorted(changes, np.arange(len(text)))]] > 0


def spread(text: np.ndarray, found: np.ndarray, waiting: list[list[np.ndarray]]) -> None:
    """Hand suffixes on to the buckets of their first symbols, in order."""
    symbols = text[found]
    order = np.argsort(symbols, kind="stable")
    found, symbols = found[order], symbols[order]
    cuts = np.flatnonzero(np.diff(symbols)) + 1
    for part in np.split(found, cuts) if len(found) else []:
        waiting[text[part[0]]].append(part)


def sweep(
    text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], symbols: range, first: int | None = None
) -> list[np.ndarray]:
    """Sort one type of suffix from the other, bucket by bucket.

    A suffix of the ``wanted`` type takes the place among its bucket that the
    suffix after it has among all, and that one lies in a bucket swept before,
    or earlier in the same one. ``first`` has no suffix after it and leads its
    bucket.
    """
    waiting: list[list[np.ndarray]] = [[] for _ in seeds]
    if first is not None:
        waiting[text[first]].append(np.array([first]))
    swept = seeds[:]
    for symbol in symbols:
        parts, front = [], np.concatenate(waiting[symbol] or [seeds[symbol][:0]])
        while len(front):
            parts.append(front)
            before = front[front > 0] - 1
            before = before[wanted[before]]
            same = text[before] == symbol
            front = before[same]
            spread(text, before[~same], waiting)
        before = seeds[symbol][seeds[symbol] > 0] - 1
        spread(text, before[wanted[before]], waiting)
        swept[symbol] = np.concatenate(parts) if parts else seeds[symbol][:0]
    return swept


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray, n_symbols: int) -> np.ndarray:
    """All suffixes in order, if the leftmost smaller ones come in order."""
    seeds: list[list[np.ndarray]] = [[leftmost[:0]] for _ in range(n_symbols)]
    spread(text, leftmost, seeds)
    large = sweep(text, ~small, [np.concatenate(s) for s in seeds], range(n_symbols), len(text) - 1)
    low = sweep(text, small, [part[::-1] for part in large], range(n_symbols - 1, -1, -1))
    return np.concatenate([part for s in range(n_symbols) for part in (large[s], low[s][::-1])])


def named(text: np.ndarray, places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the stretches between leftmost smaller suffixes, equal ones alike.

    ``order`` has the places sorted by their stretch, ``places`` by text.
    """
    next_place = np.append(places[1:], len(text) - 1)
    size = np.zeros(len(text), np.int64)
    size[places] = next_place - places + 1
    a, b = order[:-1], order[1:]
    equal = size[a] == size[b]
    at, step = np.flatnonzero(equal), 0
    while len(at):
        differ = text[a[at] + step] != text[b[at] + step]
        equal[at[differ]] = False
        step += 1
        at = at[~differ & (size[a[at]] > step)]
    rank = np.zeros(len(text), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(~equal)])
    return rank[places]


def ranked(names: np.ndarray) -> np.ndarray:
    """Ranks of the suffixes of ``names``; each round doubles what a rank covers."""
    width = 1
    while len(names) and names.max() < len(names) - 1:
        after = np.append(names[width:] + 1, np.zeros(min(width, len(names)), np.int64))
        _, names = np.unique(names * (len(names) + 1) + after, return_inverse=True)
        width *= 2
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an array of small numbers, in sorted order."""
    if not len(text):
        return np.zeros(0, np.int64)
    small, n_symbols = smaller_than_next(text), int(text.max()) + 1
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost):
        # Sorted by first symbols alone, they come out sorted up to the next one.
        rough = induce(text, small, leftmost, n_symbols)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        ranks = ranked(named(text, leftmost, rough[is_leftmost[rough]]))
        leftmost = leftmost[np.argsort(ranks)]
    return induce(text, small, leftmost, n_symbols)
