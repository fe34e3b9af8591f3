"""Suffix arrays by induced sorting, and permuted common prefixes, with numpy.

Induced sorting puts suffixes in order from a few of them: the leftmost of each
rising stretch.  Their substrings are sorted and named, the string of names is
sorted by the same method, and one sweep from the left and one from the right
place all other suffixes.  A sweep handles as many neighbouring suffixes at a time
as are known, and is linear in the length of the text.
"""

from __future__ import annotations

import numpy as np

_AT_FIRST = 256


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last suffix, a sentinel, counts as such."""
    place = np.arange(len(text))
    differs = np.r_[text[:-1] != text[1:], True]
    decides = np.minimum.accumulate(np.where(differs, place, len(text))[::-1])[::-1]
    return np.r_[text[:-1] < text[1:], True][decides]


def _sweep(order: np.ndarray, open_slots: np.ndarray, free: np.ndarray, text: np.ndarray, wanted: np.ndarray) -> None:
    """Place the ``wanted`` predecessors of suffixes, in the order in which these stand, at their symbols' ``free`` slots."""
    at, ahead = 0, _AT_FIRST
    while at < len(order):
        known = order[at:at + ahead]
        gaps = (known < 0) & open_slots[at:at + ahead]
        first_gap = int(gaps.argmax())
        if gaps[first_gap]:
            known, ahead = known[:first_gap], max(_AT_FIRST, 2 * first_gap)
        else:
            ahead *= 2
        at += len(known)
        before = known[known > 0] - 1
        before = before[wanted[before]]
        if not len(before):
            continue
        symbols = text[before]
        by_symbol = np.argsort(symbols, kind="stable")
        symbols = symbols[by_symbol]
        new = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        sizes = np.diff(np.r_[new, len(symbols)])
        slots = free[symbols] + np.arange(len(symbols)) - np.repeat(new, sizes)
        order[slots] = before[by_symbol]
        free[symbols[new]] += sizes


def _induce(text: np.ndarray, rising: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given the leftmost rising ones in order."""
    n, sizes = len(text), np.bincount(text)
    ends, falling = np.cumsum(sizes), np.bincount(text[~rising], minlength=len(sizes))
    starts = ends - sizes
    order = np.full(n, -1)
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    seeds = np.bincount(text[leftmost], minlength=len(sizes))
    order[np.repeat(ends - np.cumsum(seeds), seeds) + np.arange(len(leftmost))] = by_symbol
    falls = np.arange(n) < np.repeat(starts + falling, sizes)
    _sweep(order, falls, starts.copy(), text, ~rising)
    order[~falls] = -1
    order[0] = n - 1
    free = n - ends
    free[0] += 1  # the sentinel is in place
    _sweep(order[::-1], ~falls[::-1], free, text, rising & (np.arange(n) < n - 1))
    return order


def _names(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of each leftmost rising suffix's substring (up to the next one), equal for equal substrings."""
    ends = np.empty(len(text), "i8")
    ends[leftmost] = np.r_[leftmost[1:], leftmost[-1]]
    a, b = ordered[:-1], ordered[1:]
    length = ends[b] - b
    same = ends[a] - a == length
    pairs, offset = np.flatnonzero(same), 0
    while len(pairs):
        equal = text[a[pairs] + offset] == text[b[pairs] + offset]
        same[pairs[~equal]] = False
        pairs, offset = pairs[equal], offset + 1
        pairs = pairs[length[pairs] >= offset]
    names = np.empty(len(text), "i8")
    names[ordered] = np.r_[0, np.cumsum(~same)]
    return names[leftmost]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order.  The last symbol must be 0 and occur nowhere else."""
    if len(text) == 1:
        return np.zeros(1, "i8")
    rising = _rising(text)
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    ordered = _induce(text, rising, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = ordered[is_leftmost[ordered]]
    names = _names(text, leftmost, ordered)
    if names.max() + 1 < len(names):
        ordered = leftmost[suffix_array(names)]
    return _induce(text, rising, ordered)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the symbols it shares with the suffix before it in ``order``.

    Where the symbols before two neighbours agree, the value is one less than at
    the place before, so only the other places are compared.  ``text`` holds bytes.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    compared = np.r_[True, text[:-1] != text[before[1:] - 1]] | (before <= 0)
    padded, eight = np.r_[text, np.zeros(8, text.dtype)], np.zeros(n, "<u8")
    for i in range(8):
        eight |= padded[i:i + n].astype("u8") << np.uint64(8 * i)
    places = np.flatnonzero(compared & (before >= 0))
    shared, open_ = np.zeros(n, "i8"), np.arange(len(places))
    found = np.zeros(len(places), "i8")
    while len(open_):
        a = places[open_] + found[open_]
        differ = eight[a] ^ eight[before[places[open_]] + found[open_]]
        lowest = differ & (~differ + np.uint64(1))
        found[open_] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3)
        open_ = open_[differ == 0]
    shared[places] = found
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return shared[last] + last - np.arange(n)
