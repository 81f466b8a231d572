"""Suffix arrays of byte strings by induced sorting, each step of it on whole numpy arrays."""

from __future__ import annotations

import numpy as np

from shoplens.llm import text as tx


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last character is the least and counts as such."""
    n = len(s)
    differs = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)
    at = differs[np.searchsorted(differs, np.arange(n))]
    smaller = np.ones(n, bool)
    inner = at < n - 1
    smaller[inner] = s[at[inner]] < s[at[inner] + 1]
    return smaller


def _place(order: np.ndarray, ends: np.ndarray, chars: np.ndarray, found: np.ndarray, step: int) -> None:
    """Append suffixes, in the order found, to their characters' buckets; step -1 fills these from the back."""
    by_char = np.argsort(chars, kind="stable")
    chars = chars[by_char]
    counts = np.bincount(chars, minlength=len(ends))
    rank = np.arange(len(chars)) - (np.cumsum(counts) - counts)[chars]
    order[ends[chars] + step * rank] = found[by_char]
    ends += step * counts


def _induce(s: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, from that of the leftmost smaller ones: first the larger ones, left to right, then the smaller ones, right to left."""
    sizes = np.bincount(s)
    heads = np.cumsum(sizes) - sizes
    tails = heads + sizes - 1
    order = np.empty(len(s), np.int64)
    by_char = np.argsort(s[leftmost], kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(s[leftmost], minlength=len(sizes)))])
    leftmost = leftmost[by_char]

    def before(found: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray]:
        found = found[found > 0] - 1
        found = found[smaller[found] == kind]
        return found, s[found]

    ends = heads.copy()
    for c in np.flatnonzero(sizes):
        at = heads[c]
        while at < ends[c]:  # those of the same character come in waves
            wave = order[at : ends[c]]
            at = ends[c]
            found, chars = before(wave, False)
            own = found[chars == c]
            order[at : at + len(own)] = own
            ends[c] += len(own)
        found, chars = before(np.concatenate([order[heads[c] : ends[c]], leftmost[starts[c] : starts[c + 1]]]), False)
        _place(order, ends, chars[chars > c], found[chars > c], 1)
    larger = ends
    ends = tails.copy()
    for c in np.flatnonzero(sizes)[::-1]:
        if c == 0:
            order[0] = len(s) - 1
            continue
        at = tails[c]
        while at > ends[c]:
            wave = order[ends[c] + 1 : at + 1][::-1]
            at = ends[c]
            found, chars = before(wave, True)
            own = found[chars == c]
            order[at - len(own) + 1 : at + 1] = own[::-1]
            ends[c] -= len(own)
        found, chars = before(np.concatenate([order[ends[c] + 1 : tails[c] + 1][::-1], order[heads[c] : larger[c]][::-1]]), True)
        _place(order, ends, chars[chars < c], found[chars < c], -1)
    return order


def suffix_array(data: np.ndarray, hashes: tuple[np.ndarray, np.ndarray], depth: int) -> np.ndarray:
    """Starts of the suffixes of `data` (bytes) in order of their first `depth` bytes.

    `hashes` are the data's `prefix_hashes`. The substrings between leftmost smaller suffixes are
    sorted by inducing and named; the names' sequence is sorted in the same way for more and more
    names ahead, until all differ or the depth is reached; the rest is induced from it.
    """
    s = np.append(data.astype(np.int64) + 1, 0)
    smaller = _smaller_than_next(s)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        order = _induce(s, smaller, leftmost)
        is_leftmost = np.zeros(len(s), bool)
        is_leftmost[leftmost] = True
        by_substring = order[is_leftmost[order]]
        which = np.searchsorted(leftmost, by_substring)
        ends = np.minimum(np.append(leftmost, len(data))[which + 1] + 1, len(data))
        begins = np.minimum(by_substring, len(data))
        named = tx.span_hashes(hashes, begins, ends)
        new = np.ones(len(named), np.int64)
        new[1:] = (named[1:] != named[:-1]) | (np.diff(ends - begins) != 0)
        new[0] = 0
        rank = np.empty(len(leftmost), np.int64)
        rank[which] = np.cumsum(new)
        ahead = 1
        while rank.max() < len(rank) - 1 and 2 * ahead < 2 * depth:
            later = np.zeros(len(rank), np.int64)
            later[:-ahead] = rank[ahead:] + 1 if ahead < len(rank) else 0
            both = rank * (len(rank) + 1) + later
            _, rank = np.unique(both, return_inverse=True)
            ahead *= 2
            if ahead >= len(rank):
                break
        leftmost = leftmost[np.argsort(rank, kind="stable")]
    return _induce(s, smaller, leftmost)[1:]


def common_prefixes(order: np.ndarray, hashes: tuple[np.ndarray, np.ndarray], size: int, most: int) -> np.ndarray:
    """In text order: how many bytes, up to `most`, each suffix shares with the one before it in `order`."""
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(before >= 0)
    shared = np.zeros(size, np.int64)
    step = 1 << (most.bit_length() - 1)
    while step:
        a, b = at + shared[at], before[at] + shared[at]
        fits = (np.maximum(a, b) + step <= size) & (shared[at] + step <= most)
        a, b, there = a[fits], b[fits], at[fits]
        same = tx.span_hashes(hashes, a, a + step) == tx.span_hashes(hashes, b, b + step)
        shared[there[same]] += step
        step >>= 1
    return shared
