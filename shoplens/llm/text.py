"""Words, word hashes and shingles of whole Arrow text columns, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: White space between words, as bytes.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Texts are worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20
#: Words are hashed in blocks of about so many bytes, which bounds memory and stays in the processor's cache.
BLOCK_BYTES = 1 << 16

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits of the input."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


def slices(ids: pa.Array, texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, bytes, offsets) of runs of texts, of about `size` bytes each; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ids = ids.to_numpy(zero_copy_only=False)
    if not len(ids):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(ids):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(ids))
        yield ids[first:last], data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's first word (one more entry than texts).

    `between` says for each byte value whether it separates words.
    """
    space = between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = edge.copy()
    before[1:] |= space
    after = edge
    after[:-1] |= space
    starts = np.flatnonzero(~space & before[:-1])
    ends = np.flatnonzero(~space & after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_hashes(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which `span_hashes` hashes any span of the bytes."""
    global _powers
    n = len(data)
    if len(_powers[0]) < n + 1:
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, x, np.uint64)])) for x in (_ODD, _INVERSE))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_BYTE if lower else _BYTE)[data] * _powers[0][:n], out=sums[1:])
    return sums, _powers[1]


def span_hashes(hashes: tuple[np.ndarray, np.ndarray], starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the spans' bytes, wherever the spans lie; slices stand for all places in a row."""
    sums, inverse = hashes
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with A-Z lower-cased, and each text's first word."""
    starts, ends, first = words(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        base = starts[k]
        last = max(int(np.searchsorted(ends, base + BLOCK_BYTES, "right")), k + 1)
        hashes[k:last] = span_hashes(prefix_hashes(data[base : ends[last - 1]], lower=True), starts[k:last] - base, ends[k:last] - base)
        k = last
    return hashes, first


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and each text's first one.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(first)
    total = len(hashes)
    joined = np.zeros(total, np.uint64)
    inside = np.repeat(first[1:], counts) - np.arange(total)  # words left in the text
    factor = 1
    for k in range(size):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        shifted = np.zeros(total, np.uint64)
        shifted[: max(total - k, 0)] = hashes[k:]
        joined += np.where(inside > k, (shifted + np.uint64(1)) * np.uint64(factor), np.uint64(0))
    keep = (inside >= size) | (np.repeat(counts, counts) < size) & (inside == np.repeat(counts, counts))
    made = np.concatenate([[0], np.cumsum(keep)])
    return mix(joined[keep]), made[first]
