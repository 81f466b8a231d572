"""Word hashes of long texts."""

import tracemalloc

import numpy as np

from shoplens.llm import text as tx


def test_word_hashes_in_little_memory():
    words = [b"Word%d" % k for k in range(150_000)] + [b"x" * 200_000, b"end"]
    data = np.frombuffer(b" ".join(words), np.uint8)
    tracemalloc.start()
    hashes, first = tx.word_hashes(data, np.array([0, len(data)]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert first.tolist() == [0, len(words)]
    assert most < 12 * len(data)
    for k in (0, 77, 149_999, 150_000, 150_001):
        alone = np.frombuffer(words[k].lower(), np.uint8)
        assert tx.word_hashes(alone, np.array([0, len(alone)]))[0].tolist() == [hashes[k]]
