"""Hash the words of many texts at once.

Words are what white space (the space and bytes 9 to 13) separates. A word's
hash is a polynomial of its bytes modulo 2**64, read off a running sum over the
whole buffer, so no word becomes a Python object.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_powers = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, _BLOCK + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first word, with the total at the end.

    ``lower`` takes A to Z as a to z. Null texts have no words.
    """
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    joined = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), empty, space)
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][: len(joined) + 1]
    data = joined.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    values, found, firsts, at = _LOWER if lower else _VALUES, [], [], 0
    while at < len(data):
        size = _BLOCK
        while True:  # up to the last white space of the block, or on to the end of a longer word
            block = data[at : at + size]
            spaces = np.flatnonzero(_SPACE[block[-4096:]] if size == _BLOCK else _SPACE[block])
            if len(spaces):
                break
            size *= 2
        block = block[: spaces[-1] + 1 + (max(0, len(block) - 4096) if size == _BLOCK else 0)]
        up, down = _power_tables(len(block) + 1)
        change = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[block]])))
        first, last = change[::2], change[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[block] * up[: len(block)], dtype=np.uint64)])
        found.append(mixed((total[last] - total[first]) * down[first]))
        firsts.append(first + at)
        at += len(block)
    hashes = np.concatenate([np.zeros(0, np.uint64), *found])
    return hashes, np.searchsorted(np.concatenate([np.zeros(0, np.int64), *firsts]), ends - ends[0])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, by the place of its first word."""
    if len(words) < n:
        return words[:0]
    count = len(words) - n + 1
    h = np.full(count, n, np.uint64)
    for j in range(n):
        h = (h ^ words[j : j + count]) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return mixed(h)
