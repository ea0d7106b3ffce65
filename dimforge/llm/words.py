"""Words, word hashes and shingle sets of UTF-8 texts, computed with numpy on whole texts."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; other letters keep their case."""
    return text.lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MIX[0]
    h = (h ^ (h >> np.uint64(29))) * _MIX[1]
    return h ^ (h >> np.uint64(32))


def window_hashes(h: np.ndarray, size: int, starts: np.ndarray | None = None) -> np.ndarray:
    """One hash for each window of ``size`` consecutive hashes, in order; none if there are fewer.

    With ``starts``, only the windows that begin there.
    """
    n = len(h) - size + 1
    if n <= 0:
        return h[:0]
    out = h[:n].copy() if starts is None else h[starts]
    for i in range(1, size):
        out = mix(out) + (h[i:i + n] if starts is None else h[starts + i])
    return mix(out)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word windows.

    A text with one to ``size - 1`` words has a single shingle, its whole word
    sequence; a text without words has none.
    """
    h = word_hashes(words(text))
    if 0 < len(h) < size:
        return window_hashes(np.append(h, np.uint64(len(h))), len(h) + 1)
    return np.unique(window_hashes(h, size))
