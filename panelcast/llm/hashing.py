"""Hash all words of many texts at once, on arrays of bytes."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# White space in ASCII, and everything in ASCII that is neither letter, digit nor underscore.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not (chr(b).isalnum() or b == 95) for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hash_words(texts: list[bytes], between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words end to end, and how many each text has.

    ``between`` marks the bytes that separate words. A-Z count as lower case. A
    word's hash is a polynomial in its bytes, taken from running sums over all the data.
    """
    data = np.frombuffer(b" ".join(texts).lower() + b" ", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    gap = between[data]
    turn = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    turn = turn if gap[0] else np.r_[0, turn]
    first, last = turn[::2], turn[1::2]
    running = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(ODD, len(data)))]
    word = mix((running[last] - running[first]) * powers(INVERSE, len(data))[first] + (last - first).astype(np.uint64))
    return word, np.bincount(np.searchsorted(ends, first, side="right"), minlength=len(texts))
