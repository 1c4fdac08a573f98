"""Array hashing of words and character runs: whole texts at a time, a few operations per character."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

# Any large odd numbers do; the first has an inverse modulo 2**64, as every odd number has.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

BLANK, WORD, SIGN = 0, 1, 2


@cache
def _classes() -> np.ndarray:
    """Class of each code point up to 0xFFFF; the last entry stands for all higher ones."""
    kinds = {"L": WORD, "M": WORD, "N": WORD, "Z": BLANK, "C": BLANK}
    return np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x10000)], np.uint8)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(12, length.bit_length())
    return _powers(int(_BASE), size)[:length], _powers(int(_INVERSE), size)[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that each bit of the result depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    """The lower-case text as an array of code points."""
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def token_hashes(text: str, signs: bool = False) -> np.ndarray:
    """Hashes of the words of a text, in order; with ``signs`` also of the runs of punctuation."""
    points = code_points(text)
    if not len(points):
        return np.zeros(0, np.uint64)
    kinds = _classes()[np.minimum(points, 0xFFFF)]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    starts = np.concatenate(([0], edges))
    ends = np.concatenate((edges, [len(points)]))
    keep = kinds[starts] != BLANK if signs else kinds[starts] == WORD
    starts, ends = starts[keep], ends[keep]
    powers, inverses = _power_tables(len(points))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((points + np.uint64(1)) * powers, dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` neighbours."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, length):
        out *= _BASE
        out += hashes[k : k + count]
    return out


def letter_runs(text: str, lengths: range) -> np.ndarray:
    """Hashes of all runs of ``lengths`` characters, with every stretch between words as one blank."""
    points = code_points(text)
    inside = _classes()[np.minimum(points, 0xFFFF)] == WORD
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    letters = np.concatenate(([32], np.where(inside, points, 32)[keep], [32])).astype(np.uint64)
    return np.concatenate([mix(runs(letters, k)) for k in lengths])
