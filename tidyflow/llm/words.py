"""Words of a text as arrays of hashes, computed for whole texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words made of digits, letters and any character beyond ASCII.
ALNUM = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Bytes of words that white space (space, tab to carriage return) parts.
NOT_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed, unrelated 64-bit values."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * _ODD)


_BYTE_VALUES = seeds(256, 1000)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = int(_ODD)
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(1 << bits, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def word_spans(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = is_word[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _blocks(data: np.ndarray, is_word: np.ndarray):
    """Pieces of about ``BLOCK`` bytes that end between words."""
    start = 0
    while start < len(data):
        end = min(start + BLOCK, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~is_word[data[start:end]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
                break
            end = min(end + BLOCK, len(data))
        yield data[start:end]
        start = end


def _substring_hashes(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per piece of ``block``, the same wherever the piece stands."""
    powers, inverse = _powers(max(20, len(block).bit_length()))
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[block] * powers[: len(block)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(text: str | None, is_word: np.ndarray = ALNUM, fold_case: bool = True) -> np.ndarray:
    """One 64-bit hash per word of the whole text, in order; none for a null text.

    ``fold_case`` ignores the case of A to Z.  Temporary arrays are bounded
    by ``BLOCK`` (or the longest single word), whatever the text's length.
    """
    if not text:
        return np.empty(0, dtype=np.uint64)
    raw = text.encode("utf-8", "replace")
    data = np.frombuffer(raw.lower() if fold_case else raw, dtype=np.uint8)
    found = []
    for block in _blocks(data, is_word):
        starts, ends = word_spans(block, is_word)
        if len(starts):
            found.append(_substring_hashes(block, starts, ends))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def start_hashes(text: str | None, lengths: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Per length, hashes of the words' first bytes up to it, a bounded block of the text at a time.

    Case is ignored for all letters.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
    for block in _blocks(data, ALNUM):
        starts, ends = word_spans(block, ALNUM)
        if len(starts):
            yield _substring_hashes(
                block, np.tile(starts, len(lengths)), np.concatenate([np.minimum(ends, starts + n) for n in lengths])
            )


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; a text of fewer words, but not none, is one run."""
    if len(words) == 0:
        return words
    n = min(n, len(words))
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out *= _ODD
        out += words[k : len(words) - n + 1 + k]
    return mix(out + np.uint64(n))
