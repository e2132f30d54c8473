"""Words of a text as hashes, computed for all of them at once."""

from __future__ import annotations

import numpy as np

#: Bytes of a text that are hashed at a time, unless one word is longer.
BLOCK = 1 << 17
MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = 0xD1342543DE82EF95
#: The powers for one block, computed once in each process. Not a functools.cache, which workers could not load.
_KEPT: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a factor and of its inverse, modulo 2**64."""
    if count in _KEPT:
        return _KEPT[count]
    both = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        steps = np.full(count, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    if count == BLOCK:
        _KEPT[count] = both[0], both[1]
    return both[0], both[1]


def word_hashes(text: str, blanks: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a text, with A-Z in lower case, and the words' lengths in bytes.

    Words lie between ASCII blanks. ``blanks`` is a table for bytes.translate that turns further bytes, after lower-casing, into
    blanks. A word's hash is a polynomial of its bytes, moved to where the text begins, so equal words
    have equal hashes wherever they stand.
    """
    lower = text.encode().lower()
    # The blanks around the text give every word a beginning and an end inside it.
    raw = np.frombuffer(b" " + (lower.translate(blanks) if blanks else lower) + b" ", np.uint8)
    blank = (raw == 32) | (raw - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    # No byte counts as 0, so that every byte of a word has its part in the hash; UTF-8 never holds 255.
    raw = raw + np.uint8(1)
    hashes = np.empty(len(starts), np.uint64)
    cuts = [*np.searchsorted(starts, np.arange(0, len(raw), BLOCK)).tolist(), len(starts)]
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        if first < last:
            at = edges[2 * first : 2 * last]
            begin, end = int(at[0]), int(at[-1]) + 1
            # Only a word that reaches past its block needs more powers.
            up, down = _powers(BLOCK if end - begin <= BLOCK else 1 << (end - begin).bit_length())
            at = at - begin
            hashes[first:last] = np.add.reduceat(raw[begin:end] * up[: end - begin], at)[::2] * down[at[::2]]
    hashes = (hashes ^ (hashes >> np.uint64(32)) ^ lengths.astype(np.uint64)) * MIX
    return hashes ^ (hashes >> np.uint64(29)), lengths
