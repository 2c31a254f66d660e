"""Word shingles of many texts at once, as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
# A random number per byte, the same for a letter in upper and lower case (A-Z).
_CODES = np.array([xxhash.xxh64_intdigest(bytes([b]).lower(), 1) for b in range(256)], np.uint64)
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BORDER = np.uint64(0xD6E8FEB86659FD93)  # added where a word starts, so "a bc" and "ab c" differ


def mixed(hashes: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hashes in which every bit depends on all bits of those given."""
    hashes = (hashes ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(29))


def powers_of(base: int, most: int) -> np.ndarray:
    """The powers 0 to ``most`` of a number, modulo 2**64."""
    factors = np.full(most + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def shingle_sets(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ordered, one text after the other, and how many each has.

    A shingle is a run of ``size`` words, A-Z in lower case; a text with fewer
    words has one of all of them, one without words none.
    """
    text = np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    filled = ~_BLANK[text]
    edges = np.flatnonzero(np.diff(filled, prepend=False))
    start, end = edges[::2], edges[1::2]
    words_until = np.searchsorted(start, np.cumsum([len(t or b"") + 1 for t in texts]))
    words = np.diff(words_until, prepend=0)
    # The hash of a run of words is a difference of sums over all bytes before its ends.
    place = np.concatenate([[0], np.cumsum(end - start)])
    codes = _CODES[text[filled]]
    codes[place[:-1]] += _BORDER
    codes *= powers_of(_STEP, len(codes))[:-1]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])[place]
    shift = powers_of(pow(_STEP, -1, 1 << 64), len(codes))[place]

    count = np.where(words > size, words - size + 1, np.minimum(words, 1))
    doc = np.repeat(np.arange(len(texts)), count)
    first = np.arange(len(doc)) + np.repeat(words_until - words - np.cumsum(count) + count, count)
    hashes = mixed((sums[np.minimum(first + size, words_until[doc])] - sums[first]) * shift[first])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.bincount(doc[new], minlength=len(texts))
