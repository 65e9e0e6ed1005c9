"""Words of whole texts as 64-bit numbers, and fingerprints of word runs.

A word is a maximal run of bytes other than space and the ASCII controls 9 to
13 (``[^\\x20\\x09-\\x0D]+``).  ``bytes.split()`` splits on exactly these six
bytes, which ``str.split()`` does not, so texts are handled as UTF-8 bytes.
Everything here runs inside tasks, on one text or one block of texts at a time.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np

#: The word pattern, for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_KEEP = np.array([2**(8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_LONG_WORD = 512


def lower_ascii(raw: bytes) -> bytes:
    """``raw`` with A-Z lower-cased and every other byte unchanged."""
    return raw.translate(_LOWER)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of ``raw``."""
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = _BLANK[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def word_codes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word, read eight bytes at a time."""
    lanes = np.ndarray((len(raw) + 1,), "<u8", buffer=raw + bytes(8), strides=(1,))
    sizes = ends - starts
    codes = mix(sizes.astype(np.uint64) * np.uint64(_BASE))
    at = np.flatnonzero(sizes <= _LONG_WORD)
    done = 0
    while len(at):
        left = np.minimum(sizes[at] - done, 8)
        codes[at] = mix(codes[at] ^ (lanes[starts[at] + done] & _KEEP[left])) * np.uint64(_BASE)
        done += 8
        at = at[sizes[at] > done]
    for i in np.flatnonzero(sizes > _LONG_WORD):
        codes[i] = int.from_bytes(hashlib.blake2b(raw[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return codes


def codes_of(raw: bytes) -> np.ndarray:
    """The codes of all words of one text, in order."""
    return word_codes(raw, *word_bounds(raw))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of each run of ``length`` consecutive codes."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    room = 1 << max(12, len(codes).bit_length())
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, room)[:len(codes)], dtype=np.uint64, out=total[1:])
    return mix((total[length:] - total[:n]) * _powers(pow(_BASE, -1, 2**64), room)[:n])


def shingles(raw: bytes, length: int = 5) -> np.ndarray:
    """The distinct word runs of ``length`` of a lower-cased text, sorted.

    A text with fewer words gives its whole word sequence as one run; a text
    without words gives none.
    """
    codes = codes_of(lower_ascii(raw))
    if len(codes) == 0:
        return codes
    return np.unique(run_codes(codes, min(length, len(codes))))
