"""Hashed word shingles and MinHash bands of texts, vectorised over the bytes of one text."""

from __future__ import annotations

import hashlib
import math

import numpy as np

_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(256, _PRIME, dtype=np.uint64))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per white-space separated word of the lower-cased text, in text order."""
    raw = np.frombuffer(" ".join(text.lower().split()).encode("utf-8", "surrogatepass"), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    spaces = np.flatnonzero(raw == 32)
    starts = np.concatenate(([0], spaces + 1))
    lengths = np.diff(np.concatenate((starts, [len(raw) + 1])))
    place = np.arange(len(raw)) - np.repeat(starts, lengths)[: len(raw)]
    terms = (raw.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 255]
    if lengths.max() > 256:
        terms *= np.uint64(1) + (place >> 8).astype(np.uint64) * _MIX
    terms[spaces] = 0
    return _mixed(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of `words` words.

    A text of fewer words counts as one shingle of all its words; a text without words has none.
    """
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, np.uint64(width), dtype=np.uint64)
    for k in range(width):
        total = total * _PRIME + hashes[k : k + count]
    return np.unique(_mixed(total))


def fingerprint(shingles: np.ndarray) -> bytes:
    """A 128-bit digest that equal shingle sets share."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def bands_for(similarity: float, recall: float, max_hashes: int = 144) -> tuple[int, int]:
    """Bands and rows that make a pair of this Jaccard similarity share a band with this probability.

    The most rows whose hashes stay within `max_hashes`: more rows let fewer unlike pairs through.
    """
    for rows in range(max_hashes, 0, -1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows) or -1e-300)))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no banding within max_hashes reaches the recall")


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """The MinHash bands of a non-empty set of shingles as signed 64-bit integers.

    Each hash function multiplies the shingles, which are well mixed already, by an odd factor of its own, so
    that the bands of small sets are as independent as those of large ones.
    """
    factors = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * _MIX) | np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):  # one slice of products fits the processor's cache
        np.minimum(least, np.multiply.outer(factors, shingles[at : at + 512]).min(axis=1), out=least)
    total = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(rows, bands):
        total = _mixed(total * _PRIME + row)
    return total.view(np.int64)
