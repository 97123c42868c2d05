"""Hashed character n-grams of words, computed for many words at once."""

from __future__ import annotations

import numpy as np

MIN_LENGTH, MAX_LENGTH = 3, 5

_MULTIPLIER = np.uint32(0x9E3779B1)
_MIXER = np.uint32(0x85EBCA6B)


def subword_buckets(words: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The character n-grams of non-empty words: the word each belongs to (its
    position in ``words``) and its bucket, one of ``2 ** bits``.

    Words get a start and an end mark first, so every word has at least one
    n-gram of the smallest length.
    """
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marked = "<" + "><".join(words) + ">"
    chars = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))
    hashes, owners, buckets = chars, [], []
    for n in range(2, MAX_LENGTH + 1):
        hashes = hashes[:-1] * _MULTIPLIER + chars[n - 1 :]
        if n >= MIN_LENGTH:
            inside = np.flatnonzero(left[: len(hashes)] >= n)
            mixed = hashes[inside]
            mixed = (mixed ^ (mixed >> np.uint32(15))) * _MIXER
            owners.append(owner[inside])
            buckets.append((mixed >> np.uint32(32 - bits)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)
