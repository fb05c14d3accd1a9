"""Hashed word shingles: a NumPy form for tasks that work on whole sets, and a native column form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
_POWERS = np.cumprod(np.full(64, _BASE), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that equal bits of the inputs do not survive."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word (a run of characters other than ASCII white space), A-Z taken as a-z."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = ~_SPACE[raw]
    places = np.flatnonzero(inside)
    if not len(places):
        return np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    lengths = np.diff(first, append=len(places))
    offsets = np.arange(len(places)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else np.cumprod(np.full(longest, _BASE), dtype=np.uint64)
    return mix(np.add.reduceat(_BYTES[raw[places]] * powers[offsets], first))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all ``words``-word shingles; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total * _BASE + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(total)


def shingle_column(text: Column, words: int) -> Column:
    """Hashes of all ``words``-word shingles of a text as an array column, repeats included.

    Words are runs of letters and digits in lower case, so punctuation and case
    do not hide a passage. A shorter text is one shingle; a null or wordless
    text has none.
    """
    runs = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = F.transform(runs, lambda w: F.xxhash64(w))

    def at_every_start(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0)))
        return F.when(F.size(h) > 0, F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)])))

    held = F.transform(F.array(hashed), at_every_start)
    return F.coalesce(held[0], F.array().cast("array<bigint>"))
