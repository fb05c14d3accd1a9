"""Words of many texts at once, as numbers that NumPy can work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BLOCK_CHARS = 1 << 23


def text_blocks(batches: Iterator[pd.DataFrame], text: str = "text") -> Iterator[pd.DataFrame]:
    """Rows in blocks of about ``BLOCK_CHARS`` characters, so that long texts do not add up in memory."""
    for batch in batches:
        filled = batch[text].str.len().fillna(0).cumsum() // BLOCK_CHARS
        for _, block in batch.groupby(filled, sort=False):
            yield block


def split_words(texts: list[str | None], letters: bytes | None = None) -> list[list[bytes]]:
    """UTF-8 words of each text, cut at ASCII white space; ``letters`` first replaces each byte by another."""
    raw = ((t or "").encode("utf-8", "surrogatepass") for t in texts)
    return [(r.translate(letters) if letters else r).split() for r in raw]


def numbered(split: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words one after another as numbers from 0, the distinct words by number, and the words per text."""
    words = np.array([w for s in split for w in s] + [None], object)[:-1]
    numbers, distinct = pd.factorize(words)
    return numbers.astype(np.int64), distinct, np.array([len(s) for s in split], np.int64)
