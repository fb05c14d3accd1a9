"""Find and collapse periodic runs of words, such as a phrase that a broken page repeats many times over."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sonara.llm.words import numbered, split_words, text_blocks
from sonara.session import ship_code

REPEATS = 4
SHORTEST = 6
PERIOD = 13
COVER = np.array([0, 1, 3, 9])

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _shifts() -> np.ndarray:
    """For positions i and j by remainder: the fewest steps after which both stand on sampled positions."""
    sampled = np.isin(np.arange(PERIOD), COVER)
    steps = np.arange(PERIOD)
    i, j = np.meshgrid(steps, steps, indexing="ij")
    return np.argmax(sampled[(i[..., None] + steps) % PERIOD] & sampled[(j[..., None] + steps) % PERIOD], axis=2)


SHIFT = _shifts()


class CommonExtension:
    """Lengths of common extensions of any two positions of a word sequence.

    Only suffixes at difference-cover positions are sorted. Any two positions
    reach such positions after the same few steps, so a query compares these few
    words and then takes a range minimum over the sorted suffixes.
    """

    def __init__(self, words: np.ndarray):
        size = len(words)
        ending = np.full(2 * PERIOD, -1) - np.arange(2 * PERIOD)
        self.words = np.concatenate([words, ending])
        places = np.arange(size + 1)
        self.places = places[np.isin(places % PERIOD, COVER)]
        blocks = np.lib.stride_tricks.sliding_window_view(self.words.astype(">i4"), PERIOD)[self.places]
        names = np.unique(np.ascontiguousarray(blocks).view(f"V{4 * PERIOD}").ravel(), return_inverse=True)[1]
        self.number = np.zeros(size + 1 + PERIOD, np.int64)
        self.number[self.places] = np.arange(len(self.places))
        levels, reach = [names], PERIOD
        while levels[-1].max() + 1 < len(names):
            names = levels[-1]
            after = np.where(self.places + reach <= size, names[self.number[np.minimum(self.places + reach, size + PERIOD)]] + 1, 0)
            levels.append(np.unique(names * (len(names) + 1) + after, return_inverse=True)[1])
            reach *= 2
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        self.table = [self._neighbours(order, levels)]
        while 2 << (len(self.table) - 1) <= len(self.table[0]):
            half, last = 1 << (len(self.table) - 1), self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of suffixes that are next to each other in sorted order."""
        a, b = self.places[order[:-1]], self.places[order[1:]]
        same = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            inside = b + same < len(self.number) - PERIOD
            inside &= a + same < len(self.number) - PERIOD
            x, y = (self.number[np.where(inside, p + same, 0)] for p in (a, b))
            same += np.where(inside & (levels[level][x] == levels[level][y]), PERIOD << level, 0)
        return same + self._compare(a + same, b + same, np.full(len(a), PERIOD))

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        same, alive = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(PERIOD):
            alive = alive[limit[alive] > step]
            alive = alive[self.words[np.minimum(a[alive] + step, len(self.words) - 1)] == self.words[np.minimum(b[alive] + step, len(self.words) - 1)]]
            same[alive] += 1
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on, for arrays of different positions."""
        steps = SHIFT[a % PERIOD, b % PERIOD]
        same = self._compare(a, b, steps)
        far = np.flatnonzero(same == steps)
        x, y = (self.rank[self.number[p[far] + steps[far]]] for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            same[far[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << int(k))])
        return same


def _grid_hits(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid places i, with a period p, whose words i, i+p, ... agree ``REPEATS`` times.

    Every run of period p covers that many places of the grid of step p. Texts
    stand longest first, so those too short for a period are a tail that is left out.
    """
    ends, places, periods = np.cumsum(lengths), [], []
    for p in range(1, int(lengths[0]) // REPEATS + 1):
        grid = words[: ends[np.searchsorted(-lengths, -REPEATS * p, side="right") - 1] : p]
        same = grid[1:] == grid[:-1]
        for _ in range(REPEATS - 2):
            same = same[1:] & same[:-1] if len(same) > 1 else same[:0]
        hits = np.flatnonzero(same)
        if len(hits):
            places.append(hits * p)
            periods.append(np.full(len(hits), p))
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *places]), np.concatenate([empty, *periods])


def _joined(texts: list[np.ndarray], order: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after another, each ended by a number of its own that no run can cross, and their lengths."""
    parts = [part for k, i in enumerate(order) for part in (texts[i], [-100 - k])]
    return np.concatenate(parts).astype(np.int64), np.array([len(texts[i]) + 1 for i in order])


def runs_of(texts: list[np.ndarray]) -> list[np.ndarray]:
    """All runs of each text of word numbers (not negative): rows (start, length, period), by start, then period."""
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    order = sorted((k for k, t in enumerate(texts) if len(t) >= SHORTEST), key=lambda k: -len(texts[k]))
    if order:
        words, lengths = _joined(texts, order)
        places, _ = _grid_hits(words, lengths)
        order = [order[k] for k in np.unique(np.searchsorted(np.cumsum(lengths), places, side="right"))]
    if not order:
        return found
    words, lengths = _joined(texts, order)
    places, periods = _grid_hits(words, lengths)
    ends = np.cumsum(lengths)
    ahead, behind = CommonExtension(words), CommonExtension(words[::-1])
    last = len(words) - 1
    after = places + periods
    starts = places + 1 - behind(last - places, last - after)
    lengths = after + ahead(places, after) - starts
    long = lengths >= np.maximum(SHORTEST, REPEATS * periods)
    rows = np.stack([starts, lengths, periods], axis=1)[long]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # Multiples of a run's smallest period cover the same words.
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    rows = rows[first]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    owner = np.searchsorted(ends, rows[:, 0], side="right")
    rows[:, 0] -= np.concatenate([[0], ends])[owner]
    for k, part in zip(np.unique(owner), np.split(rows, np.flatnonzero(np.diff(owner)) + 1)):
        found[order[k]] = part
    return found


def _strongest(runs: np.ndarray) -> dict | None:
    if not len(runs):
        return None
    start, length, period = max(runs.tolist(), key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
    return {"start": start, "length": length, "period": period}


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block in text_blocks(batches):
        split = split_words(list(block["text"]))
        numbers, _, lengths = numbered(split)
        runs = runs_of(np.split(numbers, np.cumsum(lengths)[:-1]))
        yield block.assign(
            text=[_collapsed(t, r) for t, r in zip(split, runs)], n_words=lengths,
            runs=[[dict(zip(("start", "length", "period"), run)) for run in r.tolist()] for r in runs],
            strongest=[_strongest(r) for r in runs])


def collapse_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each whole text with its periodic runs cut down to their first period.

    A run is a stretch of words in which words one period apart are equal. It
    holds at least ``REPEATS`` periods and ``SHORTEST`` words, has no smaller
    period, and no neighbouring word extends it. Returns the columns ``keep`` and:

    - ``text``: the words outside runs and each run's first period, joined by single spaces
    - ``n_words``: words of the whole text (runs of characters other than ASCII white space)
    - ``runs``: every run as (start, length, period), by start, then period
    - ``strongest``: the run with most periods, the earliest among equals; null without runs

    Null, empty and wordless texts give an empty text without runs. Repeated rows
    and null keys keep their rows. Input columns that clash with the added ones
    are replaced.

    Runs are enumerated over harmonic grids: for each period p only every p-th
    word is looked at. Where enough of them agree, the run is extended both ways
    with ``CommonExtension``. A text of n words takes about n log n steps.
    """
    ship_code(docs.sparkSession)
    rows = docs.select(*[c for c in keep if c not in ("text", "n_words", "runs", "strongest")], "text")
    added = StructType.fromDDL(f"n_words long, runs array<{RUN}>, strongest {RUN}")
    return rows.mapInPandas(_collapse, StructType(rows.schema.fields + added.fields))
