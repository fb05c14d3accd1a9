"""Periodic runs, repeated passages and target sampling against brute force, on small tables with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sonara.llm.periodic_runs import CommonExtension, collapse_runs, runs_of
from sonara.llm.radix_order import with_positions
from sonara.llm.repeated_passages import without_repeated_passages
from sonara.llm.target_sampling import ngram_buckets, resample

ROWS = "doc_id long, text string, runs string, rank int, doc long, row string"


def table(spark, rows):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "mine", 7, 1, "x") for i, t in rows], ROWS)


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted([(s, n, p) for (s, n), p in found.items()], key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw, seen = random.Random(1), 0
    for _ in range(300):
        texts = []
        for _ in range(draw.randrange(1, 6)):
            letters, words = draw.choice((1, 2, 3, 20)), []
            for _ in range(draw.randrange(0, 5)):
                phrase = [draw.randrange(letters) for _ in range(draw.randrange(1, 12))]
                words += (phrase * draw.randrange(1, 9))[: draw.randrange(1, 60)]
            texts.append(np.array(words, np.int64))
        for words, runs in zip(texts, runs_of(texts)):
            assert [tuple(r) for r in runs.tolist()] == brute_runs(words.tolist())
            seen += len(runs)
    assert seen > 500


def test_common_extension_equals_direct_comparison():
    words = np.array(([0, 1, 2] * 30 + [5] + [0, 1] * 40 + [3]), np.int64)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    a, b = a[a != b], b[a != b]
    want = []
    for i, j in zip(a.tolist(), b.tolist()):
        same = 0
        while max(i, j) + same < len(words) and words[i + same] == words[j + same]:
            same += 1
        want.append(same)
    assert CommonExtension(words)(a, b).tolist() == want


def test_collapse_runs_on_odd_rows(spark):
    rows = [
        (1, "so it goes " * 5 + "on"), (1, "so it goes " * 5 + "on"), (None, "ha\tha ha\n ha ha ha"), (2, None), (3, ""), (4, " \n"),
        (5, "ha ha ha ha ha"), (6, "a b a b a b a b b b b b b b"), (7, "x y x y x y x y x y x y")]
    got = Counter((r.doc_id, r.text, r.n_words, tuple(tuple(x) for x in r.runs), r.strongest and tuple(r.strongest))
                  for r in collapse_runs(table(spark, rows)).collect())
    goes = (1, "so it goes on", 16, ((0, 15, 3),), (0, 15, 3))
    assert got == Counter([
        goes, goes, (None, "ha", 6, ((0, 6, 1),), (0, 6, 1)), (2, "", 0, (), None), (3, "", 0, (), None), (4, "", 0, (), None),
        (5, "ha ha ha ha ha", 5, (), None), (6, "a b", 14, ((0, 8, 2), (7, 7, 1)), (7, 7, 1)), (7, "x y", 6, ((0, 6, 1),), (0, 6, 1))])
    assert collapse_runs(table(spark, []), keep=("doc_id", "rank")).columns == ["doc_id", "rank", "text", "n_words", "runs", "strongest"]
    assert collapse_runs(table(spark, [])).count() == 0


def brute_passages(rows, window):
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            held = tuple(words[k : k + window])
            if i is not None:
                first[held] = min(first.get(held, i), i)
    out = Counter()
    for i, text in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if i is not None and first[tuple(words[k : k + window])] < i:
                gone[k : k + window] = [True] * window
        out[i, " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone)] += 1
    return out


@pytest.mark.parametrize("window", [1, 2, 8, 50])
def test_repeated_passages_equal_brute_force(spark, window):
    draw = random.Random(window)
    parts = [[f"w{draw.randrange(40)}" for _ in range(draw.randrange(1, 2 * window + 3))] for _ in range(12)]
    rows = [(None, " ".join(parts[0] * 3)), (3, None), (4, ""), (5, "one"), (70, "la " * 3 * window), (71, "la " * 2 * window)]
    for i in range(80):
        chosen = [draw.choice(parts) if draw.random() < 0.7 else [f"n{draw.randrange(10**6)}" for _ in range(draw.randrange(9))] for _ in range(5)]
        rows.append((draw.randrange(60), " ".join(w for part in chosen for w in part)))
    rows += rows[:20] + [(200 + k, rows[30][1]) for k in range(30)]
    got = Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in without_repeated_passages(table(spark, rows), window).collect())
    assert got == brute_passages(rows, window)
    assert sum(n for *_, n in got) > 100


def test_removed_passages_are_maximal(spark):
    shared = " ".join(f"s{k}" for k in range(70))
    rows = [(1, f"{shared} end"), (2, f"new start {shared} more"), (3, shared[: shared.index("s49")])]
    got = {r.doc_id: [tuple(p) for p in r.removed] for r in without_repeated_passages(table(spark, rows)).collect()}
    assert got == {1: [], 2: [(2, 70)], 3: []}
    assert without_repeated_passages(table(spark, [])).count() == 0


def test_positions_by_radix_sort(spark):
    draw = random.Random(5)
    narrow = [(draw.randrange(-300_000, 300_000), draw.choice((1, 2, 2**40))) for _ in range(3000)]
    wide = [(draw.choice((-(2**63), 2**63 - 1, 0, -1, draw.randrange(-(2**62), 2**62))), k) for k in range(500)]
    for rows in (narrow, wide, [(5, 5)] * 3, []):
        placed = with_positions(spark.createDataFrame(rows, "a long, b long").repartition(5), ["a", "b"]).collect()
        assert [(r.a, r.b) for r in sorted(placed, key=lambda r: r.position)] == sorted(rows)
        assert sorted(r.position for r in placed) == list(range(len(rows)))


def test_texts_without_words_have_no_buckets():
    buckets, owners, lengths = ngram_buckets([None, "", " ."])
    assert (len(buckets), len(owners), lengths.tolist()) == (0, 0, [0, 0, 0])


def test_resample_equals_brute_force(spark):
    draw = random.Random(6)
    vocabulary = ["Été", "die", "Song", "x1", "naïve", "和音", "tune", "a" * 300]
    rows = [(k, draw.choice((" ", "-", ". ")).join(draw.choice(vocabulary) for _ in range(draw.randrange(60)))) for k in range(200)]
    rows += [(None, rows[0][1]), (300, None), (301, ""), rows[7], rows[7]]
    target = ["Song tune song TUNE", None, "和音 x1"]

    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in rows], target))
    total, aim = sum(corpus.values()), sum(wanted.values())
    scored = []
    for i, text in rows:
        words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (total + 10000) / ((corpus[b] + 1) * (aim + 10000)))) for b in buckets)
        chance = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32)))
        scored.append((i, words, len(buckets), weight, score))
    eligible = sorted((r for r in scored if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    drawn = len(eligible) * 20 // 100
    want = Counter((*r, k + 1 if k < drawn else None) for k, r in enumerate(eligible))
    want += Counter((*r, None) for r in scored if r[1] < 20 or r[0] is None)
    got = resample(table(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert Counter(tuple(r) for r in got.collect()) == want
    assert resample(table(spark, []), spark.createDataFrame([], "text string")).count() == 0
