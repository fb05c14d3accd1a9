"""Tag toxic spans with a linear-chain conditional random field and score documents from its marginals."""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from sonara.llm.labelled import held_out, labelled_sample
from sonara.session import ship_code
from sonara.sources.tables import read_table

TOKEN = re.compile(r"[^\W\d_]+")
PREFIX = 4
PIECE = 64
SEEN = 500_000
BLOCK = 1 << 19
REJECT = 0.3
SURE = 0.05
SPAN_SCHEMA = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()).add("probability", DoubleType()))


def stem(word: str) -> str:
    """The feature that words of one beginning share; the mark keeps it apart from whole words."""
    return word[:PREFIX] + "~"


class _Seen(dict):
    """Log-odds of the words met so far; emptied when it has grown large."""

    def __init__(self, tagger: SpanTagger):
        super().__init__()
        self.tagger = tagger

    def __missing__(self, word: str) -> float:
        if len(self) > SEEN:
            self.clear()
        known = self.tagger.weights
        self[word] = odds = self.tagger.unknown + known.get(word, 0.0) + known.get(stem(word), 0.0)
        return odds

    def __reduce__(self):
        return _Seen, (self.tagger,)


@dataclass
class SpanTagger:
    """Two tags per token, clean and toxic: weights of words and stems, and a 2 x 2 table of transitions."""

    weights: dict[str, float]
    unknown: float
    moves: np.ndarray

    def __post_init__(self):
        self.seen = _Seen(self)

    def evidence(self, text: str) -> np.ndarray:
        """Odds of toxic against clean that each token gives by itself."""
        words = TOKEN.findall(text.lower())
        return np.exp(np.fromiter(map(self.seen.__getitem__, words), np.float64, len(words)))


def messages(evidence: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many chains at once, as odds of toxic against clean.

    ``evidence`` has one row per position and one column per chain.
    """
    (stay, turn), (back, hold) = np.exp(moves)
    forward, backward = evidence.copy(), np.ones_like(evidence)
    for t in range(1, len(evidence)):
        came = forward[t - 1]
        forward[t] *= (came * hold + turn) / (came * back + stay)
    for t in range(len(evidence) - 2, -1, -1):
        ahead = evidence[t + 1] * backward[t + 1]
        backward[t] = (ahead * hold + back) / (ahead * turn + stay)
    return forward, backward


def probability(odds: np.ndarray) -> np.ndarray:
    return odds / (1 + odds)


def features(words: list[str]) -> set[str]:
    return {f for w in set(words) for f in (w, stem(w))}


def token_labels(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Words and stems that label a token of a toxic text.

    They are rare in clean texts, and each is found in 2% of the toxic ones or
    explains some that no more frequent one explains. So the other words of a
    toxic text that was copied often do not count.
    """
    seen = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        seen[label].update(features(words))
    bad, good = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    likely = {f for f, n in seen[1].items() if n >= 5 and n / bad > 20 * (seen[0][f] + 0.5) / good}
    where = defaultdict(set)
    for k in np.flatnonzero(toxic):
        for f in features(texts[k]) & likely:
            where[f].add(k)
    labels, explained = set(), set()
    for f in sorted(likely, key=lambda f: (-len(where[f]), f)):
        if len(where[f]) >= max(10, 0.02 * bad) or len(where[f] - explained) >= max(3, 0.002 * bad):
            labels.add(f)
            explained |= where[f]
    return labels


def fit_tagger(sample: pd.DataFrame, rounds: int = 50, pieces: int = 3000) -> SpanTagger:
    """Maximise the tag likelihood of labelled pieces of text; ``sample`` has text and grade (1: toxic)."""
    texts = [[sys.intern(t) for t in TOKEN.findall(text.lower())] for text in sample["text"]]
    toxic = sample["grade"].to_numpy(np.int64) if len(sample) else np.zeros(0, np.int64)
    marked = token_labels(texts, toxic)
    clean, tagged = [], []
    for words, label in zip(texts, toxic):
        hits = [w in marked or stem(w) in marked for w in words]
        for start in range(0, len(words), PIECE):
            piece = slice(start, start + PIECE)
            (tagged if any(hits[piece]) else clean).append((words[piece], [label and h for h in hits[piece]]))
    draw = np.random.default_rng(0)
    chosen = [group[i] for group in (clean, tagged) for i in draw.permutation(len(group))[:pieces]]
    if not tagged:
        return SpanTagger({}, -20.0, np.zeros((2, 2)))
    counts = Counter(f for piece, _ in chosen for f in features(piece))
    index = {f: k + 1 for k, f in enumerate(sorted(f for f, n in counts.items() if n >= 3))}
    words, stems = np.zeros((2, PIECE, len(chosen)), np.int64)
    tags, real = np.zeros(words.shape), np.zeros(words.shape)
    for k, (piece, labels) in enumerate(chosen):
        words[: len(piece), k] = [index.get(w, 0) for w in piece]
        stems[: len(piece), k] = [index.get(stem(w), 0) for w in piece]
        tags[: len(piece), k] = labels
        real[: len(piece), k] = 1
    weights, moves, unknown = np.zeros(len(index) + 1), np.zeros((2, 2)), -6.0
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
    for step in range(1, rounds + 1):
        weights[0] = 0
        evidence = np.exp(np.where(real > 0, weights[words] + weights[stems], 0) + unknown)
        forward, backward = messages(evidence, moves)
        miss = ((probability(forward * backward) - tags) * real).ravel()
        slope = sum(np.bincount(ids.ravel(), miss, len(weights)) for ids in (words, stems)) + 0.05 * weights
        ahead = evidence[1:] * backward[1:]
        joint = np.exp(moves)[:, :, None, None] * np.stack([np.ones_like(ahead), forward[:-1]])[:, None] * np.stack([np.ones_like(ahead), ahead])
        joint /= joint.sum((0, 1))
        true = np.stack([np.stack([(tags[:-1] == i) * (tags[1:] == j) for j in (0, 1)]) for i in (0, 1)])
        bend = ((joint - true) * real[1:]).sum((2, 3)) + 0.05 * moves
        for value, change, first, second in ((weights, slope, *state[:2]), (moves, bend, *state[2:])):
            first += 0.1 * (change - first)
            second += 0.01 * (change**2 - second)
            value -= 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return SpanTagger({f: float(weights[k]) for f, k in index.items()}, unknown, moves)


def _blocks(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Texts of like length together, in blocks that pad to at most about ``BLOCK`` tokens."""
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    start = 0
    while start < len(order):
        longest = int(lengths[order[start]])
        alike = int((lengths[order[start:]] > longest // 2).sum())
        size = min(alike, max(1, BLOCK // longest))
        yield order[start : start + size]
        start += size


def _tag(tagger: SpanTagger, keep_text: bool):
    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            evidence = [tagger.evidence(t) for t in texts]
            lengths = np.array([len(e) for e in evidence])
            scores, spans = np.zeros(len(texts)), [[] for _ in texts]
            for block in _blocks(lengths):
                padded = np.full((int(lengths[block[0]]), len(block)), 1e-20)
                for k, i in enumerate(block):
                    padded[: lengths[i], k] = evidence[i]
                toxic = probability(np.multiply(*messages(padded, tagger.moves)))
                clean = np.where(toxic >= SURE, 1 - toxic, 1).prod(0)
                scores[block] = 1 - clean * np.exp(-1e-3 * toxic.sum(0))
                for k in np.flatnonzero(toxic.max(0) >= 0.5):
                    places = [m.span() for m in TOKEN.finditer(texts[block[k]])]
                    for t in np.flatnonzero(toxic[: len(places), k] >= 0.5):
                        spans[block[k]].append((*places[t], float(toxic[t, k])))
            kept = batch if keep_text else batch.drop(columns="text")
            yield kept.assign(toxicity=np.clip(scores, 0, 1), toxic_spans=spans)

    return tag


def score_toxicity(docs: DataFrame, tagger: SpanTagger, keep: tuple[str, ...] = ("doc_id",), keep_text: bool = False) -> DataFrame:
    """Columns ``keep``, ``toxicity`` (0 to 1) and ``toxic_spans`` (character offsets) of every whole text.

    The score is the chance that at least one token is toxic; tokens below ``SURE`` add
    only a trace, so that length alone never makes a text toxic. Null, empty and
    wordless texts score 0. Columns that clash with the added ones are replaced.
    """
    ship_code(docs.sparkSession)
    added = ("text", "toxicity", "toxic_spans")
    rows = docs.select(*[c for c in keep if c not in added], "text")
    schema = StructType([f for f in rows.schema if keep_text or f.name != "text"])
    return rows.mapInPandas(_tag(tagger, keep_text), schema.add("toxicity", "double").add("toxic_spans", SPAN_SCHEMA))


def train_on_labels(docs: DataFrame, labels: DataFrame, per_grade: int = 5000, longest: int = 10_000) -> SpanTagger:
    """Fit the tagger on a bounded sample of labelled documents (``labels``: doc_id, toxic)."""
    return fit_tagger(labelled_sample(docs, labels, F.col("toxic").cast("int"), per_grade, longest))


def toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document and mark the held-out quarter whose labels were not used."""
    docs = read_table(spark, tables, "documents")
    scored = score_toxicity(docs, train_on_labels(docs, read_table(spark, tables, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT).cast("int").alias("predicted"), "toxic_spans")
