"""Grade documents with ordinal cumulative-link regression on hashed text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.labelled import held_out, labelled_sample
from sonara.llm.shingles import mix, word_hashes
from sonara.session import ship_code
from sonara.sources.tables import read_table

WORDS, SHAPES = 1 << 16, 1 << 12
_KIND = np.zeros(256, np.uint64)
for _kind, _chars in enumerate((b" \t\n\x0b\x0c\r", bytes(range(48, 58)), bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(128, 256)))):
    _KIND[list(_chars)] = _kind + 1


@dataclass
class GradeModel:
    """Weights shared by all grades, and one threshold between each grade and the next."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, latent: np.ndarray) -> np.ndarray:
        """Chance of each grade from 1 up or better, one column per threshold."""
        return 1 / (1 + np.exp(-np.clip(latent[:, None] - self.thresholds, -500, 500)))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed positions and values: shares of words, of immediate repeats, and of three-step character shapes.

    A shape is a run of one kind of character (space, digit, capital, letter,
    non-ASCII, or a sign of its own) with the two runs before it. Values are
    square roots of shares, so texts of any length compare.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.where(_KIND[raw] > 0, _KIND[raw], raw.astype(np.uint64) + np.uint64(8))
    runs = np.concatenate([np.zeros(2, np.uint64), kinds[np.diff(kinds.astype(np.int64), prepend=-1) != 0]])
    shapes = mix(runs[2:] + (runs[1:-1] << np.uint64(10)) + (runs[:-2] << np.uint64(20))) % np.uint64(SHAPES)
    repeats = int((hashes[1:] == hashes[:-1]).sum())
    places, values = [np.array([WORDS + SHAPES])], [np.array([repeats / len(hashes)])]
    for ids, base in ((hashes % np.uint64(WORDS), 0), (shapes, WORDS)):
        found, counts = np.unique(ids, return_counts=True)
        places.append(found.astype(np.int64) + base)
        values.append(counts / len(ids))
    return np.concatenate(places), np.sqrt(np.concatenate(values))


def fit_grades(sample: pd.DataFrame, grades: int, rounds: int = 150) -> GradeModel:
    """Maximise the cumulative-link likelihood of graded texts (columns text and grade, 0 to grades - 1)."""
    model = GradeModel(np.zeros(WORDS + SHAPES + 1), np.linspace(-1, 1, grades - 1))
    if not len(sample):
        return model
    rows = [features(t) for t in sample["text"]]
    owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    places, values = (np.concatenate([r[k] for r in rows]) for k in (0, 1))
    better = sample["grade"].to_numpy()[:, None] > np.arange(grades - 1)
    first, second = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, rounds + 1):
        latent = np.bincount(owner, model.weights[places] * values, len(rows))
        miss = (model.tails(latent) - better) / len(rows)
        slope = np.bincount(places, miss.sum(1)[owner] * values, len(model.weights)) + 1e-5 * model.weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        model.weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        model.thresholds = np.sort(model.thresholds + 2 * miss.sum(0))
    return model


def _grade(model: GradeModel):
    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            latent = np.array([model.weights[p] @ v for p, v in map(features, batch["text"])])
            tails = model.tails(latent)
            yield batch.drop(columns="text").assign(expected_grade=tails.sum(1), tail_probabilities=list(tails))

    return grade


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """(doc_id, expected_grade, tail_probabilities) of every whole text.

    ``tail_probabilities[k]`` is the chance of grade k + 1 or better. Null, empty
    and wordless texts have no features and get the thresholds' own chances.
    """
    ship_code(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(
        _grade(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, expected_grade double, tail_probabilities array<double>")


def quality_job(spark: SparkSession, tables: str, per_grade: int = 4000, longest: int = 10_000) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep.

    Ratings: 0 low quality, 1 good but toxic, 2 good and clean. A document is
    selected when grade 1 or better is likelier than not. The model learns from
    at most ``per_grade`` texts per grade, none of them held out.
    """
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = fit_grades(labelled_sample(docs, labels, grade, per_grade, longest), grades=3)
    graded = grade_documents(docs, model)
    return graded.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "expected_grade",
        F.col("tail_probabilities")[0].alias("p_good"), F.col("tail_probabilities")[1].alias("p_clean"),
        (F.col("tail_probabilities")[0] >= 0.5).alias("keep"))
