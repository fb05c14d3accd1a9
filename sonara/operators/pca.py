"""Covariance, principal components and projections of the fused vectors.

The covariance is a distributed Gram matrix: one pass for the mean, then each
partition adds up its centred outer products (d x d) and Spark sums the
partials by (i, j). Only the d x d matrix (4,096 numbers) reaches the driver,
where a symmetric eigen-decomposition of that small matrix gives the
components. Projection inlines the components as literals, so it is a narrow
codegen'd map over the catalog.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonara.functions import vectors
from sonara.functions.names import FUSED_FEATURE_NAMES
from sonara.session import ship_code


@dataclass
class PcaModel:
    mean: np.ndarray
    components: np.ndarray  # n_components x d, rows are unit loadings
    ratios: np.ndarray
    eigenvalues: np.ndarray


def column_means(points: DataFrame, column: str = "fused", width: int = 64) -> np.ndarray:
    """Per-position means: a long (pos, value) aggregate combined map-side, width numbers out."""
    values = points.select(F.posexplode(F.col(column)).alias("pos", "v"))
    means = np.zeros(width)
    for row in values.groupBy("pos").agg(F.avg("v").alias("m")).collect():
        means[row["pos"]] = row["m"]
    return means


def covariance(points: DataFrame, column: str = "fused", width: int = 64) -> DataFrame:
    """Sample covariance (divisor n - 1) as rows (i, j, cov). Needs at least two rows."""
    mean = column_means(points, column, width)

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((width, width))
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf[column].to_numpy()]) - mean
            gram += x.T @ x
            n += len(x)
        if n:
            ii, jj = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
            yield pd.DataFrame({"i": ii.ravel().astype(np.int32), "j": jj.ravel().astype(np.int32),
                                "g": gram.ravel(), "n": np.full(width * width, n, dtype=np.int64)})

    ship_code(points.sparkSession)
    partial = points.select(column).mapInPandas(step, "i int, j int, g double, n long")
    n_rows = points.count()
    if n_rows < 2:
        raise ValueError("covariance needs at least two rows")
    summed = partial.groupBy("i", "j").agg(F.sum("g").alias("g"))
    return summed.select("i", "j", (F.col("g") / F.lit(float(n_rows - 1))).alias("cov"))


def covariance_matrix(cov: DataFrame, width: int = 64) -> np.ndarray:
    m = np.zeros((width, width))
    for r in cov.collect():
        m[r["i"], r["j"]] = r["cov"]
    return (m + m.T) / 2.0


def fit(points: DataFrame, n_components: int = 2, column: str = "fused", width: int = 64) -> PcaModel:
    """Leading eigenvectors of the covariance; each sign makes its largest-magnitude loading positive."""
    mean = column_means(points, column, width)
    cov = covariance_matrix(covariance(points, column, width), width)
    values, vecs = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vecs = values[order], vecs[:, order]
    comps = vecs[:, :n_components].T.copy()
    for c in range(len(comps)):
        k = int(np.argmax(np.abs(comps[c])))
        if comps[c, k] < 0:
            comps[c] = -comps[c]
    total = float(values.sum())
    ratios = values[:n_components] / total if total != 0 else np.zeros(n_components)
    return PcaModel(mean, comps, ratios, values[:n_components])


def model_frame(spark, model: PcaModel) -> DataFrame:
    rows = [(i + 1, float(model.ratios[i]), [float(v) for v in model.components[i]], [float(v) for v in model.mean])
            for i in range(len(model.components))]
    return spark.createDataFrame(rows, "pc int, ratio double, loadings array<double>, mean array<double>")


def project(points: DataFrame, model: PcaModel, column: str = "fused", key: str = "id") -> DataFrame:
    """coords[c] = dot(x - mean, loadings c), as flat arithmetic with literal weights."""
    x = F.col(column)
    coords = []
    for comp in model.components:
        terms = [(x[i] - F.lit(float(model.mean[i]))) * F.lit(float(comp[i])) for i in range(len(comp))]
        coords.append(vectors.ordered_sum(terms))
    return points.select(key, F.array(*coords).alias("coords"))


def project_array(points: np.ndarray, model: PcaModel) -> np.ndarray:
    return (points - model.mean) @ model.components.T


def top_loadings(model_df: DataFrame, n: int = 8, names=FUSED_FEATURE_NAMES) -> DataFrame:
    """Per component, the n positions with the largest absolute loading (ties by position), sign kept."""
    name_arr = F.array(*[F.lit(s) for s in names])
    long = model_df.select("pc", F.posexplode("loadings").alias("pos", "loading"))
    w = Window.partitionBy("pc").orderBy(F.abs("loading").desc(), F.col("pos"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("pc", "rank", F.element_at(name_arr, F.col("pos") + 1).alias("feature"), "loading")
