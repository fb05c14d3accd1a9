"""Segmentation jobs: k-means on the fused vectors, silhouette, PCA and playlist profiles."""

from __future__ import annotations

import os

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.operators import clustering, evaluation, pca
from sonara.plans import common
from sonara.session import output_path
from sonara.sources import sinks

DEFAULT_K = 8
# Restarts of the final playlist fit (the sweep itself uses 3).
FINAL_RESTARTS = 5
SWEEP_KS = tuple(range(5, 13))
_LLOYD: dict[tuple[int, str, int], tuple[clustering.LloydResult, DataFrame, float]] = {}


def built_centres(spark: SparkSession, root: str, k: int = DEFAULT_K) -> np.ndarray:
    """Fused vectors of the k smallest master ids (a bounded top-k), in id order."""
    rows = common.fused_points(spark, root).orderBy("id").limit(k).collect()
    return np.vstack([np.asarray(r["fused"], dtype=np.float64) for r in rows])


def kmeans_predict_job(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    return clustering.predict(common.fused_points(spark, root), built_centres(spark, root, k))


def kmeans_update_job(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    return clustering.update(common.fused_points(spark, root), built_centres(spark, root, k))


def kmeans_inertia_job(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    labels = kmeans_predict_job(spark, root, k)
    return labels.agg(F.sum("d2").alias("inertia"))


def lloyd_from_built(spark: SparkSession, root: str, k: int = DEFAULT_K):
    """Lloyd run from the built centres: (result, labels persisted, inertia), once per session."""
    key = (id(spark._jsparkSession), root, k)
    if key not in _LLOYD:
        points = common.fused_points(spark, root)
        result = clustering.lloyd(points, {0: built_centres(spark, root, k)})[0]
        labels = clustering.labels_of(points, result).persist(StorageLevel.MEMORY_AND_DISK)
        inertia = float(labels.agg(F.sum("d2")).first()[0])
        _LLOYD[key] = (result, labels, inertia)
    return _LLOYD[key]


def kmeans_lloyd_job(spark: SparkSession, root: str, k: int = DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Per point: last labels, run inertia and iteration count; final centres are written."""
    result, labels, inertia = lloyd_from_built(spark, root, k)
    target = out_dir or output_path(spark, "kmeans_lloyd")
    sinks.replace_parquet(clustering.centres_frame(spark, result.centres), os.path.join(target, "centres"))
    return labels.select("id", "cluster", F.lit(inertia).alias("inertia"),
                         F.lit(result.iterations).cast("int").alias("iterations"))


def kmeans_seed_job(spark: SparkSession, root: str, k: int = DEFAULT_K, seed: int = 42) -> DataFrame:
    points = common.fused_points(spark, root)
    centres, ids = clustering.kmeans_pp(points, k, [seed])
    rows = [(i, ids[seed][i], [float(v) for v in centres[seed][i]]) for i in range(k)]
    return spark.createDataFrame(rows, "cluster int, id long, centre array<double>")


def kmeans_fit_job(spark: SparkSession, root: str, k: int = DEFAULT_K, n_init: int = 10,
                   out_dir: str | None = None) -> DataFrame:
    """Best of n_init seeded restarts; the winning centroids are written."""
    points = common.fused_points(spark, root)
    fitted = clustering.fit(points, k, n_init)
    target = out_dir or output_path(spark, "kmeans_fit")
    sinks.replace_parquet(clustering.centres_frame(spark, fitted.result.centres), os.path.join(target, "centres"))
    labels = clustering.labels_of(points, fitted.result)
    return labels.select("id", "cluster", F.lit(fitted.inertia).alias("inertia"))


def silhouette_job(spark: SparkSession, root: str, k: int = DEFAULT_K) -> DataFrame:
    result, _labels, _ = lloyd_from_built(spark, root, k)
    sample = clustering.silhouette_sample(common.fused_points(spark, root))
    return clustering.silhouette_scores(sample, {0: result.label_centres}).select("silhouette")


def sweep_table(spark: SparkSession, root: str, ks=SWEEP_KS, n_init: int = 3, max_iter: int = 150, spare: int = 0):
    points = common.fused_points(spark, root)
    fits = clustering.sweep(points, ks, n_init, max_iter, spare=spare)
    sample = clustering.silhouette_sample(points)
    sil = {r["run"]: r["silhouette"] for r in clustering.silhouette_scores(
        sample, {k: f.result.label_centres for k, f in fits.items()}).collect()}
    rows = [(int(k), float(fits[k].inertia), float(sil.get(k, 0.0))) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double"), fits


def kmeans_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    return sweep_table(spark, root)[0]


def covariance_job(spark: SparkSession, root: str) -> DataFrame:
    return pca.covariance(common.fused_points(spark, root))


def pca_fit_job(spark: SparkSession, root: str, n_components: int = 2) -> DataFrame:
    return pca.model_frame(spark, pca.fit(common.fused_points(spark, root), n_components))


def pca_project_job(spark: SparkSession, root: str, n_components: int = 3) -> DataFrame:
    points = common.fused_points(spark, root)
    return pca.project(points, pca.fit(points, n_components))


def pca_top_loadings_job(spark: SparkSession, root: str) -> DataFrame:
    return pca.top_loadings(pca.model_frame(spark, pca.fit(common.fused_points(spark, root), 3)))


def cluster_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return clustering.cluster_sizes(lloyd_from_built(spark, root)[1])


def cluster_category_mix_job(spark: SparkSession, root: str) -> DataFrame:
    labels = lloyd_from_built(spark, root)[1]
    return clustering.cluster_category_mix(labels, common.master_table(spark, root)).select(
        "cluster", "playlist_genre", "count", "share")


def cluster_top_categories_job(spark: SparkSession, root: str) -> DataFrame:
    labels = lloyd_from_built(spark, root)[1]
    mix = clustering.cluster_category_mix(labels, common.master_table(spark, root))
    return clustering.cluster_top_categories(mix)


def cluster_description_job(spark: SparkSession, root: str) -> DataFrame:
    labels = lloyd_from_built(spark, root)[1]
    mix = clustering.cluster_category_mix(labels, common.master_table(spark, root))
    return clustering.cluster_description(clustering.cluster_top_categories(mix), labels)


def cluster_preview_job(spark: SparkSession, root: str) -> DataFrame:
    labels = lloyd_from_built(spark, root)[1]
    return clustering.cluster_preview(labels, common.master_table(spark, root))


def segment_playlists(spark: SparkSession, root: str, out_dir: str | None = None) -> str:
    """Choose K by silhouette, cluster, describe playlists and project rows and centres to 3-D.

    Writes three tables under the returned folder: ``rows`` (id, cluster,
    playlist, coords), ``descriptions`` (cluster, playlist, summary) and
    ``centres`` (cluster, playlist, size, coords of the centroid in the same
    3-D space as the rows).
    """
    master = common.master_table(spark, root)
    points = common.fused_points(spark, root)
    sweep, fits = sweep_table(spark, root, spare=FINAL_RESTARTS - 3)
    best = evaluation.best_parameter(sweep, "k", "silhouette").first()
    best_k = int(best["param"]) if best else SWEEP_KS[0]
    # The sweep already ran the first restarts of this K from the same seeds; reuse them exactly.
    fitted = clustering.fit(points, best_k, n_init=FINAL_RESTARTS, warm=fits[best_k].runs if best_k in fits else None)
    labels = clustering.labels_of(points, fitted.result).select("id", "cluster").persist()
    model = pca.fit(points, 3)
    coords = pca.project(points, model)
    rows = labels.join(coords, "id").select(
        "id", "cluster", (F.col("cluster") + 1).cast("int").alias("playlist"), "coords")
    mix = clustering.cluster_category_mix(labels, master)
    described = clustering.cluster_description(clustering.cluster_top_categories(mix), labels)
    centre_coords = pca.project_array(fitted.result.centres, model)
    centres = spark.createDataFrame(
        [(i, [float(v) for v in centre_coords[i]]) for i in range(best_k)], "cluster int, coords array<double>")
    sizes = clustering.cluster_sizes(labels)
    centres = centres.join(sizes, "cluster", "left").select(
        "cluster", (F.col("cluster") + 1).cast("int").alias("playlist"),
        F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"), "coords")
    target = out_dir or output_path(spark, "playlists")
    sinks.replace_parquet(rows, os.path.join(target, "rows"))
    sinks.replace_parquet(described, os.path.join(target, "descriptions"))
    sinks.replace_parquet(centres, os.path.join(target, "centres"))
    labels.unpersist()
    return target


def playlist_segmentation_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per master row: its playlist and 3-D coordinates (descriptions and centres are written beside)."""
    return spark.read.parquet(os.path.join(segment_playlists(spark, root, out_dir), "rows"))


def playlist_centres_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per playlist: its size and its centroid's coordinates in the rows' 3-D projection."""
    return spark.read.parquet(os.path.join(segment_playlists(spark, root, out_dir), "centres"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ASSIGNED = f"""
points AS (SELECT id, list_concat(meta, audio) AS x FROM space),
centres AS (SELECT (row_number() OVER (ORDER BY id) - 1)::INTEGER AS cluster, x AS c FROM points ORDER BY id LIMIT 8),
assigned AS (
  SELECT p.id, p.x, c.cluster, {common.sq_dist_sql('p.x', 'c.c')} AS d2
  FROM points p CROSS JOIN centres c
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY {common.sq_dist_sql('p.x', 'c.c')}, c.cluster) = 1
)"""
KMEANS_PREDICT_SQL = common.catalog_sql("SELECT id, cluster, d2 FROM assigned", _ASSIGNED)
KMEANS_INERTIA_SQL = common.catalog_sql("SELECT sum(d2) AS inertia FROM assigned", _ASSIGNED)
KMEANS_UPDATE_SQL = common.catalog_sql("""
SELECT c.cluster, coalesce(n.centre, c.c) AS centre, coalesce(n.size, 0)::BIGINT AS size
FROM centres c LEFT JOIN (
  SELECT cluster, list(m ORDER BY pos) AS centre, max(n) AS size FROM (
    SELECT a.cluster, v.pos, avg(v.val) AS m, count(*) AS n
    FROM assigned a, LATERAL (SELECT unnest(a.x) AS val, generate_subscripts(a.x, 1) AS pos) v
    GROUP BY a.cluster, v.pos) GROUP BY cluster) n ON n.cluster = c.cluster
""", _ASSIGNED)
COVARIANCE_SQL = common.catalog_sql("""
SELECT (a.pos - 1)::INTEGER AS i, (b.pos - 1)::INTEGER AS j, covar_samp(a.v, b.v) AS cov
FROM vals a JOIN vals b ON a.id = b.id
GROUP BY a.pos, b.pos
""", """
vals AS (SELECT id, unnest(list_concat(meta, audio)) AS v, generate_subscripts(list_concat(meta, audio), 1) AS pos FROM space)""")
