"""Shared steps of the jobs: the master table and the search space of a table folder.

A job that needs the master builds it from the processed catalog and the
feature table. Within one session the master, its statistics and the search
space are built once per table folder and persisted, so a chain of jobs
(search, evaluation, segmentation) reads the inputs once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sonara.operators import catalog, space
from sonara.sources import tables

_CACHE: dict[tuple[int, str], "Catalog"] = {}


@dataclass
class Catalog:
    master: DataFrame
    rejects: DataFrame
    stats: space.FeatureStats
    space: DataFrame
    points: DataFrame


def _session_key(spark: SparkSession, root: str) -> tuple[int, str]:
    return (id(spark._jsparkSession), root)


def load_catalog(spark: SparkSession, root: str) -> Catalog:
    """Master table, rejects, statistics and search space of a table folder (built once)."""
    key = _session_key(spark, root)
    cached = _CACHE.get(key)
    if cached is not None:
        return cached
    processed = tables.read_table(spark, root, tables.PROCESSED_TRACKS)
    features = tables.read_table(spark, root, tables.AUDIO_FEATURES)
    master, rejects = catalog.build_master(processed, features)
    master = master.persist(StorageLevel.MEMORY_AND_DISK)
    catalog.require_rows(master)
    stats = space.collect_stats(master)
    searchable = space.search_space(master, stats).persist(StorageLevel.MEMORY_AND_DISK)
    points = space.fused_vector(searchable).select("id", "fused").persist(StorageLevel.MEMORY_AND_DISK)
    built = Catalog(master, rejects, stats, searchable, points)
    _CACHE[key] = built
    return built


def master_table(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog(spark, root).master


def search_space(spark: SparkSession, root: str) -> DataFrame:
    return load_catalog(spark, root).space


def fused_points(spark: SparkSession, root: str) -> DataFrame:
    """(id, fused) of every master row: 8 metadata values then the unit audio vector."""
    return load_catalog(spark, root).points


def smallest_master_id(spark: SparkSession, root: str) -> int:
    from pyspark.sql import functions as F

    return int(master_table(spark, root).agg(F.min("id")).first()[0])


def forget(spark: SparkSession | None = None) -> None:
    """Drop cached catalogs and evaluation draws (all, or those of one session)."""
    from sonara.plans import evaluation_jobs

    for key in list(evaluation_jobs._PAIRS):
        if spark is None or key[0] == id(spark._jsparkSession):
            evaluation_jobs._PAIRS.pop(key)
    for key in list(_CACHE):
        if spark is None or key[0] == id(spark._jsparkSession):
            built = _CACHE.pop(key)
            built.master.unpersist()
            built.space.unpersist()
            built.points.unpersist()


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the master table, its statistics and the search space hold. The
# queries' reference SQL builds on these common table expressions.

METADATA_SQL_COLUMNS = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness",
                        "liveness", "valence", "tempo"]
_FINITE_METADATA = " AND ".join(f"l.{c} IS NOT NULL AND isfinite(l.{c})" for c in METADATA_SQL_COLUMNS)

SAFE_KEY_SQL_EXPR = "rtrim(regexp_replace({t} || ' - ' || {a}, '[^\\p{{L}}\\p{{Nd}} ]', '', 'g'), ' ')"

CATALOG_VIEWS_SQL = f"""
keyed AS (
  SELECT *, {SAFE_KEY_SQL_EXPR.format(t="track_name", a="track_artist")} AS safe_name
  FROM processed_tracks
),
first_line AS (
  SELECT * FROM keyed WHERE safe_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY safe_name ORDER BY line_no) = 1
),
first_features AS (
  SELECT track_id AS safe_name, embedding FROM audio_features
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_no) = 1
),
master AS (
  SELECT l.line_no AS id, l.track_id, l.track_name, l.track_artist, l.playlist_genre,
         {", ".join("l." + c for c in METADATA_SQL_COLUMNS)}, l.safe_name, f.embedding
  FROM first_line l JOIN first_features f ON l.safe_name = f.safe_name
  WHERE f.embedding IS NOT NULL AND len(f.embedding) = 56
    AND list_bool_and(list_transform(f.embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND {_FINITE_METADATA}
),
master_values AS (
  SELECT id, unnest(embedding)::DOUBLE AS v, generate_subscripts(embedding, 1) - 1 AS pos FROM master
),
stats AS (
  SELECT pos::INTEGER AS pos, avg(v) AS mean,
         CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS std
  FROM master_values GROUP BY pos
),
standardized AS (
  SELECT m.id, list((m.v - s.mean) / s.std ORDER BY m.pos) AS z
  FROM master_values m JOIN stats s USING (pos) GROUP BY m.id
),
unit AS (
  SELECT id, z, sqrt(list_sum(list_transform(z, lambda x: x * x))) AS n FROM standardized
),
space AS (
  SELECT m.id, m.track_name, m.track_artist, m.playlist_genre,
         [m.danceability, m.energy, m.speechiness, m.acousticness, m.instrumentalness, m.liveness, m.valence,
          m.tempo / 200.0] AS meta,
         CASE WHEN u.n = 0 THEN u.z ELSE list_transform(u.z, lambda x: x / u.n) END AS audio
  FROM master m JOIN unit u USING (id)
)
"""


def catalog_sql(select: str, ctes: str = "") -> str:
    """A reference query over the master, stats and space views (plus optional extra CTEs)."""
    return f"WITH {CATALOG_VIEWS_SQL}{', ' + ctes if ctes else ''} {select}"


def mse_sql(a: str, b: str) -> str:
    """Mean squared difference of two lists, as a DuckDB expression."""
    return f"(list_sum(list_transform(range(1, len({a}) + 1), lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i]))) / len({a}))"


def sq_dist_sql(a: str, b: str) -> str:
    return f"list_sum(list_transform(range(1, len({a}) + 1), lambda i: ({a}[i] - {b}[i]) * ({a}[i] - {b}[i])))"


def cos_dist_sql(a: str, b: str) -> str:
    """1 - cosine similarity, with similarity 0 when either vector is zero."""
    na, nb = f"sqrt(list_dot_product({a}, {a}))", f"sqrt(list_dot_product({b}, {b}))"
    return f"(1.0 - CASE WHEN {na} = 0 OR {nb} = 0 THEN 0.0 ELSE list_dot_product({a}, {b}) / ({na} * {nb}) END)"
