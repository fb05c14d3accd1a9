"""Catalog jobs over a table folder: keys, master build, merges and registrations.

Each job takes ``(spark, root)`` where ``root`` holds the Parquet tables, and
returns a DataFrame. Jobs that publish tables take an optional output folder;
by default they write under the session's shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.functions import keys
from sonara.operators import catalog
from sonara.plans import common
from sonara.session import materialize, output_path
from sonara.sources import csv_records, sinks, tables


def _read(spark, root, name):
    return tables.read_table(spark, root, name)


def safe_key_job(spark: SparkSession, root: str) -> DataFrame:
    """File-safe join key of every catalog line."""
    t = _read(spark, root, tables.TRACKS)
    return t.select("line_no", keys.safe_key("track_name", "track_artist").alias("safe_name"))


def file_stem_job(spark: SparkSession, root: str) -> DataFrame:
    """Stem and extension of every media file path."""
    return tables.media_listing(_read(spark, root, tables.MEDIA_FILES)).select("path", "stem", "ext")


def request_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Cache key of every outside request."""
    r = _read(spark, root, tables.OUTSIDE_REQUESTS)
    return r.select("request_id", keys.request_key("source").alias("request_key"))


def source_queries_job(spark: SparkSession, root: str) -> DataFrame:
    """Search strings for catalog lines (bulk query and fallbacks) and outside requests."""
    t = _read(spark, root, tables.TRACKS).where(F.col("track_name").isNotNull() & F.col("track_artist").isNotNull())
    catalog_rows = t.select(
        F.lit("catalog").alias("kind"), F.col("line_no").alias("id"),
        keys.bulk_query("track_name", "track_artist").alias("query"),
        keys.fallback_queries("track_name", "track_artist").alias("fallbacks"),
    )
    r = _read(spark, root, tables.OUTSIDE_REQUESTS)
    outside_rows = r.select(
        F.lit("outside").alias("kind"), F.col("request_id").alias("id"),
        keys.outside_query("source").alias("query"),
        F.array().cast("array<string>").alias("fallbacks"),
    )
    return catalog_rows.unionByName(outside_rows)


def processed_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.processed_keys(_read(spark, root, tables.TRACKS), _read(spark, root, tables.PROCESSED_TRACKS))


def unprocessed_items_job(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, root, tables.TRACKS)
    return catalog.unprocessed_items(t, _read(spark, root, tables.PROCESSED_TRACKS)).select(
        "line_no", "track_id", "track_name", "track_artist")


def dedup_keep_first_job(spark: SparkSession, root: str) -> DataFrame:
    """First feature row (lowest row_no) per key, whatever its vector holds."""
    f = _read(spark, root, tables.AUDIO_FEATURES)
    return catalog.first_rows(f, "track_id", "row_no").select("row_no", "track_id", "embedding")


def append_if_absent_job(spark: SparkSession, root: str) -> DataFrame:
    """Processed catalog merged with the full catalog by track id; processed rows win."""
    existing = _read(spark, root, tables.PROCESSED_TRACKS)
    new = _read(spark, root, tables.TRACKS)
    merged = catalog.append_if_absent(existing, new, "track_id", "line_no")
    return merged.select("track_id", "line_no", "from_existing")


def register_extracted_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Processed catalog plus the catalog rows whose audio now has features (written)."""
    t = _read(spark, root, tables.TRACKS)
    p = _read(spark, root, tables.PROCESSED_TRACKS)
    f = _read(spark, root, tables.AUDIO_FEATURES)
    grown = catalog.register_extracted(t, p, f)
    target = out_dir or output_path(spark, "processed_tracks")
    sinks.replace_parquet(grown, target)
    return spark.read.parquet(target).select("track_id", "line_no", "new")


def build_master_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the master table (replacing the old one) and its rejects.

    Fails without writing when no row survives the join and the checks.
    """
    processed = _read(spark, root, tables.PROCESSED_TRACKS)
    features = _read(spark, root, tables.AUDIO_FEATURES)
    # The join is computed once: the emptiness check and both writes read the checkpoint.
    checked = materialize(catalog.checked_candidates(processed, features))
    master, rejects = catalog.split_checked(checked)
    catalog.require_rows(master)
    target = out_dir or output_path(spark, "master")
    sinks.replace_parquet(master, os.path.join(target, "master"))
    sinks.replace_parquet(rejects, os.path.join(target, "rejects"))
    return spark.read.parquet(os.path.join(target, "master"))


def dataset_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.checked_summary(common.master_table(spark, root))


def distinct_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog.distinct_categories(common.master_table(spark, root))


def catalog_csv_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the full catalog as headered CSV and read it back with its declared schema.

    Catalog exports travel as CSV: values are quoted when needed, quotes are
    doubled, spaces at the ends are kept and nulls are written as empty fields.
    Reading back with the schema gives the same rows.
    """
    t = _read(spark, root, tables.TRACKS)
    target = out_dir or output_path(spark, "catalog_csv")
    sinks.write_csv(t, target)
    return csv_records.read_csv(spark, target, t.schema)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SAFE_KEY_SQL = f"SELECT line_no, {common.SAFE_KEY_SQL_EXPR.format(t='track_name', a='track_artist')} AS safe_name FROM tracks"

_NAME = "regexp_extract(path, '[^/]*$')"
FILE_STEM_SQL = f"""
SELECT path,
       CASE WHEN contains({_NAME}, '.') THEN regexp_replace({_NAME}, '\\.[^.]*$', '') ELSE {_NAME} END AS stem,
       CASE WHEN contains({_NAME}, '.') THEN regexp_extract({_NAME}, '\\.([^.]*)$', 1) ELSE '' END AS ext
FROM media_files
"""

REQUEST_KEY_SQL = """
SELECT request_id,
       'analysis_' || substr(rtrim(regexp_replace(source, '[^\\p{L}\\p{N} ]', '', 'g'), ' '), 1, 50) AS request_key
FROM outside_requests
"""

SOURCE_QUERIES_SQL = """
SELECT 'catalog' AS kind, line_no AS id,
       'ytsearch1:' || track_name || ' ' || track_artist || ' audio' AS query,
       ['scsearch1:' || track_name || ' ' || track_artist,
        'ytsearch1:' || track_name || ' ' || track_artist || ' lyrics'] AS fallbacks
FROM tracks WHERE track_name IS NOT NULL AND track_artist IS NOT NULL
UNION ALL
SELECT 'outside', request_id,
       CASE WHEN starts_with(source, 'http://') OR starts_with(source, 'https://') THEN source
            ELSE 'ytsearch1:' || source || ' official audio' END,
       []::VARCHAR[]
FROM outside_requests
"""

PROCESSED_KEYS_SQL = f"""
SELECT DISTINCT {common.SAFE_KEY_SQL_EXPR.format(t='track_name', a='track_artist')} AS safe_name
FROM tracks t
WHERE EXISTS (SELECT 1 FROM processed_tracks p WHERE p.track_id = t.track_id)
  AND {common.SAFE_KEY_SQL_EXPR.format(t='track_name', a='track_artist')} IS NOT NULL
"""

UNPROCESSED_ITEMS_SQL = """
SELECT line_no, track_id, track_name, track_artist FROM tracks t
WHERE NOT EXISTS (SELECT 1 FROM processed_tracks p WHERE p.track_id = t.track_id)
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT row_no, track_id, embedding FROM audio_features
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_no) = 1
"""

APPEND_IF_ABSENT_SQL = """
SELECT track_id, line_no, true AS from_existing FROM processed_tracks
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_no) = 1
UNION ALL
SELECT track_id, line_no, false FROM tracks t
WHERE NOT EXISTS (SELECT 1 FROM processed_tracks p WHERE p.track_id = t.track_id)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_no) = 1
"""

REGISTER_EXTRACTED_SQL = f"""
WITH manifest AS (
  SELECT track_id, {common.SAFE_KEY_SQL_EXPR.format(t='track_name', a='track_artist')} AS safe_name FROM tracks t
  WHERE NOT EXISTS (SELECT 1 FROM processed_tracks p WHERE p.track_id = t.track_id)
),
registered AS (
  SELECT DISTINCT track_id FROM manifest m
  WHERE EXISTS (SELECT 1 FROM audio_features f WHERE f.track_id = m.safe_name)
)
SELECT track_id, line_no, false AS new FROM processed_tracks
UNION ALL
SELECT track_id, line_no, true FROM tracks
WHERE track_id IN (SELECT track_id FROM registered)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_no) = 1
"""

BUILD_MASTER_SQL = common.catalog_sql("SELECT * FROM master")

DATASET_SUMMARY_SQL = common.catalog_sql("""
SELECT count(*)::BIGINT AS n_rows, 15 AS n_columns, min(len(embedding))::INTEGER AS min_width,
       max(len(embedding))::INTEGER AS max_width
FROM master
""")

DISTINCT_CATEGORIES_SQL = common.catalog_sql("""
SELECT (row_number() OVER (ORDER BY playlist_genre))::INTEGER AS position, playlist_genre
FROM (SELECT DISTINCT playlist_genre FROM master WHERE playlist_genre IS NOT NULL)
""")
