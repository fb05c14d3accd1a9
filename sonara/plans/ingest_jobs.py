"""Download bookkeeping jobs over a table folder: manifest, to-do list, failures, progress.

The manifest and the failure log are state kept between runs. Their default
locations are stable paths under the shared folder, scoped by the input
folder, so a later run finds what an earlier run wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.operators import ingest
from sonara.plans import common
from sonara.session import materialize, output_path, state_path
from sonara.sources import parts, tables

MANIFEST_COLUMNS = [
    "line_no", "track_id", "track_name", "track_artist", "playlist_genre", "danceability", "energy",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "safe_name", "ordinal", "batch",
]


def _read(spark, root, name):
    return tables.read_table(spark, root, name)


def manifest(spark: SparkSession, root: str, manifest_dir: str | None = None) -> DataFrame:
    """The download manifest: built and written (partitioned by batch) only if no complete one exists.

    An existing manifest is reused unchanged, even when the catalog has changed
    since, so batch numbers stay stable across nightly runs. One that an earlier
    run left half-written is passed over and built again.
    """
    path = manifest_dir or state_path(spark, "manifest", root)
    if not parts.complete_parts(spark, path):
        built = ingest.build_manifest(_read(spark, root, tables.TRACKS), _read(spark, root, tables.PROCESSED_TRACKS))
        parts.write_part(built.select(*MANIFEST_COLUMNS), path, 0, partition_by=("batch",))
    stored = spark.read.parquet(parts.complete_parts(spark, path)[0])
    return stored.select(*[F.col(c).cast("int") if c == "batch" else F.col(c) for c in MANIFEST_COLUMNS])


def build_manifest_job(spark: SparkSession, root: str, manifest_dir: str | None = None) -> DataFrame:
    return manifest(spark, root, manifest_dir)


def manifest_batch_job(spark: SparkSession, root: str, batch: int = 0, manifest_dir: str | None = None) -> DataFrame:
    rows = ingest.manifest_batch(manifest(spark, root, manifest_dir), batch)
    return rows.select("line_no", "track_id", "safe_name", "ordinal", "batch")


def scan_failure_log_job(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_failure_log(spark, root).select("line_no", "track_name", "artist_name", "query", "error")


def done_keys(spark: SparkSession, root: str) -> DataFrame:
    return ingest.done_keys(
        _read(spark, root, tables.TRACKS), _read(spark, root, tables.PROCESSED_TRACKS),
        _read(spark, root, tables.MEDIA_FILES), tables.scan_failure_log(spark, root, strings_only=True),
    )


def done_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return done_keys(spark, root)


def pending_downloads_job(spark: SparkSession, root: str, batch: int | None = None,
                          manifest_dir: str | None = None) -> DataFrame:
    return ingest.pending_downloads(manifest(spark, root, manifest_dir), done_keys(spark, root), batch)


def classify_failure_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.classify_failure(_read(spark, root, tables.FETCH_ATTEMPTS))


def record_fetch_failures(spark: SparkSession, root: str, log_dir: str) -> DataFrame:
    """Append this run's permanent failures to the JSON Lines log at ``log_dir``; return them.

    The log is a folder of numbered parts, read in that order: part 0 holds the
    lines of the ``failure_log`` table, each later part the entries of one run.
    Entries carry their attempt id, so an attempt that is already in the log is
    never written again. A part that a run left half-written does not count, and
    its entries are written anew.
    """
    old = _read(spark, root, tables.FAILURE_LOG).orderBy("line_no").select(F.col("line").alias("value"))
    parts.write_part(old, log_dir, 0, kind="text")
    existing = parts.read_parts(spark, log_dir, "value string", kind="text")
    fresh = ingest.permanent_failures(_read(spark, root, tables.FETCH_ATTEMPTS))
    fresh = fresh.join(ingest.logged_attempt_ids(existing), "attempt_id", "left_anti")
    fresh = materialize(fresh.select("attempt_id", *ingest.FAILURE_FIELDS))
    if not fresh.isEmpty():
        parts.write_part(ingest.log_lines(fresh), log_dir, max(parts.complete_parts(spark, log_dir)) + 1, kind="text")
    return fresh


def record_fetch_failures_job(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """New failure-log entries for permanent failures (into a fresh log unless one is given)."""
    return record_fetch_failures(spark, root, log_dir or output_path(spark, "failure_log"))


def batch_progress_job(spark: SparkSession, root: str, manifest_dir: str | None = None) -> DataFrame:
    rows = manifest(spark, root, manifest_dir)
    pending = ingest.pending_downloads(rows, done_keys(spark, root))
    return ingest.batch_progress(rows, pending, _read(spark, root, tables.FETCH_ATTEMPTS))


def preferred_media_file_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.preferred_media_file(_read(spark, root, tables.MEDIA_FILES))


def scan_media_files_job(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_media_files(_read(spark, root, tables.MEDIA_FILES))


def unextracted_files_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest.unextracted_files(_read(spark, root, tables.CLIPS), _read(spark, root, tables.AUDIO_FEATURES))


def ingest_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each track has come from the catalog to the search."""
    return ingest.ingest_audit(
        _read(spark, root, tables.TRACKS), _read(spark, root, tables.PROCESSED_TRACKS), _read(spark, root, tables.MEDIA_FILES),
        tables.scan_failure_log(spark, root), _read(spark, root, tables.AUDIO_FEATURES), common.master_table(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLASSIFY_FAILURE_SQL = """
SELECT DISTINCT attempt_id, safe_name, error,
  (contains(e, 'bot') OR contains(e, '429') OR contains(e, 'too many requests') OR contains(e, 'rate-limit')
   OR contains(e, 'ssl') OR contains(e, 'timed out') OR contains(e, 'connection reset')
   OR contains(e, 'unavailable') OR (contains(e, 'sign in to confirm') AND NOT contains(e, 'age'))) AS transient
FROM (SELECT *, lower(coalesce(error, '')) AS e FROM fetch_attempts WHERE outcome = 'failed')
"""

_NAME = "regexp_extract(path, '[^/]*$')"
_STEM = f"CASE WHEN contains({_NAME}, '.') THEN regexp_replace({_NAME}, '\\.[^.]*$', '') ELSE {_NAME} END"
_EXT = f"CASE WHEN contains({_NAME}, '.') THEN regexp_extract({_NAME}, '\\.([^.]*)$', 1) ELSE '' END"

MEDIA_STEMS_SQL = f"SELECT {_STEM} AS stem FROM media_files"

SCAN_MEDIA_FILES_SQL = f"""
SELECT path, {_STEM} AS stem, {_EXT} AS ext, length FROM media_files
WHERE (ends_with(path, '.m4a') OR ends_with(path, '.mp3')) AND length > 0
"""

PREFERRED_MEDIA_FILE_SQL = f"""
SELECT stem, path FROM (
  SELECT path, {_STEM} AS stem,
         CASE {_EXT} WHEN 'm4a' THEN 0 WHEN 'mp3' THEN 1 WHEN 'webm' THEN 2 WHEN 'opus' THEN 3 ELSE 4 END AS p
  FROM media_files)
QUALIFY row_number() OVER (PARTITION BY stem ORDER BY p, path) = 1
"""

_CLIP_NAME = "regexp_extract(clip_path, '[^/]*$')"
UNEXTRACTED_FILES_SQL = f"""
SELECT clip_path, stem FROM (
  SELECT clip_path,
         CASE WHEN contains({_CLIP_NAME}, '.') THEN regexp_replace({_CLIP_NAME}, '\\.[^.]*$', '')
              ELSE {_CLIP_NAME} END AS stem
  FROM clips) c
WHERE NOT EXISTS (SELECT 1 FROM audio_features f WHERE f.track_id = c.stem)
"""

# Keys of the failure log's valid lines, as far as DuckDB's JSON functions can tell them.
_KEY = common.SAFE_KEY_SQL_EXPR
LOGGED_NAMES_SQL = """
SELECT line ->> '$.track_name' AS track_name, line ->> '$.artist_name' AS artist_name
FROM (SELECT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS line FROM failure_log WHERE json_valid(line))
WHERE json_type(line) = 'OBJECT'
"""
_FLAGS = ("catalogued", "on_disk", "has_audio", "failed", "extracted", "registered", "searchable")
INGEST_AUDIT_SQL = common.catalog_sql(f"""
SELECT safe_name, {", ".join(f"bool_or(stage = '{f}') AS {f}" for f in _FLAGS)} FROM (
  SELECT {_KEY.format(t="track_name", a="track_artist")} AS safe_name, 'catalogued' AS stage FROM tracks
  UNION ALL SELECT {_STEM}, 'on_disk' FROM media_files
  UNION ALL SELECT stem, 'has_audio' FROM ({SCAN_MEDIA_FILES_SQL})
  UNION ALL SELECT {_KEY.format(t="track_name", a="artist_name")}, 'failed' FROM ({LOGGED_NAMES_SQL})
  UNION ALL SELECT track_id, 'extracted' FROM audio_features
  UNION ALL SELECT {_KEY.format(t="track_name", a="track_artist")}, 'registered' FROM processed_tracks
  UNION ALL SELECT safe_name, 'searchable' FROM master)
WHERE safe_name IS NOT NULL GROUP BY safe_name
""")
