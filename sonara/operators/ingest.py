"""Download bookkeeping: the manifest, what is done, what is pending, failures and progress.

The downloader itself (a network tool) runs outside Spark. These operators
decide its work and record its outcome, as joins and aggregates over whole
tables: a catalog line is pending when its file-safe key is in none of the
"done" sets (processed catalog, files on disk, failure log).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonara.functions import keys
from sonara.operators import catalog, ordering
from sonara.sources import tables

BATCH_SIZE = 1000
MANIFEST_SEED = 42

# Lower-cased error texts that mark a download failure as transient (worth a retry).
TRANSIENT_MARKERS = (
    "bot", "429", "too many requests", "rate-limit", "ssl", "timed out", "connection reset", "unavailable",
)
# A sign-in prompt is transient too, unless it is about age verification.
SIGN_IN_MARKER = "sign in to confirm"
AGE_MARKER = "age"

# Preferred media containers, best first; any other extension ranks after them.
MEDIA_PREFERENCE = ("m4a", "mp3", "webm", "opus")

FAILURE_FIELDS = ["track_name", "artist_name", "query", "error"]


def build_manifest(tracks: DataFrame, processed: DataFrame, seed: int = MANIFEST_SEED,
                   batch_size: int = BATCH_SIZE) -> DataFrame:
    """Unprocessed catalog lines with safe key, a seeded random ordinal and a batch number.

    Every line stays (repeated track ids too). The ordinal is a uniformly random
    permutation of 0..n-1 fixed by the seed, numbered in hash buckets so no task
    sees more than a bucket.
    """
    todo = catalog.with_safe_name(catalog.unprocessed_items(tracks, processed))
    shuffled = ordering.random_positions(todo, "line_no", seed, "manifest", name="ordinal")
    return shuffled.withColumn("batch", F.floor(F.col("ordinal") / F.lit(batch_size)).cast("int"))


def manifest_batch(manifest: DataFrame, batch: int, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Rows with ``batch_size * b <= ordinal < batch_size * (b + 1)`` (the batch column prunes files)."""
    lo, hi = batch_size * int(batch), batch_size * (int(batch) + 1)
    return manifest.where((F.col("batch") == F.lit(int(batch))) & (F.col("ordinal") >= lo) & (F.col("ordinal") < hi))


def failure_keys(entries: DataFrame) -> DataFrame:
    """Safe keys of parsed failure-log entries."""
    return entries.select(keys.safe_key("track_name", "artist_name").alias("safe_name"))


def done_keys(tracks: DataFrame, processed: DataFrame, media_files: DataFrame, failures: DataFrame) -> DataFrame:
    """Distinct non-null safe keys that need no download.

    Keys of processed catalog lines, stems of every media file (any extension,
    empty files included) and safe keys of the failure-log entries.
    """
    processed_keys = catalog.processed_keys(tracks, processed)
    stems = media_files.select(keys.file_stem("path").alias("safe_name"))
    logged = failure_keys(failures)
    union = processed_keys.unionByName(stems).unionByName(logged)
    return union.where(F.col("safe_name").isNotNull()).distinct()


def pending_downloads(manifest: DataFrame, done: DataFrame, batch: int | None = None) -> DataFrame:
    """Manifest rows whose key is not done, with their batch and bulk search text."""
    rows = manifest if batch is None else manifest.where(F.col("batch") == F.lit(int(batch)))
    todo = rows.where(F.col("safe_name").isNotNull()).join(done, "safe_name", "left_anti")
    return todo.select(
        "line_no", "track_id", "safe_name", keys.bulk_query("track_name", "track_artist").alias("query"), "batch"
    )


def is_transient(error: Column | str) -> Column:
    """True when the lower-cased error text marks a retryable failure (plain substring tests)."""
    e = F.lower(F.coalesce(F.col(error) if isinstance(error, str) else error, F.lit("")))
    hit = None
    for marker in TRANSIENT_MARKERS:
        cond = e.contains(marker)
        hit = cond if hit is None else hit | cond
    sign_in = e.contains(SIGN_IN_MARKER) & ~e.contains(AGE_MARKER)
    return hit | sign_in


def failed_attempts(attempts: DataFrame) -> DataFrame:
    """Failed attempts, one row per attempt id (rows sharing an id are exact copies)."""
    failed = attempts.where(F.col("outcome") == F.lit("failed"))
    return catalog.keep_first(failed, "attempt_id", "attempted_at")


def classify_failure(attempts: DataFrame) -> DataFrame:
    return failed_attempts(attempts).select("attempt_id", "safe_name", "error", is_transient("error").alias("transient"))


def permanent_failures(attempts: DataFrame) -> DataFrame:
    """Failure-log entries for failed attempts that a retry would not fix."""
    failed = failed_attempts(attempts)
    return failed.where(~is_transient("error")).select("attempt_id", *FAILURE_FIELDS)


def log_lines(entries: DataFrame) -> DataFrame:
    """JSON Lines of failure-log entries: the four fields (nulls written) plus the attempt id."""
    payload = F.struct(*[F.col(c) for c in FAILURE_FIELDS], F.col("attempt_id"))
    return entries.select(F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def logged_attempt_ids(log_text: DataFrame) -> DataFrame:
    """Attempt ids already recorded in a failure log read as text (lines without one are skipped)."""
    parsed = F.from_json(F.regexp_replace(F.col("value"), r"^[ \t\r\n]+|[ \t\r\n]+$", ""), "attempt_id long")
    return log_text.select(parsed["attempt_id"].alias("attempt_id")).where(F.col("attempt_id").isNotNull()).distinct()


def media_priority(ext: Column | str) -> Column:
    """0 for the most preferred container, then 1, 2, 3; anything else (or none) 4."""
    e = F.col(ext) if isinstance(ext, str) else ext
    out = F.lit(len(MEDIA_PREFERENCE))
    for rank in reversed(range(len(MEDIA_PREFERENCE))):
        out = F.when(e == F.lit(MEDIA_PREFERENCE[rank]), F.lit(rank)).otherwise(out)
    return out


def preferred_media_file(media_files: DataFrame) -> DataFrame:
    """One file per stem: best container first, then the smallest path (binary order).

    ``min_by`` is combined map-side, so a stem with many files costs no more than one.
    """
    listed = tables.media_listing(media_files)
    picked = listed.groupBy("stem").agg(
        F.min_by(F.col("path"), F.struct(media_priority("ext").alias("p"), F.col("path").alias("q"))).alias("path")
    )
    return picked.select("stem", "path")


def unextracted_files(clips: DataFrame, features: DataFrame, path: str = "clip_path") -> DataFrame:
    """Clips whose stem has no feature row yet (a malformed feature row still counts)."""
    stems = clips.select(path, keys.file_stem(path).alias("stem"))
    known = features.select(F.col("track_id").alias("stem"))
    return stems.join(known, "stem", "left_anti").select(path, "stem")


def batch_progress(manifest: DataFrame, pending: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per batch: manifest rows, pending, done, and distinct attempts that succeeded or failed.

    Batches seen only in the attempts are listed too, with total 0.
    """
    totals = manifest.groupBy("batch").agg(F.count(F.lit(1)).alias("total"))
    waiting = pending.groupBy("batch").agg(F.count(F.lit(1)).alias("pending"))
    outcomes = attempts.select("attempt_id", "batch", "outcome").distinct().groupBy("batch").agg(
        F.count_distinct(F.when(F.col("outcome") == "downloaded", F.col("attempt_id"))).alias("succeeded"),
        F.count_distinct(F.when(F.col("outcome") == "failed", F.col("attempt_id"))).alias("failed"),
    )
    merged = totals.join(waiting, "batch", "left").join(outcomes, "batch", "full")
    zero = F.lit(0).cast("long")
    total = F.coalesce(F.col("total"), zero)
    pend = F.coalesce(F.col("pending"), zero)
    return merged.select(
        F.col("batch").cast("int").alias("batch"),
        total.alias("total"),
        pend.alias("pending"),
        (total - pend).alias("done"),
        F.coalesce(F.col("succeeded"), zero).alias("succeeded"),
        F.coalesce(F.col("failed"), zero).alias("failed"),
    )


def ingest_audit(tracks: DataFrame, processed: DataFrame, media_files: DataFrame, failures: DataFrame,
                 features: DataFrame, master: DataFrame) -> DataFrame:
    """How far every key has come from the catalog to the search: one row per key, one flag per stage.

    Keys that stand in only one of the tables have their row too, so files without a
    catalog line and features without a processed line show up.
    """
    files = tables.media_listing(media_files).select(F.col("stem").alias("safe_name"))
    stages = {
        "catalogued": catalog.with_safe_name(tracks),
        "on_disk": files,
        "has_audio": tables.scan_media_files(media_files).select(F.col("stem").alias("safe_name")),
        "failed": failure_keys(failures),
        "extracted": features.select(F.col("track_id").alias("safe_name")),
        "registered": catalog.with_safe_name(processed),
        "searchable": master,
    }
    seen = [keyed.select("safe_name", F.lit(stage).alias("stage")) for stage, keyed in stages.items()]
    return reduce(DataFrame.unionByName, seen).where(F.col("safe_name").isNotNull()).groupBy("safe_name").agg(
        *[F.max(F.col("stage") == stage).alias(stage) for stage in stages])
