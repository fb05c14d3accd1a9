"""Catalog operators: keep-first deduplication, merges and the master table.

"First" always means the lowest value of an explicit order column, never the
physical row order, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonara.functions import keys, vectors
from sonara.functions.names import AUDIO_WIDTH, CATALOG_COLUMNS, METADATA_COLUMNS

MASTER_COLUMNS = ["id"] + CATALOG_COLUMNS + ["safe_name", "embedding"]


class EmptyMasterError(RuntimeError):
    """Raised when no catalog line joins to a valid feature row."""


def keep_first(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """One row per key: the row with the lowest ``order`` value, columns unchanged.

    A hash aggregate with ``min_by`` combines rows map-side, so a key holding a
    large share of the rows never funnels them into one task.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in key_cols]
    picked = df.groupBy(*key_cols).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_first")
    )
    return picked.select(*[F.col(c) for c in key_cols], *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def first_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key as in ``keep_first``, for wide rows whose ``order`` values are unique and not null.

    Only key and order are aggregated. The winning rows are then fetched by their
    order value with a hash join, so wide columns are neither sorted nor carried along.
    """
    first = df.groupBy(key).agg(F.min(order).alias(order)).select(order)
    return df.join(first.hint("shuffle_hash"), order, "left_semi").select(*df.columns)


def with_safe_name(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("safe_name", keys.safe_key("track_name", "track_artist"))


def unprocessed_items(tracks: DataFrame, processed: DataFrame) -> DataFrame:
    """Catalog lines whose track id is in no processed line (every such line stays)."""
    return tracks.join(processed.select("track_id").distinct(), "track_id", "left_anti").select(*tracks.columns)


def processed_keys(tracks: DataFrame, processed: DataFrame) -> DataFrame:
    """Distinct safe keys of catalog lines whose track id has been processed."""
    done = tracks.join(processed.select("track_id").distinct(), "track_id", "left_semi")
    return (
        done.select(keys.safe_key("track_name", "track_artist").alias("safe_name"))
        .where(F.col("safe_name").isNotNull())
        .distinct()
    )


def append_if_absent(existing: DataFrame, new: DataFrame, key: str, order: str) -> DataFrame:
    """Merge ``new`` into ``existing`` by key: the existing row wins a clash, keys end unique.

    Both sides keep their first row per key; ``from_existing`` tells the source.
    """
    old = keep_first(existing, key, order).withColumn("from_existing", F.lit(True))
    fresh = keep_first(new.join(existing.select(key).distinct(), key, "left_anti"), key, order)
    fresh = fresh.withColumn("from_existing", F.lit(False))
    return old.unionByName(fresh, allowMissingColumns=True)


def registered_ids(tracks: DataFrame, processed: DataFrame, extracted_keys: DataFrame) -> DataFrame:
    """Track ids whose manifest line's safe key has extracted features."""
    manifest = with_safe_name(unprocessed_items(tracks, processed))
    return (
        manifest.join(extracted_keys.select(F.col("track_id").alias("safe_name")).distinct(), "safe_name", "left_semi")
        .select("track_id")
        .distinct()
    )


def register_extracted(tracks: DataFrame, processed: DataFrame, features: DataFrame) -> DataFrame:
    """The processed catalog grown by catalog rows whose audio now has features.

    Every processed line is kept unchanged (``new`` false); each registered track
    id adds its first catalog line (``new`` true). All extracted keys are used,
    not only recent ones, so a rerun adds nothing.
    """
    ids = registered_ids(tracks, processed, features)
    added = keep_first(tracks.join(ids, "track_id", "left_semi"), "track_id", "line_no")
    return (
        processed.withColumn("new", F.lit(False))
        .unionByName(added.withColumn("new", F.lit(True)), allowMissingColumns=True)
    )


def master_candidates(processed: DataFrame, features: DataFrame) -> DataFrame:
    """Processed lines joined to features by safe key, one row per key, before validation.

    The row numbers that win (``line_no`` and ``row_no``, each unique) are found on narrow
    columns. Only then are the rows fetched by these numbers with hash joins, so
    vectors are never sorted and lose no time in an aggregate.
    """
    lines = with_safe_name(processed.select("line_no", "track_name", "track_artist")).where(F.col("safe_name").isNotNull())
    first_line = lines.groupBy("safe_name").agg(F.min("line_no").alias("line_no"))
    first_row = features.groupBy(F.col("track_id").alias("safe_name")).agg(F.min("row_no").alias("row_no"))
    chosen = first_line.join(first_row, "safe_name")
    known = processed.select("line_no", *CATALOG_COLUMNS).join(chosen.hint("shuffle_hash"), "line_no")
    joined = features.select("row_no", "embedding").join(known.hint("shuffle_hash"), "row_no")
    return joined.select(F.col("line_no").alias("id"), *CATALOG_COLUMNS, "safe_name", "embedding")


def rejection_reason():
    emb = F.col("embedding")
    meta_ok = None
    for c in METADATA_COLUMNS:
        cond = vectors.finite(c)
        meta_ok = cond if meta_ok is None else meta_ok & cond
    return (
        F.when(emb.isNull(), F.lit("null embedding"))
        .when(F.size(emb) != AUDIO_WIDTH, F.concat(F.lit("embedding has "), F.size(emb).cast("string"), F.lit(" values")))
        .when(~vectors.all_finite(emb), F.lit("embedding has a non-finite value"))
        .when(~meta_ok, F.lit("metadata has a null or non-finite value"))
    )


def build_master(processed: DataFrame, features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The searchable master table and its rejects.

    Processed lines are keyed by safe name and inner-joined to feature rows on it;
    per key the lowest line_no meets the lowest-row_no feature row, and
    ``id`` = that line_no. Rows with a vector that is not 56 finite values, or
    with missing or non-finite metadata, go to the rejects with a reason.
    """
    checked = master_candidates(processed, features).withColumn("reason", rejection_reason())
    return split_checked(checked)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(master, rejects) of joined rows that carry a rejection ``reason`` (null when valid)."""
    master = checked.where(F.col("reason").isNull()).select(*MASTER_COLUMNS)
    rejects = checked.where(F.col("reason").isNotNull()).select("id", "safe_name", "reason")
    return master, rejects


def checked_candidates(processed: DataFrame, features: DataFrame) -> DataFrame:
    """Joined rows with their rejection reason (null when the row is valid)."""
    return master_candidates(processed, features).withColumn("reason", rejection_reason())


def require_rows(master: DataFrame) -> None:
    if master.isEmpty():
        raise EmptyMasterError("the master join produced no valid rows; check the safe-name keys")


def dataset_summary(master: DataFrame) -> DataFrame:
    """One row: row count, column count and least and greatest vector width."""
    return master.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(master.columns)).cast("int").alias("n_columns"),
        F.min(F.size("embedding")).cast("int").alias("min_width"),
        F.max(F.size("embedding")).cast("int").alias("max_width"),
    )


def checked_summary(master: DataFrame) -> DataFrame:
    """``dataset_summary`` that fails instead of describing an empty master."""
    summary = dataset_summary(master)
    row = summary.first()
    if row is None or row["n_rows"] == 0:
        raise EmptyMasterError("the master table has no rows")
    return summary


def distinct_categories(master: DataFrame, column: str = "playlist_genre") -> DataFrame:
    """Sorted distinct non-null values with 1-based positions (binary string order).

    The distinct values are reduced map-side; their sorted list (one entry per
    category, a short list) is numbered by ``posexplode``.
    """
    values = master.select(column).where(F.col(column).isNotNull()).distinct()
    listed = values.agg(F.array_sort(F.collect_list(F.col(column))).alias("_values"))
    return listed.select(F.posexplode("_values").alias("_pos", column)).select(
        (F.col("_pos") + 1).cast("int").alias("position"), column)
