"""Audio descriptor jobs over a table folder: prepared clips, frames, per-clip statistics, features."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.operators import signal
from sonara.session import materialize, output_path
from sonara.sources import sinks, tables


def _clips(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.CLIPS)


def prepared_clips(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return signal.prepare_clips(_clips(spark, root))


def prepare_clips_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mono 22,050 Hz signals; clips that cannot be analysed are written to an error table."""
    prepared, errors = prepared_clips(spark, root)
    target = out_dir or output_path(spark, "prepared_clips")
    sinks.replace_parquet(errors, os.path.join(target, "errors"))
    return prepared


def frames(spark: SparkSession, root: str) -> DataFrame:
    """Per-frame descriptors of every analysable clip, computed once per call and checkpointed."""
    return signal.stored_frames(prepared_clips(spark, root)[0])


def frame_spectra_job(spark: SparkSession, root: str) -> DataFrame:
    return signal.frame_spectra(prepared_clips(spark, root)[0])


def mfcc_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return signal.mfcc_stats(frames(spark, root))


def chroma_means_job(spark: SparkSession, root: str) -> DataFrame:
    return signal.chroma_means(frames(spark, root))


def spectral_shape_job(spark: SparkSession, root: str) -> DataFrame:
    return signal.spectral_shape(frames(spark, root))


def temporal_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return signal.temporal_stats(frames(spark, root))


def tempo_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return signal.tempo_estimate(frames(spark, root))


def spectral_contrast_job(spark: SparkSession, root: str) -> DataFrame:
    return signal.spectral_contrast(frames(spark, root))


def merge_features(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Existing keys keep their first (lowest row_no) row; new keys are appended; keys end unique."""
    from sonara.operators import catalog

    old = catalog.first_rows(existing.select("row_no", "track_id", "embedding"), "track_id", "row_no")
    fresh = new_rows.join(old.select("track_id"), "track_id", "left_anti")
    return old.select("track_id", F.lit(True).alias("from_existing"), "embedding").unionByName(
        fresh.select("track_id", F.lit(False).alias("from_existing"), "embedding"))


def extract_features_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Descriptors for clips not yet in the features table, appended to it; bad clips set aside."""
    features = tables.read_table(spark, root, tables.AUDIO_FEATURES)
    rows, errors = signal.extract_features(_clips(spark, root), features)
    rows = materialize(rows)
    target = out_dir or output_path(spark, "features")
    sinks.replace_parquet(errors, os.path.join(target, "errors"))
    sinks.replace_parquet(merge_features(features, rows.drop("clip_path")), os.path.join(target, "features"))
    return spark.read.parquet(os.path.join(target, "features"))


def match_new_clips_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ten catalog clips nearest to each newly fetched clip.

    The descriptors of both sides and the clips that could not be analysed are written
    beside the matches.
    """
    target = out_dir or output_path(spark, "new_clip_matches")
    sides = {}
    for name in (tables.CLIPS, tables.NEW_CLIPS):
        described, errors = signal.describe_clips(tables.read_table(spark, root, name))
        sinks.replace_parquet(described, os.path.join(target, f"{name}_descriptors"))
        sinks.replace_parquet(errors, os.path.join(target, f"{name}_errors"))
        sides[name] = spark.read.parquet(os.path.join(target, f"{name}_descriptors"))
    return signal.match_clips(sides[tables.NEW_CLIPS], sides[tables.CLIPS])
