"""The search space: metadata vectors, standardized unit audio vectors, fused vectors.

Statistics are one aggregate pass (mean and population std of each of the 56
positions, combined map-side). The result is 112 numbers, so it is collected and
inlined as literal arrays: every later projection is a narrow map with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonara.functions import vectors
from sonara.functions.names import AUDIO_WIDTH, METADATA_COLUMNS, PROFILE_COLUMNS, TEMPO_DIVISOR


@dataclass(frozen=True)
class FeatureStats:
    """Per-position mean and population std of catalog audio vectors (std 0 stored as 1)."""

    mean: tuple[float, ...]
    std: tuple[float, ...]

    def to_rows(self):
        return [(i, m, s) for i, (m, s) in enumerate(zip(self.mean, self.std))]


STATS_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
])


def metadata_vector(df: DataFrame, name: str = "meta") -> DataFrame:
    """Eight metadata values as doubles, tempo divided by 200 (not clipped)."""
    parts = [F.col(c).cast("double") for c in METADATA_COLUMNS[:-1]]
    parts.append(F.col(METADATA_COLUMNS[-1]).cast("double") / F.lit(TEMPO_DIVISOR))
    return df.withColumn(name, F.array(*parts))


def stats_rows(master: DataFrame, column: str = "embedding") -> DataFrame:
    """Per-position mean and population std (std 0 reported as 1): one row per position.

    The vectors are exploded to (pos, value) inside the scan stage and the
    aggregate is combined map-side, so each partition sends one small row per
    position whatever the catalog size.
    """
    values = master.select(F.posexplode(F.col(column)).alias("pos", "v"))
    agg = values.groupBy("pos").agg(
        F.avg(F.col("v").cast("double")).alias("mean"), F.stddev_pop(F.col("v").cast("double")).alias("std"))
    return agg.select(
        F.col("pos").cast("int").alias("pos"), "mean",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("std"),
    )


def collect_stats(master: DataFrame, column: str = "embedding", width: int = AUDIO_WIDTH) -> FeatureStats:
    """The statistics as literals for later projections (2 x width numbers)."""
    rows = sorted(stats_rows(master, column).collect(), key=lambda r: r["pos"])
    if len(rows) != width or any(r["mean"] is None for r in rows):
        raise ValueError(f"feature statistics need catalog rows with {width} values")
    return FeatureStats(tuple(float(r["mean"]) for r in rows), tuple(float(r["std"]) for r in rows))


def standardize(df: DataFrame, stats: FeatureStats, column: str = "embedding", name: str = "z") -> DataFrame:
    """z[i] = (x[i] - mean[i]) / std[i], with the catalog's statistics."""
    mean = vectors.literal_array(stats.mean)
    std = vectors.literal_array(stats.std)
    x = F.col(column).cast("array<double>")
    z = F.transform(x, lambda v, i: (v - mean[i]) / std[i])
    return df.withColumn(name, z)


def l2_normalize(df: DataFrame, column: str = "z", name: str = "audio") -> DataFrame:
    """Scale to unit Euclidean length; a zero vector stays zero."""
    return df.withColumn(name, vectors.unit_length(F.col(column)))


def search_space(master: DataFrame, stats: FeatureStats) -> DataFrame:
    """id, names, genre, metadata vector and standardized unit audio vector per catalog row."""
    with_meta = metadata_vector(master)
    z = standardize(with_meta, stats)
    unit = l2_normalize(z)
    return unit.select("id", "track_name", "track_artist", "playlist_genre", "meta", "audio")


def valid_vector(column: str, width: int = AUDIO_WIDTH):
    e = F.col(column)
    return e.isNotNull() & (F.size(e) == width) & vectors.all_finite(e)


def normalize_external(requests: DataFrame, stats: FeatureStats, key: str = "request_id",
                       column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Outside vectors put into the catalog's audio space with the catalog's statistics.

    Each row is handled on its own (the statistics are fixed), so this also runs
    on a stream. Rows without exactly 56 finite values go to the rejects.
    """
    ok = valid_vector(column)
    good = requests.where(ok)
    rejects = requests.where(~ok | F.col(column).isNull()).select(
        key,
        F.when(F.col(column).isNull(), F.lit("missing vector"))
        .when(F.size(column) != AUDIO_WIDTH, F.lit("wrong vector width"))
        .otherwise(F.lit("non-finite value")).alias("reason"),
    )
    audio = l2_normalize(standardize(good, stats, column)).select(key, "audio")
    return audio, rejects


def fused_vector(space: DataFrame, name: str = "fused") -> DataFrame:
    """64 values: metadata followed by normalized audio, no further scaling."""
    return space.withColumn(name, F.concat("meta", "audio"))


def feature_profile(master: DataFrame) -> DataFrame:
    """Long table: one (id, feature, value) row per unit-range metadata column."""
    return master.select("id", *[F.col(c).cast("double").alias(c) for c in PROFILE_COLUMNS]).unpivot(
        "id", PROFILE_COLUMNS, "feature", "value"
    )
