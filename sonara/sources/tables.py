"""Readers for the catalog, feature, media, log and request tables.

Every table is a Parquet dataset ``<root>/<name>.parquet``. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonara.functions import keys
from sonara.sources.parts import read_parts

TRACKS = "tracks"
PROCESSED_TRACKS = "processed_tracks"
AUDIO_FEATURES = "audio_features"
MEDIA_FILES = "media_files"
CLIPS = "clips"
NEW_CLIPS = "new_clips"
FETCH_ATTEMPTS = "fetch_attempts"
FAILURE_LOG = "failure_log"
SEARCH_LOG = "search_log"
OUTSIDE_REQUESTS = "outside_requests"
TRIPLET_CHECKS = "triplet_checks"

FAILURE_ENTRY_SCHEMA = T.StructType([
    T.StructField("track_name", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("error", T.StringType()),
])

FEATURES_SCHEMA = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet state table; a table that does not exist yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND" or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def parse_failure_lines(lines: DataFrame, line_col: str = "line", strings_only: bool = False) -> DataFrame:
    """Parse raw JSON Lines of the failure log.

    A line counts when it is one strict JSON object (surrounding white space allowed)
    with ``track_name`` and ``artist_name`` present and non-null, and with
    ``strings_only`` both of them strings. Cut-off, empty and otherwise invalid
    lines are skipped, as are objects that repeat a key; extra fields are ignored.
    """
    # The parser stops after the first whole value. Inside both an object and an array,
    # anything that follows the line's own value is an error.
    line = F.col(line_col)
    entry = F.try_parse_json(F.concat(F.lit('{"entry":'), line, F.lit("}")))
    whole = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()

    def field(name: str, kind: str = "string") -> Column:
        return F.try_variant_get("_entry", f"$.entry.{name}", kind)

    out = lines.withColumn("_entry", F.when(whole, entry))
    for name in ("track_name", "artist_name"):
        out = out.where(field(name).isNotNull())
        if strings_only:
            out = out.where(F.schema_of_variant(field(name, "variant")) == "STRING")
    return out.select(*[c for c in lines.columns if c != line_col], *[field(f.name).alias(f.name) for f in FAILURE_ENTRY_SCHEMA.fields])


def scan_failure_log(spark: SparkSession, root: str, strings_only: bool = False) -> DataFrame:
    """Failure-log entries: line_no, track_name, artist_name, query, error."""
    return parse_failure_lines(read_table(spark, root, FAILURE_LOG), strings_only=strings_only)


def read_failure_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Entries of a JSON Lines failure log that is kept in numbered parts."""
    return parse_failure_lines(read_parts(spark, path, "value string", kind="text"), "value")


AUDIO_EXTENSIONS = ("m4a", "mp3")


def media_listing(files: DataFrame) -> DataFrame:
    """Media listing with stem and extension taken from the path (kept verbatim)."""
    return files.withColumn("stem", keys.file_stem("path")).withColumn("ext", keys.file_ext("path"))


def scan_media_files(files: DataFrame) -> DataFrame:
    """Audio files feature extraction takes: non-empty m4a and mp3 files with their stems."""
    listed = media_listing(files).where(
        F.col("ext").isin(*AUDIO_EXTENSIONS) & (F.col("length") > 0)
    )
    return listed.select("path", "stem", "ext", "length")


def list_media_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List a media folder recursively with Spark's binary-file source (path, length, time).

    Only metadata columns are selected, so file contents are never read. Names stay
    as they are on disk, with any spaces, plus and percent signs.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    return listed.select(
        F.regexp_replace("path", r"^file:", "").alias("path"),
        "length",
        F.col("modificationTime").alias("modification_time"),
    )


CLIP_SCHEMA = T.StructType([
    T.StructField("clip_path", T.StringType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("samples", T.ArrayType(T.FloatType())),
])


def _decode_wav_batches(batches):
    import io
    import wave

    import numpy as np
    import pandas as pd

    scale = {1: 128.0, 2: 32768.0, 4: 2147483648.0}
    for pdf in batches:
        paths, rates, channels, signals = [], [], [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                with wave.open(io.BytesIO(content), "rb") as w:
                    width, rate, ch = w.getsampwidth(), w.getframerate(), w.getnchannels()
                    raw = w.readframes(w.getnframes())
                if width == 1:
                    x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float32) - 128.0) / scale[1]
                elif width in (2, 4):
                    x = np.frombuffer(raw, dtype=f"<i{width}").astype(np.float32) / scale[width]
                else:
                    raise ValueError(f"unsupported sample width {width}")
                paths.append(path)
                rates.append(rate)
                channels.append(ch)
                signals.append(x)
            except Exception:
                # An undecodable file keeps its row with null samples, so extraction sets it aside.
                paths.append(path)
                rates.append(0)
                channels.append(1)
                signals.append(None)
        yield pd.DataFrame({"clip_path": paths, "sample_rate": np.asarray(rates, dtype=np.int32),
                            "channels": np.asarray(channels, dtype=np.int32), "samples": signals})


def read_wav_clips(spark: SparkSession, folder: str, glob: str = "*.wav") -> DataFrame:
    """Decoded PCM clips of the WAV files under a folder, in the clips table layout.

    Files are read by Spark's binary-file source (recursively, non-empty files
    only) and decoded in Arrow batches with the standard ``wave`` module;
    samples are scaled to [-1, 1] and stay interleaved by channel. Paths are
    URL-decoded so stems keep their spaces and Unicode letters.
    """
    from sonara.session import ship_code

    ship_code(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.regexp_replace("path", r"^file:", "").alias("path"), "content")
    )
    return files.mapInPandas(_decode_wav_batches, CLIP_SCHEMA)
