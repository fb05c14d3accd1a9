"""Audio descriptors as a Spark job over a frame table.

clips -> prepared mono signals -> one row per analysis frame -> one row per clip.

* Validation and the error split are column expressions.
* Mixing down and resampling one clip, and framing it with per-frame FFT
  descriptors, are small NumPy helpers run in Arrow batches by
  ``mapInPandas``. Each call handles one clip, and clips are cut to 60 s, so a
  call never holds more than about 1.3 M samples. Batches are also bounded by
  ``spark.sql.execution.arrow.maxBytesPerBatch``.
* Everything across frames happens in Spark: ``groupBy(clip_path)``
  aggregates (mean, population std) for the MFCC, chroma, spectral-shape,
  contrast and temporal statistics, and a per-clip onset envelope for tempo.

Analysis parameters: 22,050 Hz mono, frames of 2,048 samples every 512,
centred with zero padding, periodic Hann window, 128 Slaney mel bands, dB
floored 80 below the clip's peak, orthonormal DCT-II, chroma with A = 440 Hz,
85% roll-off, and 7 contrast bands in octaves from 200 Hz (top and bottom 2%).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonara.functions import keys
from sonara.functions.names import AUDIO_WIDTH, META_WIDTH
from sonara.operators.nearest import top_k_search
from sonara.session import few_rows_at_once, materialize, ship_code

SAMPLE_RATE = 22050
MAX_SECONDS = 60
MAX_SAMPLES = SAMPLE_RATE * MAX_SECONDS
FRAME_LENGTH = 2048
HOP_LENGTH = 512
N_MELS = 128
N_MFCC = 13
TOP_DB = 80.0
AMIN = 1e-10
ROLLOFF_PERCENT = 0.85
CONTRAST_FMIN = 200.0
CONTRAST_BANDS = 6
CONTRAST_QUANTILE = 0.02
TUNING_A4 = 440.0
TEMPO_PRIOR_BPM = 120.0
TEMPO_RANGE = (30.0, 320.0)
# Most clip paths selected by a broadcast join in extraction (a few tens of megabytes).
MAX_BROADCAST_PATHS = 200_000
# Zero padding around a clip before FFT resampling, in input samples (trimmed afterwards).
RESAMPLE_PAD = 4096

PREPARED_SCHEMA = T.StructType([
    T.StructField("clip_path", T.StringType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("n_samples", T.IntegerType()),
    T.StructField("samples", T.ArrayType(T.FloatType())),
])

FRAME_SCHEMA = T.StructType([
    T.StructField("clip_path", T.StringType()),
    T.StructField("frame", T.IntegerType()),
    T.StructField("mfcc", T.ArrayType(T.DoubleType())),
    T.StructField("chroma", T.ArrayType(T.DoubleType())),
    T.StructField("centroid", T.DoubleType()),
    T.StructField("bandwidth", T.DoubleType()),
    T.StructField("rolloff", T.DoubleType()),
    T.StructField("contrast", T.ArrayType(T.DoubleType())),
    T.StructField("zcr", T.DoubleType()),
    T.StructField("rms", T.DoubleType()),
    T.StructField("onset", T.DoubleType()),
    T.StructField("error", T.StringType()),
])

SPECTRUM_SCHEMA = T.StructType([
    T.StructField("clip_path", T.StringType()),
    T.StructField("frame", T.IntegerType()),
    T.StructField("magnitude", T.ArrayType(T.FloatType())),
])


# ------------------------------------------------------------------ NumPy helpers

def mixdown(samples: np.ndarray, channels: int) -> np.ndarray:
    """Mono signal from channel-interleaved samples (a trailing partial frame is dropped)."""
    x = np.asarray(samples, dtype=np.float64)
    if channels <= 1:
        return x
    n = len(x) // channels
    return x[: n * channels].reshape(n, channels).mean(axis=1)


def resample(x: np.ndarray, rate: int, target: int = SAMPLE_RATE) -> np.ndarray:
    """Band-limited resampling by zero-padded FFT: ideal low-pass interpolation.

    The clip is padded with zeros so that the periodic FFT sees no jump between
    its ends; the padding is chosen so it maps to a whole number of output samples.
    """
    if rate == target or len(x) == 0:
        return np.asarray(x, dtype=np.float64)
    step = rate // math.gcd(rate, target)
    pad = step * math.ceil(RESAMPLE_PAD / step)
    out_len = int(round(len(x) * target / rate))
    padded = np.concatenate([np.zeros(pad), x, np.zeros(pad)])
    n = len(padded)
    m = int(round(n * target / rate))
    spectrum = np.fft.rfft(padded)
    keep = np.zeros(m // 2 + 1, dtype=complex)
    k = min(len(spectrum), len(keep))
    keep[:k] = spectrum[:k]
    if m > n and n % 2 == 0:
        keep[n // 2] *= 0.5  # split the old Nyquist bin between its two images
    if m < n and m % 2 == 0:
        keep[m // 2] = keep[m // 2].real
    y = np.fft.irfft(keep, m) * (m / n)
    start = pad * target // rate
    return y[start:start + out_len]


def hz_to_mel(f):
    """Slaney mel scale: linear below 1 kHz, logarithmic above."""
    f = np.asarray(f, dtype=np.float64)
    lin = f / (200.0 / 3.0)
    log = 15.0 + np.log(np.maximum(f, 1e-12) / 1000.0) / (np.log(6.4) / 27.0)
    return np.where(f >= 1000.0, log, lin)


def mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    lin = m * (200.0 / 3.0)
    log = 1000.0 * np.exp((np.log(6.4) / 27.0) * (m - 15.0))
    return np.where(m >= 15.0, log, lin)


@lru_cache(maxsize=4)
def fft_frequencies(rate: int = SAMPLE_RATE, n_fft: int = FRAME_LENGTH) -> np.ndarray:
    return np.arange(n_fft // 2 + 1) * rate / n_fft


@lru_cache(maxsize=4)
def mel_filters(rate: int = SAMPLE_RATE, n_fft: int = FRAME_LENGTH, n_mels: int = N_MELS) -> np.ndarray:
    """Triangular mel filters with area normalisation, n_mels x bins."""
    freqs = fft_frequencies(rate, n_fft)
    edges = mel_to_hz(np.linspace(hz_to_mel(0.0), hz_to_mel(rate / 2.0), n_mels + 2))
    lower = (freqs[None, :] - edges[:-2, None]) / (edges[1:-1] - edges[:-2])[:, None]
    upper = (edges[2:, None] - freqs[None, :]) / (edges[2:] - edges[1:-1])[:, None]
    weights = np.maximum(0.0, np.minimum(lower, upper))
    return weights * (2.0 / (edges[2:] - edges[:-2]))[:, None]


@lru_cache(maxsize=4)
def chroma_filters(rate: int = SAMPLE_RATE, n_fft: int = FRAME_LENGTH) -> np.ndarray:
    """12 x bins: each bin above 27.5 Hz belongs to its nearest pitch class (C = 0)."""
    freqs = fft_frequencies(rate, n_fft)
    weights = np.zeros((12, len(freqs)))
    audible = freqs >= 27.5
    midi = 69.0 + 12.0 * np.log2(freqs[audible] / TUNING_A4)
    weights[np.mod(np.round(midi).astype(int), 12), np.nonzero(audible)[0]] = 1.0
    return weights


@lru_cache(maxsize=2)
def dct_matrix(n: int = N_MELS, k: int = N_MFCC) -> np.ndarray:
    """Orthonormal DCT-II rows 0..k-1 (k x n)."""
    grid = np.pi * np.outer(np.arange(k), 2 * np.arange(n) + 1) / (2 * n)
    basis = np.cos(grid) * np.sqrt(2.0 / n)
    basis[0] *= np.sqrt(0.5)
    return basis


@lru_cache(maxsize=4)
def contrast_bounds(rate: int = SAMPLE_RATE, n_fft: int = FRAME_LENGTH) -> np.ndarray:
    """First bin of each contrast band and the end of the last: all below ``CONTRAST_FMIN``, then octaves up to Nyquist."""
    octaves = CONTRAST_FMIN * 2.0 ** np.arange(CONTRAST_BANDS)
    return np.concatenate([[0], np.searchsorted(fft_frequencies(rate, n_fft), octaves), [n_fft // 2 + 1]])


def hann(n: int = FRAME_LENGTH) -> np.ndarray:
    """Periodic Hann window."""
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def frame_matrix(signal: np.ndarray) -> np.ndarray:
    """Centred frames: frame t covers samples 512t-1024 .. 512t+1023, zeros outside."""
    half = FRAME_LENGTH // 2
    padded = np.concatenate([np.zeros(half), np.asarray(signal, dtype=np.float64), np.zeros(half)])
    n_frames = 1 + len(signal) // HOP_LENGTH
    view = np.lib.stride_tricks.sliding_window_view(padded, FRAME_LENGTH)
    return view[::HOP_LENGTH][:n_frames]


def magnitude_spectra(frames: np.ndarray) -> np.ndarray:
    return np.abs(np.fft.rfft(frames * hann(), axis=1))


def frame_descriptors(signal: np.ndarray) -> dict[str, np.ndarray]:
    """Per-frame descriptors of one mono 22,050 Hz clip (arrays with one entry per frame)."""
    frames = frame_matrix(signal)
    mag = magnitude_spectra(frames)
    power = mag * mag
    freqs = fft_frequencies()

    mel = power @ mel_filters().T
    mel_db = 10.0 * np.log10(np.maximum(mel, AMIN))
    mel_db = np.maximum(mel_db, mel_db.max() - TOP_DB)
    mfcc = mel_db @ dct_matrix().T

    raw = power @ chroma_filters().T
    peak = raw.max(axis=1, keepdims=True)
    chroma = np.divide(raw, peak, out=np.zeros_like(raw), where=peak > 0)

    total = mag.sum(axis=1)
    safe = np.where(total > 0, total, 1.0)
    centroid = np.where(total > 0, (mag @ freqs) / safe, 0.0)
    spread = (mag * (freqs[None, :] - centroid[:, None]) ** 2).sum(axis=1) / safe
    bandwidth = np.where(total > 0, np.sqrt(spread), 0.0)
    reached = np.cumsum(mag, axis=1) >= ROLLOFF_PERCENT * total[:, None]
    rolloff = np.where(total > 0, freqs[np.argmax(reached, axis=1)], 0.0)

    contrast = np.zeros((len(frames), CONTRAST_BANDS + 1))
    bounds = contrast_bounds()
    for b, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        band = np.sort(mag[:, low:high], axis=1)
        take = max(1, int(round(CONTRAST_QUANTILE * band.shape[1])))
        valley = band[:, :take].mean(axis=1)
        top = band[:, -take:].mean(axis=1)
        contrast[:, b] = 10.0 * (np.log10(np.maximum(top, AMIN)) - np.log10(np.maximum(valley, AMIN)))

    positive = frames >= 0
    zcr = (positive[:, 1:] != positive[:, :-1]).sum(axis=1) / FRAME_LENGTH
    rms = np.sqrt((frames * frames).mean(axis=1))

    onset = np.zeros(len(frames))
    if len(frames) > 1:
        onset[1:] = np.maximum(0.0, np.diff(mel_db, axis=0)).mean(axis=1)

    return {"mfcc": mfcc, "chroma": chroma, "centroid": centroid, "bandwidth": bandwidth, "rolloff": rolloff,
            "contrast": contrast, "zcr": zcr, "rms": rms, "onset": onset}


def tempo_from_onsets(onset: np.ndarray, rate: int = SAMPLE_RATE, hop: int = HOP_LENGTH) -> float:
    """Beats per minute: the autocorrelation lag of the onset envelope that is strongest
    after weighting by a log-normal prior around 120 BPM (one octave wide); 0 if none."""
    o = np.asarray(onset, dtype=np.float64)
    if len(o) < 3 or not np.any(o > 0):
        return 0.0
    o = o - o.mean()
    n = len(o)
    size = 1 << (2 * n - 1).bit_length()
    spec = np.fft.rfft(o, size)
    ac = np.fft.irfft(spec * np.conj(spec), size)[:n]
    lags = np.arange(1, n)
    bpm = 60.0 * rate / (hop * lags)
    ok = (bpm >= TEMPO_RANGE[0]) & (bpm <= TEMPO_RANGE[1])
    if not ok.any():
        return 0.0
    prior = np.exp(-0.5 * (np.log2(bpm / TEMPO_PRIOR_BPM)) ** 2)
    score = np.where(ok, np.maximum(ac[1:], 0.0) * prior, -np.inf)
    best = int(np.argmax(score))
    return float(bpm[best]) if np.isfinite(score[best]) and score[best] > 0 else 0.0


# ------------------------------------------------------------------ Spark stages

def clip_problem(samples: str = "samples", channels: str = "channels", rate: str = "sample_rate"):
    """Why a clip cannot be analysed, or null."""
    s = F.col(samples)
    return (
        F.when(s.isNull(), F.lit("undecodable: null samples"))
        .when(F.size(s) == 0, F.lit("empty samples"))
        .when(F.exists(s, lambda x: F.isnan(x) | x.isNull() | (F.abs(x) == float("inf"))), F.lit("samples are not all finite"))
        .when(F.col(channels) < 1, F.lit("no audio channel"))
        .when(F.col(rate) <= 0, F.lit("invalid sample rate"))
        .when(F.size(s) < F.col(channels), F.lit("shorter than one frame"))
    )


def _prepare_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        paths, lengths, signals = [], [], []
        for path, rate, channels, samples in zip(pdf["clip_path"], pdf["sample_rate"], pdf["channels"], pdf["samples"]):
            mono = mixdown(samples, int(channels))
            # Cut before resampling too (with a margin for the filter), so work stays bounded.
            limit = int(math.ceil((MAX_SECONDS + 1) * int(rate)))
            y = resample(mono[:limit], int(rate))[:MAX_SAMPLES]
            paths.append(path)
            lengths.append(len(y))
            signals.append(y.astype(np.float32))
        yield pd.DataFrame({"clip_path": paths, "sample_rate": np.full(len(paths), SAMPLE_RATE, dtype=np.int32),
                            "n_samples": np.asarray(lengths, dtype=np.int32), "samples": signals})


def prepare_clips(clips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prepared, errors): mono 22,050 Hz signals cut to 60 s, and clips set aside with a reason."""
    ship_code(clips.sparkSession)
    checked = clips.withColumn("_problem", clip_problem())
    errors = checked.where(F.col("_problem").isNotNull()).select("clip_path", F.col("_problem").alias("reason"))
    good = checked.where(F.col("_problem").isNull()).select("clip_path", "sample_rate", "channels", "samples")
    return good.mapInPandas(_prepare_batches, PREPARED_SCHEMA), errors


def _frame_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.name for f in FRAME_SCHEMA.fields]
    for pdf in batches:
        for path, samples in zip(pdf["clip_path"], pdf["samples"]):
            try:
                d = frame_descriptors(np.asarray(samples, dtype=np.float64))
            except Exception as err:  # one bad clip must not fail the job
                row = {n: [None] for n in names}
                row.update({"clip_path": [path], "frame": [-1], "error": [f"{type(err).__name__}: {err}"]})
                yield pd.DataFrame(row, columns=names)
                continue
            n = len(d["zcr"])
            yield pd.DataFrame({
                "clip_path": [path] * n, "frame": np.arange(n, dtype=np.int32),
                "mfcc": list(d["mfcc"]), "chroma": list(d["chroma"]),
                "centroid": d["centroid"], "bandwidth": d["bandwidth"], "rolloff": d["rolloff"],
                "contrast": list(d["contrast"]), "zcr": d["zcr"], "rms": d["rms"], "onset": d["onset"],
                "error": [None] * n,
            }, columns=names)


def frame_table(prepared: DataFrame) -> DataFrame:
    """One row per analysis frame with its descriptors (frame -1 and an error for a failed clip)."""
    ship_code(prepared.sparkSession)
    return prepared.select("clip_path", "samples").mapInPandas(_frame_batches, FRAME_SCHEMA)


def stored_frames(prepared: DataFrame) -> DataFrame:
    """The frame table, computed once. Clips are read a few at a time, so memory does not grow with their number."""
    with few_rows_at_once(prepared.sparkSession):
        return materialize(frame_table(prepared))


def _spectrum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, samples in zip(pdf["clip_path"], pdf["samples"]):
            mag = magnitude_spectra(frame_matrix(np.asarray(samples, dtype=np.float64))).astype(np.float32)
            yield pd.DataFrame({"clip_path": [path] * len(mag), "frame": np.arange(len(mag), dtype=np.int32),
                                "magnitude": list(mag)})


def frame_spectra(prepared: DataFrame) -> DataFrame:
    """Windowed magnitude spectrum (1,025 bins) of every centred 2,048-sample frame."""
    ship_code(prepared.sparkSession)
    return prepared.select("clip_path", "samples").mapInPandas(_spectrum_batches, SPECTRUM_SCHEMA)


def _good_frames(frames: DataFrame) -> DataFrame:
    return frames.where(F.col("error").isNull())


def _mean_std(col, width: int, prefix: str):
    aggs = []
    for i in range(width):
        aggs.append(F.avg(F.col(col)[i]).alias(f"{prefix}_mean_{i}"))
        aggs.append(F.stddev_pop(F.col(col)[i]).alias(f"{prefix}_std_{i}"))
    return aggs


def mfcc_stats(frames: DataFrame) -> DataFrame:
    """Per clip: 13 MFCC means then 13 population stds."""
    agg = _good_frames(frames).groupBy("clip_path").agg(*_mean_std("mfcc", N_MFCC, "m"))
    return agg.select(
        "clip_path",
        F.array(*[F.col(f"m_mean_{i}") for i in range(N_MFCC)]).alias("mfcc_mean"),
        F.array(*[F.col(f"m_std_{i}") for i in range(N_MFCC)]).alias("mfcc_std"),
    )


def chroma_means(frames: DataFrame) -> DataFrame:
    agg = _good_frames(frames).groupBy("clip_path").agg(*[F.avg(F.col("chroma")[i]).alias(f"c{i}") for i in range(12)])
    return agg.select("clip_path", F.array(*[F.col(f"c{i}") for i in range(12)]).alias("chroma"))


SHAPE_FIELDS = ("centroid", "bandwidth", "rolloff")
TEMPORAL_FIELDS = ("zcr", "rms")


def spectral_shape(frames: DataFrame) -> DataFrame:
    aggs = []
    for f in SHAPE_FIELDS:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_std")]
    return _good_frames(frames).groupBy("clip_path").agg(*aggs)


def temporal_stats(frames: DataFrame) -> DataFrame:
    aggs = []
    for f in TEMPORAL_FIELDS:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_std")]
    return _good_frames(frames).groupBy("clip_path").agg(*aggs)


def spectral_contrast(frames: DataFrame) -> DataFrame:
    width = CONTRAST_BANDS + 1
    agg = _good_frames(frames).groupBy("clip_path").agg(
        *[F.avg(F.col("contrast")[i]).alias(f"k{i}") for i in range(width)])
    return agg.select("clip_path", F.array(*[F.col(f"k{i}") for i in range(width)]).alias("contrast"))


def tempo_estimate(frames: DataFrame) -> DataFrame:
    """One BPM per clip from its onset envelope.

    The envelope of a clip has at most 2,585 values (clips are cut to 60 s),
    so it is gathered per clip in frame order and handed to a vectorised
    autocorrelation.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.DoubleType())
    def bpm(envelopes: pd.Series) -> pd.Series:
        return pd.Series([tempo_from_onsets(np.asarray(e, dtype=np.float64)) for e in envelopes])

    ship_code(frames.sparkSession)
    envelope = _good_frames(frames).groupBy("clip_path").agg(
        F.array_sort(F.collect_list(F.struct("frame", "onset"))).alias("_env"))
    return envelope.select("clip_path", bpm(F.transform("_env", lambda s: s["onset"])).alias("tempo"))


def clip_descriptors(frames: DataFrame) -> DataFrame:
    """The 56-value descriptor vector per clip, in the stored layout, plus its frame count."""
    good = _good_frames(frames)
    aggs = [F.count(F.lit(1)).alias("n_frames")]
    aggs += _mean_std("mfcc", N_MFCC, "m")
    aggs += [F.avg(F.col("chroma")[i]).alias(f"c{i}") for i in range(12)]
    for f in SHAPE_FIELDS + TEMPORAL_FIELDS:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_std")]
    aggs += [F.avg(F.col("contrast")[i]).alias(f"k{i}") for i in range(CONTRAST_BANDS + 1)]
    stats = good.groupBy("clip_path").agg(*aggs)
    tempo = tempo_estimate(frames)
    parts = (
        [F.col(f"m_mean_{i}") for i in range(N_MFCC)]
        + [F.col(f"m_std_{i}") for i in range(N_MFCC)]
        + [F.col(f"c{i}") for i in range(12)]
        + [F.col(f"{f}_{s}") for f in SHAPE_FIELDS for s in ("mean", "std")]
        + [F.col(f"{f}_{s}") for f in TEMPORAL_FIELDS for s in ("mean", "std")]
        + [F.col("tempo")]
        + [F.col(f"k{i}") for i in range(CONTRAST_BANDS + 1)]
    )
    joined = stats.join(tempo, "clip_path", "left")
    return joined.select("clip_path", "n_frames", F.array(*[p.cast("double") for p in parts]).alias("descriptors"))


def describe_clips(clips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clip_path and its 56 finite descriptors, clip_path and reason of every other clip).

    Each clip is analysed once: its frames are stored, and descriptors, tempo and
    errors are all read from there.
    """
    prepared, bad = prepare_clips(clips)
    frames = stored_frames(prepared)
    with few_rows_at_once(clips.sparkSession):
        bad = materialize(bad)
    failed = frames.where(F.col("error").isNotNull()).select("clip_path", F.col("error").alias("reason"))
    described = clip_descriptors(frames)
    vec = F.col("descriptors")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    checked = described.withColumn("_ok", (F.size(vec) == AUDIO_WIDTH) & finite)
    nonfinite = checked.where(~F.col("_ok")).select("clip_path", F.lit("non-finite descriptor").alias("reason"))
    return checked.where("_ok").select("clip_path", vec.alias("embedding")), bad.unionByName(failed).unionByName(nonfinite)


def extract_features(clips: DataFrame, features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new feature rows, errors) for clips whose stem has no feature row yet.

    New rows: track_id = the clip's stem, embedding = 56 finite descriptors as
    floats. All clips of a stem are analysed, and the smallest path that gives a
    vector is taken, so a broken file never hides a good one. Every clip that
    cannot be decoded or analysed goes to the errors with a reason.
    """
    from sonara.operators import ingest

    unseen = ingest.unextracted_files(clips.select("clip_path"), features).select("clip_path")
    # Only paths move in the step above. They then select their clips: broadcast when their
    # number is small enough (counted first), so sample arrays stay in place.
    if unseen.count() <= MAX_BROADCAST_PATHS:
        unseen = F.broadcast(unseen)
    described, errors = describe_clips(clips.join(unseen, "clip_path", "left_semi"))
    rows = described.groupBy(keys.file_stem("clip_path").alias("track_id")).agg(
        F.min_by(F.col("embedding").cast("array<float>"), "clip_path").alias("embedding"), F.min("clip_path").alias("clip_path"))
    return rows, errors


def match_clips(requests: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalog clips that sound most like each requested one: clip_path, rank, catalog_path, distance.

    Both tables hold clip_path and descriptors (``embedding``). Positions are standardized with
    the catalog's own statistics. The distance is 1 - cosine; ties go to the smaller path.
    """
    # Sorted ranges give ids that rise with the path.
    numbered = materialize(catalog.orderBy("clip_path").withColumn("id", F.monotonically_increasing_id()))
    asked = materialize(requests.withColumn("query_id", F.monotonically_increasing_id()))
    values = numbered.select(F.posexplode("embedding").alias("pos", "v")).groupBy("pos").agg(F.avg("v"), F.stddev_pop("v"), F.min("v"), F.max("v"))
    mean, std = np.zeros(AUDIO_WIDTH), np.ones(AUDIO_WIDTH)
    for pos, centre, spread, low, high in values.collect():
        mean[pos], std[pos] = centre, spread if low < high else 1.0
        if low == high:
            mean[pos] = low

    def standardized(rows: DataFrame) -> DataFrame:
        stats = [F.array(*map(F.lit, numbers.tolist())) for numbers in (mean, std)]
        return rows.withColumn("audio", F.transform("embedding", lambda v, i: (v - F.get(stats[0], i)) / F.get(stats[1], i)))

    unused = F.array_repeat(F.lit(0.0), META_WIDTH)
    hits = top_k_search(
        standardized(asked).select(
            "query_id", F.lit(None).cast("long").alias("exclude_id"), unused.alias("q_meta"), F.col("audio").alias("q_audio"),
            F.lit(0.0).alias("w_meta"), F.lit(1.0).alias("w_emb"), F.lit(None).cast("string").alias("genre"), F.lit(k).alias("k")),
        standardized(numbered).select("id", unused.alias("meta"), "audio", F.lit(None).cast("string").alias("playlist_genre")))
    return (
        hits.join(asked.select("query_id", "clip_path"), "query_id")
        .join(numbered.select("id", F.col("clip_path").alias("catalog_path")), "id")
        .select("clip_path", "rank", "catalog_path", F.col("score").alias("distance"))
    )
