"""Audio descriptors on synthetic clips made up for these tests (tones, silence, broken arrays)."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest

from conftest import data_folder
from sonara.operators import signal
from sonara.plans import signal_jobs

SR = signal.SAMPLE_RATE


def clips_frame(spark, rows):
    return spark.createDataFrame(rows, "clip_path string, sample_rate int, channels int, samples array<float>")


def tone(freq, seconds, rate=SR, amp=0.5):
    t = np.arange(int(seconds * rate)) / rate
    return (amp * np.sin(2 * np.pi * freq * t)).astype(np.float32).tolist()


def test_prepare_sets_broken_clips_aside(spark):
    clips = clips_frame(spark, [
        ("/m/ok.m4a", SR, 1, tone(440, 0.5)),
        ("/m/null.m4a", SR, 1, None),
        ("/m/empty.mp3", SR, 1, []),
        ("/m/nan.mp3", SR, 1, [0.1, float("nan"), 0.2]),
    ])
    prepared, errors = signal.prepare_clips(clips)
    assert [r["clip_path"] for r in prepared.collect()] == ["/m/ok.m4a"]
    assert {r["clip_path"] for r in errors.collect()} == {"/m/null.m4a", "/m/empty.mp3", "/m/nan.mp3"}


def test_prepare_mixes_stereo_and_resamples(spark):
    left = np.asarray(tone(440, 1.0, 44100), dtype=np.float32)
    stereo = np.empty(2 * len(left), dtype=np.float32)
    stereo[0::2], stereo[1::2] = left, 0.5 * left
    same_rate = tone(300, 0.4)
    clips = clips_frame(spark, [("/m/st.m4a", 44100, 2, stereo.tolist()), ("/m/mono.mp3", SR, 1, same_rate)])
    rows = {r["clip_path"]: r for r in signal.prepare_clips(clips)[0].collect()}
    st = rows["/m/st.m4a"]
    assert st["sample_rate"] == SR and abs(st["n_samples"] - round(len(left) * SR / 44100)) <= 1
    want = 0.75 * 0.5 * np.sin(2 * np.pi * 440 * np.arange(st["n_samples"]) / SR)
    assert np.max(np.abs(np.asarray(st["samples"])[64:-64] - want[64:-64])) < 0.01
    assert np.array_equal(np.asarray(rows["/m/mono.mp3"]["samples"]), np.asarray(same_rate, dtype=np.float32))


def test_temporal_stats_of_a_sine_and_of_silence(spark):
    clips = clips_frame(spark, [("/m/a440.m4a", SR, 1, tone(440, 2.0)), ("/m/quiet.m4a", SR, 1, [0.0] * SR)])
    frames = signal.frame_table(signal.prepare_clips(clips)[0])
    stats = {r["clip_path"]: r for r in signal.temporal_stats(frames).collect()}
    sine = stats["/m/a440.m4a"]
    assert sine["rms_mean"] == pytest.approx(0.5 / math.sqrt(2), rel=0.02)
    assert abs(sine["zcr_mean"] - 2 * 440 / SR) <= 0.002
    quiet = stats["/m/quiet.m4a"]
    assert quiet["rms_mean"] == 0 and quiet["zcr_mean"] == 0
    n_frames = frames.where("clip_path = '/m/a440.m4a'").count()
    assert n_frames == 1 + (2 * SR) // signal.HOP_LENGTH


def test_chroma_of_a_tone_peaks_at_its_pitch_class(spark):
    clips = clips_frame(spark, [("/m/a.m4a", SR, 1, tone(440, 1.0)), ("/m/c.m4a", SR, 1, tone(261.63, 1.0))])
    chroma = {r["clip_path"]: r["chroma"] for r in signal.chroma_means(
        signal.frame_table(signal.prepare_clips(clips)[0])).collect()}
    assert int(np.argmax(chroma["/m/a.m4a"])) == 9
    assert int(np.argmax(chroma["/m/c.m4a"])) == 0


def test_tempo_of_a_click_track():
    # Made-up click track at 120 beats per minute.
    x = np.zeros(8 * SR)
    for beat in range(16):
        start = int(beat * 0.5 * SR)
        x[start:start + 200] = np.hanning(200)
    onset = signal.frame_descriptors(x)["onset"]
    assert signal.tempo_from_onsets(onset) == pytest.approx(120, rel=0.05)


def test_spectral_descriptors_of_a_click(spark):
    """One click in the middle of the window has the flat spectrum 1, so every value follows from the bin frequencies."""
    clips = clips_frame(spark, [("/m/click.m4a", SR, 1, [1.0] + [0.0] * 10)])
    prepared = signal.prepare_clips(clips)[0]
    spectrum = signal.frame_spectra(prepared).collect()
    assert len(spectrum) == 1 and np.allclose(spectrum[0]["magnitude"], np.ones(1025), atol=1e-6)
    frames = signal.frame_table(prepared)
    shape = signal.spectral_shape(frames).first()
    step = SR / 2048
    assert shape["centroid_mean"] == pytest.approx(512 * step)
    # Population deviation of 0, 1, ..., 1024 is sqrt((1025 ** 2 - 1) / 12).
    assert shape["bandwidth_mean"] == pytest.approx(math.sqrt((1025**2 - 1) / 12) * step)
    # 872 of 1,025 bins are the first to reach 85%.
    assert shape["rolloff_mean"] == pytest.approx(871 * step)
    assert shape["centroid_std"] == shape["bandwidth_std"] == shape["rolloff_std"] == 0
    assert np.allclose(signal.spectral_contrast(frames).first()["contrast"], np.zeros(7), atol=1e-6)


def test_contrast_of_two_clicks_follows_the_octaves():
    """Two clicks one sample apart: the magnitude falls with the frequency as |1 + a exp(-iw)|."""
    second = 0.9 * (0.5 - 0.5 * math.cos(2 * math.pi * 1025 / 2048))
    got = signal.frame_descriptors(np.array([1.0, 0.9] + [0.0] * 10))["contrast"][0]
    frequency = np.arange(1025) * SR / 2048
    magnitude = np.sqrt(1 + second**2 + 2 * second * np.cos(2 * np.pi * frequency / SR))
    for band, (low, high) in enumerate([(0, 200), (200, 400), (400, 800), (800, 1600), (1600, 3200), (3200, 6400), (6400, SR)]):
        inside = magnitude[(frequency >= low) & (frequency < high)]
        edge = max(1, round(0.02 * len(inside)))
        assert got[band] == pytest.approx(10 * math.log10(inside[:edge].mean() / inside[-edge:].mean()), abs=1e-6)


def test_mfcc_of_silence_and_of_a_louder_click(spark):
    """Silence is -100 dB in all 128 bands. Twice the amplitude adds 20 log10(2) dB to each, which only the first value sees."""
    clips = clips_frame(spark, [("/m/quiet.m4a", SR, 1, [0.0] * SR), ("/m/one.m4a", SR, 1, [0.4] + [0.0] * 9), ("/m/two.m4a", SR, 1, [0.8] + [0.0] * 9)])
    stats = {r["clip_path"]: r for r in signal.mfcc_stats(signal.frame_table(signal.prepare_clips(clips)[0])).collect()}
    assert np.allclose(stats["/m/quiet.m4a"]["mfcc_mean"], [-100 * math.sqrt(128)] + [0] * 12, atol=1e-6)
    assert np.allclose(stats["/m/quiet.m4a"]["mfcc_std"], np.zeros(13), atol=1e-6)
    louder = np.subtract(stats["/m/two.m4a"]["mfcc_mean"], stats["/m/one.m4a"]["mfcc_mean"])
    assert np.allclose(louder, [20 * math.log10(2) * math.sqrt(128)] + [0] * 12, atol=1e-5)


def test_a_broken_clip_does_not_hide_a_good_one(spark):
    """Two files of one stem, in one batch and in two, whichever comes first."""
    rows = [("/a/Song  One.m4a", SR, 1, None), ("/b/Song  One.mp3", SR, 1, tone(440, 0.3)), ("/c/Song  One.m4a", SR, 1, tone(220, 0.3)),
            ("/a/Two.m4a", SR, 1, [0.1, float("inf")]), ("/a/Known.m4a", SR, 1, tone(440, 0.3))]
    known = spark.createDataFrame([("Known",)], "track_id string")
    features, errors = signal.extract_features(clips_frame(spark, rows), known)
    assert [(r["track_id"], r["clip_path"], len(r["embedding"])) for r in features.collect()] == [("Song  One", "/b/Song  One.mp3", 56)]
    assert {r["clip_path"] for r in errors.collect()} == {"/a/Song  One.m4a", "/a/Two.m4a"}
    assert signal.extract_features(clips_frame(spark, rows[:1]), known)[0].count() == 0
    assert signal.extract_features(clips_frame(spark, rows[1:]), known)[0].count() == 1


def test_extract_features_gives_56_finite_values(spark):
    root = data_folder("sf0.01")
    clips = spark.read.parquet(f"{root}/clips.parquet")
    no_features = spark.read.parquet(f"{root}/audio_features.parquet").limit(0)
    rows, errors = signal.extract_features(clips, no_features)
    got = rows.collect()
    assert got and all(len(r["embedding"]) == 56 and all(np.isfinite(r["embedding"])) for r in got)
    # Every stem is either extracted or set aside with a reason.
    paths = [r["clip_path"] for r in clips.collect()]
    stem = {path: path.rsplit("/", 1)[-1].rsplit(".", 1)[0] for path in paths}
    assert {r["track_id"] for r in got} | {stem[r["clip_path"]] for r in errors.collect()} == set(stem.values())


def test_new_clips_are_matched_by_their_descriptors(spark):
    root = data_folder("sf0.01")
    out = tempfile.mkdtemp(prefix="sonara-matches-")
    got = sorted((r["clip_path"], r["rank"], r["catalog_path"], r["distance"]) for r in signal_jobs.match_new_clips_job(spark, root, out).collect())
    held, asked = ({r["clip_path"]: np.array(r["embedding"]) for r in spark.read.parquet(f"{out}/{name}_descriptors").collect()}
                   for name in ("clips", "new_clips"))
    matrix = np.array([held[p] for p in sorted(held)])
    spread = np.where(matrix.min(0) == matrix.max(0), 1, matrix.std(0))
    unit = (matrix - matrix.mean(0)) / spread
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = []
    for path, vector in asked.items():
        other = (vector - matrix.mean(0)) / spread
        distance = [(round(1 - d, 9), p) for d, p in zip(unit @ (other / np.linalg.norm(other)), sorted(held))]
        want += [(path, k + 1, p, d) for k, (d, p) in enumerate(sorted(distance)[:10])]
    assert [g[:3] for g in got] == [w[:3] for w in sorted(want)]
    assert np.allclose([g[3] for g in got], [w[3] for w in sorted(want)], atol=1e-6)
    samples = {p: {tuple(r["samples"]): r["clip_path"] for r in spark.read.parquet(f"{root}/{p}.parquet").collect() if r["samples"]} for p in ("clips", "new_clips")}
    same = {samples["new_clips"][s] for s in samples["new_clips"].keys() & samples["clips"].keys()} & set(asked)
    assert all(g[3] < 1e-6 for g in got if g[0] in same and g[1] == 1)


def test_clips_reach_python_a_few_at_a_time(spark, monkeypatch):
    """However many clips a file holds. The session keeps its own settings."""
    largest, prepare = spark.sparkContext.accumulator(0), signal._prepare_batches

    def counted(batches):
        return prepare(largest.add(1 if len(batch) > 4 else 0) or batch for batch in batches)

    monkeypatch.setattr(signal, "_prepare_batches", counted)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    # Made-up clips: short tones.
    clips = spark.range(0, 30, 1, 1).selectExpr(
        "concat('/a/', id, '.wav') AS clip_path", "22050 AS sample_rate", "1 AS channels",
        "transform(sequence(1, 3000), i -> float(sin(i * (id + 1) / 50))) AS samples")
    described, errors = signal.describe_clips(clips)
    assert described.count() == 30 and errors.count() == 0
    assert largest.value == 0 and spark.conf.get(setting) == before
