"""Readers and writers: CSV round trip, media folder listing, optional state tables."""

from __future__ import annotations

import csv
import math
import os
import tempfile

from pyspark.sql import types as T

from conftest import data_folder
from sonara.plans import catalog_jobs
from sonara.sources import csv_records, tables


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_catalog_csv_round_trip(spark):
    for folder in ("odd", "sf0.01"):
        root = data_folder(folder)
        original = sorted(tables.read_table(spark, root, "tracks").collect(), key=lambda r: r["line_no"])
        back = sorted(catalog_jobs.catalog_csv_job(spark, root).collect(), key=lambda r: r["line_no"])
        assert len(back) == len(original)
        for a, b in zip(original, back):
            assert all(same(x, y) for x, y in zip(a, b)), (a, b)


def test_media_folder_listing_keeps_names(spark):
    folder = tempfile.mkdtemp(prefix="sonara-media-")
    # Made-up downloads with spaces, accents and another script in their names.
    names = ["Song  Band.m4a", "Ünïcode 東京  Artist.mp3", "x.y.webm", "a.info.json"]
    os.makedirs(os.path.join(folder, "shard_000", "batch_01"))
    for i, name in enumerate(names):
        with open(os.path.join(folder, "shard_000", "batch_01", name), "wb") as fh:
            fh.write(b"\0" * (i + 1))
    listed = tables.list_media_folder(spark, folder)
    got = {os.path.basename(r["path"]): r["length"] for r in listed.collect()}
    assert got == {n: i + 1 for i, n in enumerate(names)}
    audio = tables.scan_media_files(listed).collect()
    assert sorted(r["stem"] for r in audio) == ["Song  Band", "Ünïcode 東京  Artist"]


def test_missing_state_table_reads_as_empty(spark):
    schema = T.StructType([T.StructField("k", T.StringType())])
    path = os.path.join(tempfile.mkdtemp(prefix="sonara-state-"), "absent")
    assert tables.read_optional(spark, path, schema).count() == 0


def test_wav_clips_round_trip(spark):
    import wave

    import numpy as np

    folder = tempfile.mkdtemp(prefix="sonara-wav-")
    # Made-up tones written as 16-bit WAV files, one mono and one stereo.
    t = np.arange(2205) / 22050
    mono = (0.5 * np.sin(2 * np.pi * 440 * t) * 32767).astype("<i2")
    stereo = np.empty(2 * len(mono), dtype="<i2")
    stereo[0::2], stereo[1::2] = mono, mono // 2
    for name, data, ch in (("Tone  Mono.wav", mono, 1), ("Tone  Stéréo.wav", stereo, 2)):
        with wave.open(os.path.join(folder, name), "wb") as w:
            w.setnchannels(ch)
            w.setsampwidth(2)
            w.setframerate(22050)
            w.writeframes(data.tobytes())
    with open(os.path.join(folder, "broken.wav"), "wb") as fh:
        fh.write(b"not a wave file")  # made up: an undecodable download
    rows = {os.path.basename(r["clip_path"]): r for r in tables.read_wav_clips(spark, folder).collect()}
    assert set(rows) == {"Tone  Mono.wav", "Tone  Stéréo.wav", "broken.wav"}
    assert np.allclose(rows["Tone  Mono.wav"]["samples"], mono / 32768.0)
    assert rows["Tone  Stéréo.wav"]["channels"] == 2
    assert np.allclose(rows["Tone  Stéréo.wav"]["samples"], stereo / 32768.0)
    assert rows["broken.wav"]["samples"] is None


def test_csv_values_with_line_breaks_are_read_by_many_tasks(spark, tmp_path):
    """Blocks of 64 bytes, so that they begin inside quoted values, between quotes and at empty lines."""
    values = ["plain", "two\nlines", 'a "quoted" word', "\n\n", 'ends with a quote"', ",", "é\r\nü", "x" * 150, '"\n"', "last"]
    want = [(i, values[i * 7 % len(values)], values[i % len(values)]) for i in range(200)]
    for name, rows in (("a.csv", want[:150]), ("b.csv", want[150:]), ("c.csv", [])):
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as out:
            writer = csv.writer(out, lineterminator="\r\n" if name == "b.csv" else "\n")
            writer.writerow(["n", "one", "two\nnames"])
            writer.writerows(rows)
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
        got = csv_records.read_csv(spark, str(tmp_path), T.StructType().add("n", "long").add("one", "string").add("two", "string"))
        assert sorted(map(tuple, got.collect())) == want
    finally:
        spark.conf.set(key, old)
