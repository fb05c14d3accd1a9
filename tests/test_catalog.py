"""Master build rules on small tables built here."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from sonara.operators import catalog
from sonara.plans import catalog_jobs

# The catalog lines and feature rows below are made up for these tests.
META = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]


def write_tables(processed_rows, feature_rows):
    root = tempfile.mkdtemp(prefix="sonara-tables-")
    processed = pd.DataFrame(processed_rows, columns=["line_no", "track_id", "track_name", "track_artist",
                                                      "playlist_genre"] + META)
    processed.to_parquet(os.path.join(root, "processed_tracks.parquet"))
    features = pd.DataFrame(feature_rows, columns=["row_no", "track_id", "embedding"])
    features.to_parquet(os.path.join(root, "audio_features.parquet"))
    return root


def line(n, title, artist, genre="pop", tempo=120.0):
    return [n, f"id{n}", title, artist, genre, 0.5, 0.5, 0.1, 0.2, 0.0, 0.1, 0.6, tempo]


def test_empty_join_fails_without_writing(spark):
    root = write_tables([line(1, "Song", "Band")], [[1, "Other  Key", [0.1] * 56]])
    target = os.path.join(tempfile.mkdtemp(prefix="sonara-out-"), "master")
    with pytest.raises(catalog.EmptyMasterError):
        catalog_jobs.build_master_job(spark, root, out_dir=target)
    assert not os.path.exists(target)


def test_first_line_meets_first_feature_row_and_bad_rows_are_rejected(spark):
    root = write_tables(
        [line(5, "Song", "Band"), line(2, "Song!", "Band"), line(7, "Hit", "Act"), line(9, "Odd", "One", tempo=None)],
        [[3, "Song  Band", [1.0] * 56], [1, "Song  Band", [2.0] * 56], [4, "Hit  Act", [1.0] * 58],
         [6, "Odd  One", [1.0] * 56]],
    )
    out = os.path.join(tempfile.mkdtemp(prefix="sonara-out-"), "m")
    master = catalog_jobs.build_master_job(spark, root, out_dir=out).collect()
    assert [(r["id"], r["safe_name"], r["embedding"][0]) for r in master] == [(2, "Song  Band", 2.0)]
    rejects = {r["id"]: r["reason"] for r in spark.read.parquet(os.path.join(out, "rejects")).collect()}
    assert set(rejects) == {7, 9}
    assert "58" in rejects[7] and "metadata" in rejects[9]
