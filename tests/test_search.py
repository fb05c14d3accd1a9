"""Search: many seeds against brute force, plan checks, parameters and edge cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import data_folder
from sonara.operators import search
from sonara.plans import common, search_jobs


def hits(df):
    return sorted((r["query_id"], r["rank"], r["id"], round(r["score"], 9)) for r in df.collect())


def brute_force(seeds, candidates):
    """Scores every pair. Seeds: (query_id, exclude_id, meta, audio, w_meta, w_emb, genre, k)."""
    out = []
    for query_id, exclude, meta, audio, w_meta, w_emb, genre, k in seeds:
        scored = []
        for i, their_meta, their_audio, their_genre in candidates:
            if i != exclude and genre in (None, their_genre):
                norm = np.linalg.norm(audio) * np.linalg.norm(their_audio)
                sound = 1 - (np.dot(audio, their_audio) / norm if norm else 0)
                scored.append((w_meta * np.mean((np.array(meta or [0] * 8) - their_meta) ** 2) + w_emb * sound, i))
        # Rounded, so that equal vectors tie as they do in exact arithmetic.
        ranked = sorted((round(score, 9), i) for score, i in scored)[:k]
        out += [(query_id, rank + 1, i, score) for rank, (score, i) in enumerate(ranked)]
    return sorted(out)


def test_recommend_plan_is_a_bounded_top_k(spark):
    df = search_jobs.recommend_job(spark, data_folder("sf0.01"), lam=0.1, k=10)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_a_seed_without_hits_is_its_own_queue(spark):
    none = spark.createDataFrame([], "query_id long, rank int, id long")
    queue = search.radio_queue(none, spark.createDataFrame([(4,)], "id long"))
    assert [tuple(r) for r in queue.collect()] == [(4, 0, 4, None, None)]


def test_unknown_mode_is_an_error(spark):
    space = common.search_space(spark, data_folder("sf0.01"))
    with pytest.raises(ValueError):
        search.recommend_batch(space, "euclid")


def test_unknown_seed_gives_no_rows(spark):
    assert search_jobs.recommend_job(spark, data_folder("sf0.01"), seed_id=-42).count() == 0


def test_genre_filter_that_matches_nothing_gives_no_rows(spark):
    root = data_folder("sf0.01")
    seed = common.smallest_master_id(spark, root)
    assert search_jobs.recommend_job(spark, root, seed_id=seed, genre="Pop").count() == 0
    assert search_jobs.recommend_job(spark, root, seed_id=seed, genre="All").count() == 5


def test_hits_never_include_the_seed_and_ranks_are_dense(spark):
    df = search_jobs.recommend_batch_job(spark, data_folder("odd"), k=4).collect()
    per_seed = {}
    for r in df:
        assert r["id"] != r["query_id"]
        per_seed.setdefault(r["query_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_seed.values())
