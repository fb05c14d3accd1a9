"""Pair sampling laws, exact pass rates, the lambda grid and precision at k."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from sonara.operators import evaluation, ordering
from sonara.plans import common, evaluation_jobs


def scored(spark, same, rand, group="g"):
    rows = [(group, "same", float(s)) for s in same] + [(group, "random", float(r)) for r in rand]
    return spark.createDataFrame(rows, "g string, kind string, score double")


def test_pass_rate_worked_example(spark):
    got = evaluation.pass_rates(scored(spark, [1, 2], [2, 3]), ["g"]).first()["pass_rate"]
    assert got == pytest.approx(0.75)


def test_pass_rate_matches_all_combinations(spark):
    same = [0.1, 0.5, 0.5, 0.9, 0.3, 0.3, 0.7]
    rand = [0.5, 0.2, 0.9, 0.9, 0.4, 0.3, 0.8, 0.6]
    want = sum(s < r for s, r in itertools.product(same, rand)) / (len(same) * len(rand))
    got = evaluation.pass_rates(scored(spark, same, rand), ["g"]).first()["pass_rate"]
    assert got == pytest.approx(want)


def test_best_parameter_prefers_first_on_ties(spark):
    sweep = spark.createDataFrame([(0.5, 0.8), (0.1, 0.8), (1.0, 0.7), (2.0, None)], "p double, m double")
    best = evaluation.best_parameter(sweep, "p", "m").first()
    assert (best["param"], best["metric"]) == (0.1, 0.8)


def test_stable_shuffle_is_a_dense_permutation(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    pos = ordering.stable_shuffle(df, "key", 42).collect()
    assert sorted(r["position"] for r in pos) == list(range(5000))
    again = {r["key"]: r["position"] for r in ordering.stable_shuffle(df.repartition(3), "key", 42).collect()}
    assert again == {r["key"]: r["position"] for r in pos}


def test_ordinals_within_a_hot_group_are_dense(spark):
    # One group holds most rows, as a skewed artist would.
    rows = [(i, "hot" if i % 10 else f"g{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, artist string")
    out = ordering.ordinals_within_groups(df, ["artist"], "id", 42).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["artist"], []).append(r["ordinal"])
    for group, ords in by_group.items():
        assert sorted(ords) == list(range(len(ords)))


def test_pair_laws_on_catalog(spark):
    root = data_folder("sf0.01")
    master = common.master_table(spark, root)
    artist = {r["id"]: r["track_artist"] for r in master.select("id", "track_artist").collect()}
    same = evaluation.same_group_pairs(master, 300, 7).collect()
    assert sorted(r["pair_id"] for r in same) == list(range(300))
    assert all(r["left_id"] != r["right_id"] and artist[r["left_id"]] == artist[r["right_id"]]
               and artist[r["left_id"]] is not None for r in same)
    cross = evaluation.cross_group_pairs(master, 300, 7).collect()
    assert sorted(r["pair_id"] for r in cross) == list(range(300))
    for r in cross:
        a, b = artist[r["left_id"]], artist[r["right_id"]]
        assert a is None or b is None or a != b


def test_same_group_pairs_pick_groups_uniformly(spark):
    # Made-up catalog: one artist with many rows and nine small ones.
    rows = [(i, "big") for i in range(500)] + [(500 + i, f"small{i % 9}") for i in range(18)]
    master = spark.createDataFrame(rows, "id long, track_artist string")
    pairs = evaluation.same_group_pairs(master, 2000, 3)
    counts = pairs.join(master.withColumnRenamed("id", "left_id"), "left_id").groupBy("track_artist").count()
    observed = [r["count"] for r in counts.collect()]
    assert len(observed) == 10
    expected = 2000 / 10
    chi2 = sum((o - expected) ** 2 / expected for o in observed)
    assert chi2 < 27.88  # chi-square, 9 degrees of freedom, p = 0.001


def test_cross_group_pairs_fail_clearly_when_impossible(spark):
    master = spark.createDataFrame([(i, "solo") for i in range(5)], "id long, track_artist string")
    with pytest.raises(evaluation.SamplingError):
        evaluation.cross_group_pairs(master, 10, 1)


def test_same_group_pairs_need_an_eligible_group(spark):
    master = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, track_artist string")
    with pytest.raises(evaluation.SamplingError):
        evaluation.same_group_pairs(master, 5, 1)


def test_sweep_ablation_precision_and_summary(spark):
    root = data_folder("sf0.01")
    sweep = evaluation_jobs.lambda_sweep_job(spark, root).collect()
    assert sorted(r["lambda"] for r in sweep) == sorted(evaluation.LAMBDA_GRID)
    assert all(0.0 <= r["pass_rate"] <= 1.0 for r in sweep)
    summary = evaluation_jobs.evaluation_summary_job(spark, root).first()
    artists = common.master_table(spark, root).where(F.col("track_artist").isNotNull()).select(
        "track_artist").distinct().count()
    assert summary["pass_baseline"] == 0.5
    assert summary["precision_baseline"] == pytest.approx(1 / artists)
    abl = {r["mode"]: r["pass_rate"] for r in evaluation_jobs.ablation_job(spark, root).collect()}
    assert summary["gain_vs_mse"] == pytest.approx(100 * (abl["hybrid"] - abl["mse_only"]))
    prec = evaluation_jobs.precision_at_k_job(spark, root).collect()
    assert sorted(r["mode"] for r in prec) == ["cos_only", "hybrid", "mse_only"]
    assert all(0.0 <= r["precision"] <= 1.0 for r in prec)


def test_pair_scores_by_hand(spark):
    """Metadata 0.2 apart in every value; audio at a right angle, equal, and one of them silent."""
    axis = [[float(i == k) for i in range(56)] for k in range(2)]
    space = spark.createDataFrame(
        [(1, [0.1] * 8, axis[0]), (2, [0.3] * 8, axis[1]), (3, [0.1] * 8, axis[0]), (4, [0.1] * 8, [0.0] * 56)],
        "id long, meta array<double>, audio array<double>")
    pairs = spark.createDataFrame([("same", 0, 1, 2), ("same", 1, 1, 3), ("random", 0, 4, 3)], "kind string, pair_id long, left_id long, right_id long")
    got = {(r["kind"], r["pair_id"], r["mode"]): r["score"] for r in evaluation.score_pairs(pairs, space, lam=0.5).collect()}
    want = {("same", 0): (0.04, 1), ("same", 1): (0, 0), ("random", 0): (0, 1)}
    assert len(got) == 9
    for (kind, pair), (meta, sound) in want.items():
        assert got[kind, pair, "mse_only"] == pytest.approx(meta)
        assert got[kind, pair, "cos_only"] == pytest.approx(sound)
        assert got[kind, pair, "hybrid"] == pytest.approx(meta + 0.5 * sound)
