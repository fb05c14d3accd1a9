"""k-means, silhouette and PCA on small point sets built here, plus laws on the catalog."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from sonara.operators import clustering, pca
from sonara.plans import common, segmentation_jobs


def points_frame(spark, rows):
    return spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(rows)], "id long, fused array<double>")


def blobs(rng, centres, n, spread):
    return np.vstack([c + spread * rng.standard_normal((n, len(c))) for c in centres])


def test_lloyd_worked_example(spark):
    pts = points_frame(spark, [[0.0], [1.0], [4.0], [5.0]])
    res = clustering.lloyd(pts, {0: np.array([[0.0], [5.0], [100.0]])}, width=1)[0]
    assert np.allclose(res.centres.ravel(), [0.5, 4.5, 100.0])
    assert clustering.inertias(pts, {0: res})[0] == pytest.approx(1.0)


def test_fit_finds_the_best_split_of_a_small_set(spark):
    """Against the inertia of every possible assignment of seven points to three clusters."""
    x = np.array([[0.0, 0.0], [0.0, 1.0], [9.0, 0.0], [9.0, 1.0], [10.0, 0.5], [4.0, 30.0], [5.0, 30.0]])
    best = min(
        sum(((x[np.array(split) == k] - x[np.array(split) == k].mean(0)) ** 2).sum() for k in set(split))
        for split in itertools.product(range(3), repeat=len(x)))
    fitted = clustering.fit(points_frame(spark, x), 3, n_init=5)
    assert fitted.inertia == pytest.approx(best) and fitted.result.centres.shape == (3, 2)
    labels = [r["cluster"] for r in clustering.labels_of(points_frame(spark, x), fitted.result).orderBy("id").collect()]
    assert [len({*labels[a:b]}) for a, b in ((0, 2), (2, 5), (5, 7), (0, 7))] == [1, 1, 1, 3]


def test_small_partitions_are_passed_over_by_few_tasks(spark):
    points = spark.range(0, 20000, 1, 50).selectExpr("id", "array(double(id)) AS fused")
    packed = clustering.pack_points(points)
    assert packed.rdd.getNumPartitions() == 2
    assert sorted(i for row in packed.select("ids").collect() for i in row.ids) == list(range(20000))


def test_kmeans_pp_draws_distinct_points(spark):
    pts = points_frame(spark, [[float(i), 0.0] for i in range(10)])
    centres, ids = clustering.kmeans_pp(pts, 10, [7], width=2)
    assert sorted(ids[7]) == list(range(10))


def test_silhouette_worked_example(spark):
    pts = points_frame(spark, [[0.0], [1.0], [4.0], [5.0]])
    got = clustering.silhouette_scores(pts, {0: np.array([[0.5], [4.5]])}).first()["silhouette"]
    assert got == pytest.approx(47 / 63)


def test_silhouette_of_uneven_clusters(spark):
    """Points 0 and 2 together, 6 alone, 9 and 10 together.

    Point 0: own 2, nearest other 6, so 4/6. Point 2: own 2, other 4, so 2/4. Point 6 is alone: 0.
    Point 9: own 1, other 3, so 2/3. Point 10: own 1, other 4, so 3/4.
    """
    pts = points_frame(spark, [[0.0], [2.0], [6.0], [9.0], [10.0]])
    got = clustering.silhouette_scores(pts, {0: np.array([[1.0], [6.0], [9.5]])}).first()["silhouette"]
    assert got == pytest.approx((4 / 6 + 2 / 4 + 0 + 2 / 3 + 3 / 4) / 5)


def test_pca_project_worked_example(spark):
    pts = points_frame(spark, [[0.0, 7.0], [1.0, 7.0], [4.0, 7.0], [5.0, 7.0]])
    model = pca.fit(pts, 1, width=2)
    coords = sorted(r["coords"][0] for r in pca.project(pts, model).collect())
    assert coords == pytest.approx([-2.5, -1.5, 1.5, 2.5])


def test_pca_components_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((200, 6)) @ rng.standard_normal((6, 6))
    model = pca.fit(points_frame(spark, x), 3, width=6)
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(values)[::-1][:3]
    for c, k in enumerate(order):
        assert abs(float(model.components[c] @ vectors[:, k])) == pytest.approx(1.0, abs=1e-8)
        assert model.components[c][np.argmax(np.abs(model.components[c]))] > 0
    assert model.ratios == pytest.approx(values[order] / values.sum())


def test_catalog_clusters_cover_every_row(spark):
    root = data_folder("sf0.01")
    labels = segmentation_jobs.kmeans_lloyd_job(spark, root)
    n = common.master_table(spark, root).count()
    sizes = segmentation_jobs.cluster_sizes_job(spark, root)
    assert labels.count() == n
    assert sizes.agg(F.sum("size")).first()[0] == n
    mix = segmentation_jobs.cluster_category_mix_job(spark, root)
    for row in mix.groupBy("cluster").agg(F.sum("share").alias("s")).collect():
        assert row["s"] == pytest.approx(1.0)


def test_sweep_laws(spark):
    sweep = segmentation_jobs.kmeans_sweep_job(spark, data_folder("sf0.01")).collect()
    assert sorted(r["k"] for r in sweep) == list(range(5, 13))
    assert all(r["inertia"] >= 0 and -1 <= r["silhouette"] <= 1 for r in sweep)


def test_cluster_description_format(spark):
    rows = segmentation_jobs.cluster_description_job(spark, data_folder("sf0.01")).collect()
    for r in rows:
        assert r["playlist"] == r["cluster"] + 1
        for part in r["summary"].split(" · "):
            genre, pct = part.rsplit(" ", 1)
            assert genre == genre.upper() and pct.endswith("%") and pct[:-1].isdigit()


def test_a_pass_reads_the_points_once(spark):
    """Also for many runs over many partitions, and with the sums of a plain assignment."""
    rng = np.random.default_rng(6)
    x = rng.standard_normal((150, 3))
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    points = points_frame(spark, x).repartition(13).mapInPandas(counted, "id long, fused array<double>")
    runs = {r: rng.standard_normal((3 + r, 3)) for r in range(6)}
    passed = clustering.lloyd_pass(points, runs)
    assert reads.value == 150
    for r, centres in runs.items():
        labels = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
        assert passed[r][0].tolist() == np.bincount(labels, minlength=len(centres)).tolist()
        assert np.allclose(passed[r][1], [x[labels == k].sum(0) for k in range(len(centres))])


def test_near_ties_go_to_the_lower_centre():
    """Far from the origin a matrix product alone cannot tell these centres apart."""
    x = np.array([[1e6, 0.0], [1e6 + 0.4, 0.0], [1e6 + 0.6, 0.0]])
    centres = np.array([[1e6 + 1, 0.0], [1e6, 0.0], [1e6, 0.0], [1e6 - 1, 0.0]])
    assert clustering.nearest_centres(x, [centres, centres[::-1]])[0].tolist() == [1, 1, 0]


def test_fit_reusing_sweep_runs_equals_a_fresh_fit(spark):
    rng = np.random.default_rng(7)
    pts = points_frame(spark, blobs(rng, [np.zeros(3), np.full(3, 4.0), np.array([4.0, -4.0, 0.0])], 30, 1.5))
    swept = clustering.sweep(pts, [3, 4], n_init=2, max_iter=2)  # a low cap, so some runs must resume
    fresh = clustering.fit(pts, 3, n_init=4, max_iter=40)
    warm = clustering.fit(pts, 3, n_init=4, max_iter=40, warm=swept[3].runs)
    assert warm.run == fresh.run
    assert warm.inertia == pytest.approx(fresh.inertia, rel=1e-12)
    for s in fresh.runs:
        assert warm.runs[s].iterations == fresh.runs[s].iterations
        assert np.allclose(warm.runs[s].centres, fresh.runs[s].centres)


def test_spare_restarts_do_not_change_the_sweep(spark):
    rng = np.random.default_rng(8)
    pts = points_frame(spark, rng.standard_normal((90, 3)))
    plain = clustering.sweep(pts, [2, 3], n_init=2, max_iter=30)
    spared = clustering.sweep(pts, [2, 3], n_init=2, max_iter=30, spare=2)
    for k in (2, 3):
        assert spared[k].run == plain[k].run and spared[k].inertia == pytest.approx(plain[k].inertia)
        assert len(spared[k].runs) == 4
    fresh = clustering.fit(pts, 3, n_init=4, max_iter=30)
    warm = clustering.fit(pts, 3, n_init=4, max_iter=30, warm=spared[3].runs)
    assert warm.run == fresh.run and warm.inertia == pytest.approx(fresh.inertia, rel=1e-12)


def test_playlist_tables_agree(spark):
    import os

    root = data_folder("sf0.01")
    target = segmentation_jobs.segment_playlists(spark, root)
    rows = spark.read.parquet(os.path.join(target, "rows")).collect()
    centres = spark.read.parquet(os.path.join(target, "centres")).collect()
    described = spark.read.parquet(os.path.join(target, "descriptions")).collect()
    k = len(centres)
    assert 5 <= k <= 12
    assert all(0 <= r["cluster"] < k and r["playlist"] == r["cluster"] + 1 and len(r["coords"]) == 3 for r in rows)
    sizes = {c["cluster"]: c["size"] for c in centres}
    for c in range(k):
        assert sizes[c] == sum(1 for r in rows if r["cluster"] == c)
    assert {d["cluster"] for d in described} == {r["cluster"] for r in rows}
    # Each centre's coordinates are the mean of its members' coordinates (the projection is affine).
    for c in centres:
        members = np.array([r["coords"] for r in rows if r["cluster"] == c["cluster"]])
        if len(members):
            assert np.allclose(members.mean(axis=0), c["coords"], atol=1e-6)


def test_top_categories_previews_and_loadings(spark):
    """Ranks and ties on a made-up table of three clusters."""
    genres = ["pop"] * 3 + ["rap", "edm", "rock", "latin"] + [None] * 2 + ["rap"]
    rows = [(i, f"t{i}", "a", g, 0 if i < 9 else 2) for i, g in enumerate(genres)] + [(20 + i, "x", "b", "edm", 1) for i in range(12)]
    table = spark.createDataFrame(rows, "id long, track_name string, track_artist string, playlist_genre string, cluster int")
    labels, master = table.select("id", "cluster"), table.drop("cluster")
    top = clustering.cluster_top_categories(clustering.cluster_category_mix(labels, master))
    assert sorted((r["cluster"], r["rank"], r["playlist_genre"], round(r["share"], 6)) for r in top.collect()) == [
        (0, 1, "pop", round(3 / 7, 6)), (0, 2, "edm", round(1 / 7, 6)), (0, 3, "latin", round(1 / 7, 6)), (0, 4, "rap", round(1 / 7, 6)),
        (1, 1, "edm", 1.0), (2, 1, "rap", 1.0)]
    preview = sorted((r["cluster"], r["position"], r["id"]) for r in clustering.cluster_preview(labels, master).collect())
    assert preview == [(0, i + 1, i) for i in range(9)] + [(1, i + 1, 20 + i) for i in range(10)] + [(2, 1, 9)]


def test_top_loadings_keep_their_sign_and_break_ties_by_position(spark):
    loadings = [0.0] * 64
    for place, value in ((3, -0.5), (7, 0.5), (0, 0.9), (63, -0.7), (10, 0.1), (11, 0.1), (40, -0.2), (30, 0.3), (31, 0.01)):
        loadings[place] = value
    model = spark.createDataFrame([(2, loadings)], "pc int, loadings array<double>")
    assert [tuple(r) for r in pca.top_loadings(model).orderBy("rank").collect()] == [
        (2, 1, "danceability", 0.9), (2, 2, "spec_contrast_7", -0.7), (2, 3, "acousticness", -0.5), (2, 4, "tempo", 0.5),
        (2, 5, "mfcc10_std", 0.3), (2, 6, "chroma_F#", -0.2), (2, 7, "mfcc3_mean", 0.1), (2, 8, "mfcc4_mean", 0.1)]


def test_passes_need_few_tasks_and_sum_alike_either_way(spark, monkeypatch):
    monkeypatch.setattr(clustering, "TASK_ROWS", 1)
    rows = [(i, [float(i % 7), float(i % 3)]) for i in range(200)]
    packed = clustering.pack_points(spark.createDataFrame(rows, "id long, fused array<double>").repartition(40))
    assert packed.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    centres = {5: np.array([[0.0, 0.0], [6.0, 2.0]]), 9: np.array([[3.0, 1.0]])}
    direct = clustering.lloyd_pass(packed, centres)
    monkeypatch.setattr(clustering, "DIRECT_SUMS", 0)
    for run, (sizes, sums) in clustering.lloyd_pass(packed, centres).items():
        assert sizes.tolist() == direct[run][0].tolist() and np.allclose(sums, direct[run][1])
    assert direct[9][0].tolist() == [200]


def test_many_passes_plan_one_query(spark, monkeypatch):
    """Planning a query takes longer than a short pass, so only packing the points may plan one."""
    rng = np.random.default_rng(9)
    points = points_frame(spark, rng.standard_normal((300, 2)))
    planned, plan = [], type(points).mapInPandas
    monkeypatch.setattr(type(points), "mapInPandas", lambda *args, **kwargs: planned.append(1) or plan(*args, **kwargs))
    result = clustering.lloyd(points, {0: rng.standard_normal((5, 2))})[0]
    assert result.iterations > 3 and len(planned) == 1


def test_runs_go_on_between_passes(spark, monkeypatch):
    """Same iterations and centres as a plain loop, with far fewer passes, also if two centres are equal or one has no points."""
    rng = np.random.default_rng(10)
    x = rng.standard_normal((3000, 4))
    starts = {0: x[:4], 1: x[10:16], 2: np.vstack([x[20:23], x[20:21], np.full((1, 4), 99.0)])}
    monkeypatch.setattr(clustering, "BORDER_ROWS", 1000)
    passes, advance = [], clustering._advance
    monkeypatch.setattr(clustering, "_advance", lambda points, runs, *args: passes.extend(runs) or advance(points, runs, *args))
    found = clustering.lloyd(points_frame(spark, x).repartition(3), starts)
    for run, centres in starts.items():
        for iterations in itertools.count(1):
            labels = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
            moved = np.array([x[labels == k].mean(0) if (labels == k).any() else c for k, c in enumerate(centres)])
            shift, centres = np.linalg.norm(moved - centres), moved
            if shift < clustering.TOL:
                break
        assert found[run].converged and found[run].iterations == iterations
        assert np.allclose(found[run].centres, centres, atol=1e-12)
    assert passes.count(0) < found[0].iterations / 3 and passes.count(1) < found[1].iterations / 3


def test_passes_of_many_runs_use_several_tasks(spark):
    """Each block of points has a task of its own, as every point meets the centres of all runs."""
    points = spark.range(0, 20000, 1, 50).selectExpr("id", "array(double(id)) AS fused")
    blocks = clustering._kept_blocks(points)
    assert blocks.getNumPartitions() == 5
    assert sum(blocks.map(lambda block: len(block[0])).collect()) == 20000
    blocks.unpersist()
