"""Retrieval evaluation: same-artist vs. random pairs, pass rates, lambda sweep, precision@k.

Random draws come from seeded hashes of (seed, purpose, draw number), so a job
gives the same draws on every run and on every partitioning; only the law of
the draws matters, not NumPy's sequence.

The pass rate compares every same-artist score with every random score. Instead
of a cross join (S x R rows) it counts, for each same-artist score, the random
scores at or below it with exact bucketed running counts, which costs a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonara.operators import ordering, search
from sonara.session import materialize

LAMBDA_GRID = (0.01, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0, 1.5, 2.0, 3.0, 5.0, 10.0)
N_PAIRS = 100
N_SEEDS = 100
PRECISION_K = 5
RANDOM_SEED = 42
MAX_ATTEMPTS = 32


class SamplingError(RuntimeError):
    """Raised when the catalog cannot supply the requested pairs."""


def multi_item_groups(master: DataFrame, group: str = "track_artist", min_size: int = 2) -> DataFrame:
    """Non-null groups with at least ``min_size`` rows, and their sizes."""
    return (
        master.where(F.col(group).isNotNull())
        .groupBy(group).agg(F.count(F.lit(1)).alias("size"))
        .where(F.col("size") >= min_size)
    )


BROADCAST_GROUPS = 1_000_000


def eligible_seeds(master: DataFrame, group: str = "track_artist") -> DataFrame:
    """Rows whose group has at least two rows.

    The eligible groups (one row each, counted first) are broadcast when there
    are at most BROADCAST_GROUPS of them, so a group holding a large share of
    the rows never meets one task; beyond that the semi-join relies on adaptive
    skew handling.
    """
    groups = multi_item_groups(master, group).select(group)
    if groups.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)
    return master.join(groups, group, "left_semi")


def same_group_pairs(master: DataFrame, n: int = N_PAIRS, seed: int = RANDOM_SEED,
                     group: str = "track_artist") -> DataFrame:
    """n draws with replacement: a group uniformly, then two different rows of it.

    Groups get dense random ordinals; members get dense ordinals within their
    group (spread over hash slices, so a huge group is numbered in parallel).
    Each draw picks ordinals by seeded hashes and resolves them by equi-joins on
    (group, ordinal), keys that are unique, so no join key is hot.
    """
    spark = master.sparkSession
    groups = multi_item_groups(master, group)
    ranked_groups = materialize(ordering.random_positions(groups, group, seed, "groups", name="g"))
    n_groups = ranked_groups.count()
    if n_groups == 0:
        raise SamplingError("no group has two or more rows; same-group pairs cannot be drawn")
    # Ordinals are numbered over hash slices of each group, which also yields the group size, so
    # eligible groups are kept by that size: no join on the group key, whose biggest value may
    # hold a large share of the rows.
    members = ordering.ordinals_within_groups(
        master.where(F.col(group).isNotNull()).select("id", group), [group], "id", seed, "members"
    ).where(F.col("group_size") >= 2)
    draws = spark.range(int(n)).withColumnRenamed("id", "pair_id").withColumn(
        "g", ordering.seeded_index(F.lit(n_groups), seed, "pick-group", "pair_id"))
    draws = draws.join(ranked_groups.select("g", group, "size"), "g")
    i = ordering.seeded_index(F.col("size"), seed, "pick-first", "pair_id")
    j = ordering.seeded_index(F.col("size") - 1, seed, "pick-second", "pair_id")
    draws = draws.withColumn("i", i).withColumn("j", F.when(j >= F.col("i"), j + 1).otherwise(j))
    left = members.select(group, F.col("ordinal").alias("i"), F.col("id").alias("left_id"))
    right = members.select(group, F.col("ordinal").alias("j"), F.col("id").alias("right_id"))
    return draws.join(left, [group, "i"]).join(right, [group, "j"]).select("pair_id", "left_id", "right_id")


def cross_group_pairs(master: DataFrame, n: int = N_PAIRS, seed: int = RANDOM_SEED,
                      group: str = "track_artist", attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """n pairs of rows drawn uniformly and independently, redrawn until their groups differ.

    Every pair has a bounded number of attempts; the first valid attempt wins.
    A null group differs from everything. Fails clearly if a pair finds no
    valid attempt (for example when all rows share one group).
    """
    spark = master.sparkSession
    rows = materialize(ordering.random_positions(master.select("id", group), "id", seed, "rows"))
    n_rows = rows.count()
    if n_rows < 2:
        raise SamplingError("cross-group pairs need at least two rows")
    draws = spark.range(int(n) * attempts).select(
        (F.col("id") / attempts).cast("long").alias("pair_id"), (F.col("id") % attempts).alias("attempt"), "id")
    draws = draws.withColumn("lp", ordering.seeded_index(F.lit(n_rows), seed, "left-row", "id")).withColumn(
        "rp", ordering.seeded_index(F.lit(n_rows), seed, "right-row", "id"))
    lrows = rows.select(F.col("position").alias("lp"), F.col("id").alias("left_id"), F.col(group).alias("_lg"))
    rrows = rows.select(F.col("position").alias("rp"), F.col("id").alias("right_id"), F.col(group).alias("_rg"))
    tried = draws.join(lrows, "lp").join(rrows, "rp")
    valid = tried.where(F.coalesce(F.col("_lg") != F.col("_rg"), F.lit(True)))
    first = valid.groupBy("pair_id").agg(F.min_by(F.struct("left_id", "right_id"), F.col("attempt")).alias("p"))
    pairs = first.select("pair_id", "p.left_id", "p.right_id")
    found = pairs.count()
    if found < n:
        raise SamplingError(f"only {found} of {n} cross-group pairs found within {attempts} attempts each")
    return pairs


def evaluation_pairs(master: DataFrame, n: int = N_PAIRS, seed: int = RANDOM_SEED) -> DataFrame:
    """Same-artist and random pairs in one table: kind, pair_id, left_id, right_id."""
    same = same_group_pairs(master, n, seed).withColumn("kind", F.lit("same"))
    rand = cross_group_pairs(master, n, seed).withColumn("kind", F.lit("random"))
    return same.unionByName(rand)


def score_pairs(pairs: DataFrame, space: DataFrame, lam: float = 0.5,
                modes: Sequence[str] = ("mse_only", "cos_only", "hybrid"),
                components: DataFrame | None = None) -> DataFrame:
    """Scores of each pair in each mode: kind, pair_id, mode, meta_dist, emb_dist, score.

    ``components`` (the pairs' meta_dist and emb_dist) may be passed when
    already computed, so several reports share one pass over the pairs.
    """
    comps = components if components is not None else search.pair_components(pairs, space)
    scored = None
    for m in modes:
        part = comps.withColumn("mode", F.lit(m)).withColumn(
            "score", search.mode_score(F.col("meta_dist"), F.col("emb_dist"), m, lam))
        scored = part if scored is None else scored.unionByName(part)
    return scored.select("kind", "pair_id", "mode", "meta_dist", "emb_dist", "score")


def pass_rates(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Share of (same, random) score combinations of each group where same < random (ties fail)."""
    g = list(group_cols)
    # The counting reads its input in several branches: compute the scores once.
    scores = materialize(scored.select(*g, "kind", "score"))
    counted = ordering.count_at_most(scores, g, "score", F.col("kind") == "random")
    is_same = (F.col("kind") == "same").cast("long")
    agg = counted.groupBy(*g).agg(
        F.sum(is_same).alias("_s"),
        F.sum(1 - is_same).alias("_r"),
        F.sum(F.when(F.col("kind") == "same", F.col("n_at_most")).otherwise(0)).alias("_le"),
    )
    total = F.col("_s") * F.col("_r")
    rate = F.when(total > 0, (total - F.col("_le")).cast("double") / total.cast("double"))
    return agg.select(*g, rate.alias("pass_rate"))


def lambda_sweep(pairs: DataFrame, space: DataFrame, grid: Sequence[float] = LAMBDA_GRID,
                 components: DataFrame | None = None) -> DataFrame:
    """Per lambda: mean hybrid score of same and random pairs, and the pass rate.

    The two distance components are computed once per pair; the grid (a short
    parameter list) expands each pair by a literal array, with no join.
    """
    comps = components if components is not None else search.pair_components(pairs, space)
    lam_col = F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("lambda")
    expanded = comps.select("kind", "pair_id", "meta_dist", "emb_dist", lam_col)
    scored = materialize(expanded.withColumn("score", F.col("meta_dist") + F.col("lambda") * F.col("emb_dist")))
    means = scored.groupBy("lambda").agg(
        F.avg(F.when(F.col("kind") == "same", F.col("score"))).alias("same_avg"),
        F.avg(F.when(F.col("kind") == "random", F.col("score"))).alias("rand_avg"),
    )
    return means.join(pass_rates(scored, ["lambda"]), "lambda").select("lambda", "same_avg", "rand_avg", "pass_rate")


def best_parameter(sweep: DataFrame, param: str, metric: str) -> DataFrame:
    """The parameter with the highest metric; the smallest parameter wins ties; nulls never win."""
    return (
        sweep.where(F.col(metric).isNotNull() & ~F.isnan(metric))
        .orderBy(F.col(metric).desc(), F.col(param).asc())
        .limit(1)
        .select(F.col(param).cast("double").alias("param"), F.col(metric).cast("double").alias("metric"))
    )


def ablation(pairs: DataFrame, space: DataFrame, best_lambda: float,
             components: DataFrame | None = None) -> DataFrame:
    """Pass rate of metadata only, audio only and hybrid at the best lambda."""
    scored = score_pairs(pairs, space, best_lambda, components=components)
    rates = pass_rates(scored, ["mode"])
    lam = F.when(F.col("mode") == "hybrid", F.lit(float(best_lambda))).otherwise(F.lit(0.0))
    return rates.select("mode", lam.alias("lambda"), "pass_rate")


def precision_seeds(master: DataFrame, n_seeds: int = N_SEEDS, seed: int = RANDOM_SEED) -> DataFrame:
    """min(n, eligible) eligible seeds drawn without replacement (a seeded top-n)."""
    eligible = eligible_seeds(master).select("id", "track_artist")
    return eligible.orderBy(ordering.seeded_hash(seed, "seeds", "id"), "id").limit(int(n_seeds))


def precision_at_k(master: DataFrame, space: DataFrame, best_lambda: float, k: int = PRECISION_K,
                   n_seeds: int = N_SEEDS, seed: int = RANDOM_SEED,
                   modes: Sequence[str] = ("mse_only", "cos_only", "hybrid")) -> DataFrame:
    """Share of top-k hits sharing the seed's artist, with the divisor seeds x k, per mode.

    The seeds (a bounded seeded sample) are joined to the search space once and
    expanded to one query per mode from a literal list; the seed's artist rides
    along, so counting hits needs one join to the hits' artists.
    """
    seeds = materialize(precision_seeds(master, n_seeds, seed))
    n = seeds.count()
    weights = [(idx, *search.mode_weights(m, best_lambda if m == "hybrid" else 0.0)) for idx, m in enumerate(modes)]
    mode_list = F.array(*[F.struct(F.lit(i).alias("mode_idx"), F.lit(wm).alias("w_meta"), F.lit(we).alias("w_emb"))
                          for i, wm, we in weights])
    seeded = space.join(seeds.select("id", F.col("track_artist").alias("seed_artist")), "id")
    queries = seeded.select("id", "meta", "audio", "seed_artist", F.explode(mode_list).alias("_m")).select(
        (F.col("id") * len(modes) + F.col("_m.mode_idx")).alias("query_id"), F.col("id").alias("exclude_id"),
        F.col("meta").alias("q_meta"), F.col("audio").alias("q_audio"), F.col("_m.w_meta").alias("w_meta"),
        F.col("_m.w_emb").alias("w_emb"), F.lit(None).cast("string").alias("genre"), F.lit(int(k)).alias("k"),
        F.col("_m.mode_idx").alias("mode_idx"), "seed_artist",
    )
    queries = materialize(queries)
    hits = search.top_k_search(queries.drop("mode_idx", "seed_artist"), space)
    labelled = hits.join(queries.select("query_id", "mode_idx", "seed_artist"), "query_id").join(
        master.select("id", "track_artist"), "id")
    per_mode = labelled.groupBy("mode_idx").agg(
        F.sum((F.col("track_artist") == F.col("seed_artist")).cast("long")).alias("hits"))
    spark = master.sparkSession
    mode_rows = spark.createDataFrame([(i, m) for i, m in enumerate(modes)], "mode_idx int, mode string")
    denom = float(n * k) if n else float("nan")
    return mode_rows.join(per_mode, "mode_idx", "left").select(
        "mode", (F.coalesce(F.col("hits"), F.lit(0)) / F.lit(denom)).alias("precision"))


def evaluation_summary(best_lambda: float, rates: dict[str, float], precision_hybrid: float,
                       master: DataFrame) -> DataFrame:
    """One-row tuning report from the sweep's best lambda, the ablation rates and precision@k.

    The inputs are a handful of numbers; the artist count is one aggregate over
    the master, and the report is a projection of that one-row aggregate.
    """
    hybrid, mse, cos = rates["hybrid"], rates["mse_only"], rates["cos_only"]
    artists = master.where(F.col("track_artist").isNotNull()).agg(
        F.countDistinct("track_artist").alias("_artists"))

    def num(v):
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    def gain(a, b):
        return num(None if a is None or b is None else 100.0 * (a - b))

    return artists.select(
        num(best_lambda).alias("best_lambda"),
        num(hybrid).alias("hybrid_pass_rate"),
        num(precision_hybrid).alias("precision_at_5"),
        F.lit(0.5).alias("pass_baseline"),
        F.when(F.col("_artists") > 0, F.lit(1.0) / F.col("_artists")).alias("precision_baseline"),
        gain(hybrid, mse).alias("gain_vs_mse"),
        gain(hybrid, cos).alias("gain_vs_cos"),
    )
