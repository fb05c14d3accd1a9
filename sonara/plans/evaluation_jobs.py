"""Evaluation jobs: pair sampling, pass rates, the lambda sweep, ablation and precision@k."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.operators import evaluation, ordering, search
from sonara.plans import common
from sonara.session import materialize, output_path
from sonara.sources import sinks


_PAIRS: dict[tuple[int, str], tuple[DataFrame, DataFrame]] = {}


def evaluation_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(pairs, their distance components) of a table folder: drawn once per session and checkpointed.

    Every evaluation job of a session then scores the same draws, as one
    tuning report must.
    """
    key = (id(spark._jsparkSession), root)
    if key not in _PAIRS:
        built = common.load_catalog(spark, root)
        pairs = materialize(evaluation.evaluation_pairs(built.master))
        components = materialize(search.pair_components(pairs, built.space))
        _PAIRS[key] = (pairs, components)
    return _PAIRS[key]


def stable_shuffle_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return ordering.stable_shuffle(common.master_table(spark, root).select("id"), "id", seed)


def multi_item_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.multi_item_groups(common.master_table(spark, root))


def eligible_seeds_job(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.eligible_seeds(common.master_table(spark, root)).select("id")


def same_group_pairs_job(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    return evaluation.same_group_pairs(common.master_table(spark, root), n, seed)


def cross_group_pairs_job(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    return evaluation.cross_group_pairs(common.master_table(spark, root), n, seed)


def score_pairs_job(spark: SparkSession, root: str, lam: float = 0.5) -> DataFrame:
    built = common.load_catalog(spark, root)
    pairs, components = evaluation_inputs(spark, root)
    return evaluation.score_pairs(pairs, built.space, lam, components=components).select(
        "kind", "pair_id", "mode", "score")


def pass_rate_job(spark: SparkSession, root: str, mode: str = "hybrid", lam: float = 0.5) -> DataFrame:
    built = common.load_catalog(spark, root)
    pairs, components = evaluation_inputs(spark, root)
    return evaluation.pass_rates(evaluation.score_pairs(pairs, built.space, lam, [mode], components), ["mode"])


def lambda_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    built = common.load_catalog(spark, root)
    pairs, components = evaluation_inputs(spark, root)
    return evaluation.lambda_sweep(pairs, built.space, components=components)


def best_parameter_job(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.best_parameter(lambda_sweep_job(spark, root), "lambda", "pass_rate")


def _best_lambda(sweep: DataFrame) -> float:
    row = evaluation.best_parameter(sweep, "lambda", "pass_rate").first()
    return float(row["param"]) if row else 0.1


def ablation_job(spark: SparkSession, root: str) -> DataFrame:
    built = common.load_catalog(spark, root)
    pairs, components = evaluation_inputs(spark, root)
    best = _best_lambda(evaluation.lambda_sweep(pairs, built.space, components=components))
    return evaluation.ablation(pairs, built.space, best, components=components)


def precision_at_k_job(spark: SparkSession, root: str) -> DataFrame:
    built = common.load_catalog(spark, root)
    pairs, components = evaluation_inputs(spark, root)
    best = _best_lambda(evaluation.lambda_sweep(pairs, built.space, components=components))
    return evaluation.precision_at_k(built.master, built.space, best)


def evaluation_summary_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The tuning report; the sweep, ablation and summary tables are written."""
    built = common.load_catalog(spark, root)
    pairs, components = evaluation_inputs(spark, root)
    sweep = materialize(evaluation.lambda_sweep(pairs, built.space, components=components))
    best = _best_lambda(sweep)
    abl = materialize(evaluation.ablation(pairs, built.space, best, components=components))
    rates = {r["mode"]: r["pass_rate"] for r in abl.collect()}
    prec = evaluation.precision_at_k(built.master, built.space, best)
    p_hybrid = prec.where(F.col("mode") == "hybrid").first()
    summary = evaluation.evaluation_summary(best, rates, p_hybrid["precision"] if p_hybrid else None, built.master)
    target = out_dir or output_path(spark, "evaluation")
    sinks.replace_parquet(sweep, os.path.join(target, "lambda_sweep"))
    sinks.replace_parquet(abl, os.path.join(target, "ablation"))
    sinks.replace_parquet(summary, os.path.join(target, "summary"))
    return spark.read.parquet(os.path.join(target, "summary"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MULTI_ITEM_GROUPS_SQL = common.catalog_sql("""
SELECT track_artist, count(*)::BIGINT AS size FROM master WHERE track_artist IS NOT NULL
GROUP BY track_artist HAVING count(*) >= 2
""")
ELIGIBLE_SEEDS_SQL = common.catalog_sql("""
SELECT id FROM master WHERE track_artist IN (
  SELECT track_artist FROM master WHERE track_artist IS NOT NULL GROUP BY track_artist HAVING count(*) >= 2)
""")
