"""Link texts whose word n-gram sets are nearly equal, with a tree over group-count vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.components import connected_components
from sonara.llm.shingles import mix, shingle_set
from sonara.llm.stages import likely_in, saved
from sonara.llm.words import text_blocks
from sonara.session import ship_code
from sonara.sources.tables import read_table

SIZE_STEP = 1.5
GROUP_CONTENT = 8
MISS = 1e-4
FEW_GROUPS, REGROUPED = 16, 4
COORDINATES = 64
LEAF = 64
# Sets and shingles of a branch, the part of a family that one task searches together with one other.
BRANCH = 1024
BRANCH_SHINGLES = 1 << 19


def size_classes(n: int, similarity: float) -> set[int]:
    """Classes in which a set of ``n`` shingles can meet a partner at least as large."""
    return {int(math.log(size) / math.log(SIZE_STEP) + 1e-9) for size in (n, n / similarity)}


def class_groups(size_class: int, similarity: float) -> tuple[int, int, int]:
    """Number of shingle groups of a class, how many of them serve as routes, and how many groupings to use.

    Two sets of a class that pass the threshold differ in at most ``apart``
    shingles. With one group more than that, one group must agree. Where this
    makes many groups, fewer routes are enough: hashing spreads the differences,
    so the share of agreeing groups is known and all routes of a pair at the very
    threshold disagree with probability ``MISS`` at most. An empty group is no
    route, as it says nothing about a text; with few groups the only one that
    agrees may be empty, so small sets are grouped several times.
    """
    largest = SIZE_STEP ** (size_class + 1)
    apart = int((1 - similarity) / similarity * largest + 1e-9)
    groups = max(1, min(apart + 1, math.ceil(largest / GROUP_CONTENT)))
    routes = math.ceil(math.log(MISS) / math.log(1 - math.exp(-apart / groups) + 1e-12)) if apart else 1
    if apart + 1 <= routes:
        return apart + 1, apart + 1, REGROUPED if 0 < apart < FEW_GROUPS else 1
    return groups, min(groups, routes), 1


def routes(grams: np.ndarray, similarity: float) -> np.ndarray:
    """Where a set is looked up: a hash of the whole content of each routing group, per size class."""
    found = []
    for size_class in size_classes(len(grams), similarity):
        groups, used, groupings = class_groups(size_class, similarity)
        for grouping in range(groupings):
            group = (mix(grams + np.uint64(7 + grouping)) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            names, starts = np.unique(group[order], return_index=True)
            content = np.add.reduceat(grams[order], starts) + mix(names.astype(np.uint64) + np.uint64((size_class << 24) + (grouping << 20)))
            found.append(mix(content[names < used]))
    return np.unique(np.concatenate(found)).astype(np.int64)


def _sketches(words: int, similarity: float):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_blocks(batches):
            sets = [shingle_set(t, words) for t in batch["text"]]
            own = np.array([np.bitwise_xor.reduce(mix(grams)) ^ np.uint64(len(grams)) for grams in sets], np.uint64)
            yield pd.DataFrame({
                "row": batch["row"], "n_shingles": [len(grams) for grams in sets], "own": own.view(np.int64),
                "routes": [routes(grams, similarity) if len(grams) else [] for grams in sets],
            })

    return sketch


def _sets(words: int):
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_blocks(batches):
            yield batch.drop(columns="text").assign(grams=[shingle_set(t, words).tobytes() for t in batch["text"]])

    return sets


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    return len(a) + len(b) - len(np.union1d(a, b))


def _alike(shared: int, a: int, b: int, percent: int) -> bool:
    return 100 * shared >= percent * (a + b - shared)


def _with_centre(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for grams, centre in zip(batch["grams"], batch["centre_grams"]):
                a, b = np.frombuffer(grams, np.uint64), np.frombuffer(centre, np.uint64)
                linked.append(_alike(_overlap(a, b), len(a), len(b), percent))
            yield batch[["family", "own", "n", "centre"]].assign(linked=linked)

    return compare


def _within_branches(percent: int):
    def search(key: tuple[Any, ...], members: pd.DataFrame) -> pd.DataFrame:
        """Links that connect the sets of a branch, or of two, beyond those that are known.

        Members that are not open are linked already. A pair that other links connect
        is not compared, so a group of any shape gives fewer links than it has sets.
        """
        members = members.assign(size=members["grams"].str.len() // 8).sort_values(["size", "own"])
        sets = [np.frombuffer(g, np.uint64) for g in members["grams"]]
        size, own, branch = (members[c].to_numpy(np.int64) for c in ("size", "own", "branch"))
        points = np.array([np.bincount((s % np.uint64(COORDINATES)).astype(np.int64), minlength=COORDINATES) for s in sets], np.int32)
        starts = np.arange(0, len(sets), LEAF)
        boxes, least = np.maximum.reduceat(points, starts), size[starts]
        component = np.where(members["open"], np.arange(len(sets)), len(sets))
        links = []
        for leaf, start in enumerate(starts):
            bound = np.minimum(boxes[leaf], boxes[leaf:]).sum(1)
            met = start + np.flatnonzero(np.repeat(bound * (100 + percent) >= percent * (least[leaf] + least[leaf:]), LEAF)[: len(sets) - start])
            for i in range(start, min(start + LEAF, len(sets))):
                others = met[(met > i) & (component[met] != component[i])]
                if key[1] != key[2]:
                    others = others[branch[others] != branch[i]]
                bound = np.minimum(points[i], points[others]).sum(1)
                for j in others[100 * bound >= percent * (size[i] + size[others] - bound)]:
                    if component[i] != component[j] and _alike(_overlap(sets[i], sets[j]), size[i], size[j], percent):
                        links.append((own[i], own[j]))
                        component[component == component[j]] = component[i]
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return search


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """Groups of texts linked by an n-gram Jaccard similarity of at least ``percent`` / 100.

    Returns (key, n_shingles, component_id): the size of each text's set, and the
    smallest key reachable over links. A text without words is linked with nothing
    and is its own component. Null keys and repeated rows keep their rows.

    1. Equal sets become one node.
    2. Shingles are hashed into groups. Sets that agree on the whole content of a
       routing group meet in a family; families are connected components, so no
       pair is written for a large group of copies.
    3. In a family, members linked to its centre are done. The others are searched
       in a tree over count vectors: branches of bounded size meet in pairs, so a set
       moves once per branch of its family. A branch has leaves of ``LEAF`` points, cut
       by set size, with a box each. The sum of coordinate minima bounds the overlap,
       first for leaves, then for points. What is left is compared exactly.
    """
    spark = docs.sparkSession
    ship_code(spark)
    similarity = percent / 100
    keyed = docs.select(F.col(key).alias("id"), "text").withColumn("row", F.xxhash64("id", "text"))
    sketched = saved(
        keyed.select("row", "text").mapInPandas(_sketches(words, similarity), "row long, n_shingles int, own long, routes array<long>")
        .withColumn("own", F.when(F.col("n_shingles") > 0, F.col("own"))), "sketches")
    nodes = sketched.where("own is not null").groupBy("own").agg(
        F.min("row").alias("row"), F.first("n_shingles").alias("n"), F.first("routes").alias("routes"))
    routed = nodes.select("own", F.explode("routes").alias("route"))
    # Most routes belong to one set. They are dropped before sets are told apart by them.
    shared = saved(routed.groupBy("route").agg(F.count("*").alias("sets")).where("sets > 1").select("route"), "routes")
    meeting = saved(likely_in(routed, F.col("route"), shared), "meeting")
    lowest = meeting.groupBy("route").agg(F.min("own").alias("low"))
    near = connected_components(meeting.join(lowest, "route").select(F.col("own").alias("a"), F.col("low").alias("b")))
    family = nodes.select("own", "row", "n").join(near.select(F.col("node").alias("own"), F.col("component").alias("family")), "own")
    family = saved(family, "families")
    members = saved(
        likely_in(keyed.select("row", "text"), F.col("row"), family.select("row")).join(family, "row")
        .mapInPandas(_sets(words), "row long, own long, n int, family long, grams binary").drop("row").dropDuplicates(["own"]), "members")

    centres = members.where("own = family").select("family", F.col("own").alias("centre"), F.col("grams").alias("centre_grams"))
    compared = saved(
        members.join(centres, "family").select("family", "own", "n", "centre", "grams", "centre_grams")
        .mapInPandas(_with_centre(percent), "family long, own long, n int, centre long, linked boolean"), "compared")
    branches = F.ceil(F.greatest(F.count("*") / BRANCH, F.sum("n") / BRANCH_SHINGLES)).cast("int")
    unresolved = compared.groupBy("family").agg(branches.alias("branches"), F.bool_and("linked").alias("done")).where("not done")
    searched = saved(compared.join(unresolved, "family").select("own", "family", "branches", (~F.col("linked")).alias("open")), "searched")
    branch, other = F.col("branch"), F.col("other")
    found = (
        likely_in(members.select("own", "grams"), F.col("own"), searched.select("own")).join(searched, "own")
        .withColumn("branch", F.pmod(F.xxhash64("own"), F.col("branches")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("branches") - 1)))
        .select("family", F.least(branch, other).alias("low"), F.greatest(branch, other).alias("high"), "own", "open", "branch", "grams")
        .groupBy("family", "low", "high").applyInPandas(_within_branches(percent), "a long, b long"))
    links = compared.where("linked").select(F.col("own").alias("a"), F.col("centre").alias("b")).union(found)
    groups = connected_components(links)

    known = keyed.select("id", "row").join(sketched.select("row", "n_shingles", "own").distinct(), "row").join(
        groups.select(F.col("node").alias("own"), "component"), "own", "left").withColumn("group", F.coalesce("component", "own"))
    lowest = known.where("group is not null").groupBy("group").agg(F.min("id").alias("lowest"))
    return known.join(lowest, "group", "left").select(
        F.col("id").alias(key), F.col("n_shingles").cast("long"), F.coalesce("lowest", "id").alias("component_id"))


def text_links_job(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share at least 90% of their three-word shingles, as connected groups."""
    return similar_texts(read_table(spark, tables, "documents"), words=3, percent=90)
