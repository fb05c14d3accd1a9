"""Link near-duplicate embeddings with NN-descent."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonara.llm.components import connected_components
from sonara.llm.stages import saved
from sonara.session import ship_code
from sonara.sources.tables import read_table

LIST = 16
PATHS = 4
BLOCK = 256
PLANES = 40
SLICE = 512
AUDIT = 2048
NEAR = 0.05
EDGES = "a long, b long, sim double, outer boolean"


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors that can be compared, scaled to unit length in double precision."""
    for batch in batches:
        ids, units = [], []
        for key, vector in zip(batch["id"], batch["vector"]):
            vector = np.array([np.nan] if vector is None else vector, np.float64)
            size = np.abs(vector).max(initial=0)
            if np.isfinite(size) and size > 0:
                vector = vector / size
                ids.append(key)
                units.append((vector / np.linalg.norm(vector)).tobytes())
        yield pd.DataFrame({"id": pd.array(ids, "int64"), "unit": units})


def _matrix(units) -> np.ndarray:
    return np.stack([np.frombuffer(u, np.float64) for u in units])


def _keys(trees: range):
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Place of each vector in random hyperplane trees: its side of one plane after another.

        Of a large group, each tree takes other ``LIST`` members or so, since more would fill whole blocks.
        """
        for batch in batches:
            if not len(batch):
                continue
            wide = np.array([len(u) // 8 for u in batch["unit"]])
            for width in np.unique(wide):
                alike = batch[wide == width]
                matrix = _matrix(alike["unit"])
                for tree in trees:
                    planes = np.random.default_rng([tree, int(width)]).standard_normal((int(width), PLANES))
                    sides = (matrix @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64)[::-1])
                    drawn = pd.util.hash_array(alike["id"].to_numpy() ^ (tree << 40)) / 2.0**64 * alike["size"].to_numpy() < LIST
                    yield alike.assign(tree=tree, width=int(width), place=sides)[drawn]

    return keys


def _top(rows: pd.DataFrame, floor: float, most: int) -> Iterator[pd.DataFrame]:
    """Each vector's ``most`` best partners outside its group, and as many inside; below ``floor``, only ``PATHS``."""
    matrix, ids, sides = _matrix(rows["unit"]), rows["id"].to_numpy(), rows["side"].to_numpy()
    sims, outside, most = matrix @ matrix.T, sides[:, None] != sides, min(most, len(ids) - 1)
    np.fill_diagonal(sims, -2)
    for outer in (True, False) if len(set(sides)) < len(ids) else (True,):
        if most > 0:
            own = np.where(outside == outer, sims, -2)
            best = np.argpartition(-own, most - 1, axis=1)[:, :most]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(own, best, 1), axis=1), 1)
            sim = np.take_along_axis(own, best, 1)
            row, place = np.nonzero((sim > -2) & ((sim >= floor) | (np.arange(most) < PATHS)))
            yield pd.DataFrame({"a": ids[row], "b": ids[best[row, place]], "sim": sim[row, place], "outer": outer})


def _within_blocks(floor: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while len(held) >= 2 * BLOCK:
                yield from block(held[:BLOCK])
                held = held[BLOCK:]
        if held is not None and len(held):
            yield from block(held)

    def block(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, alike in rows.groupby("width"):
            yield from _top(alike, floor, LIST)

    return compare


def _between_neighbours(floor: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for near in batch["near"]:
                rows = pd.DataFrame(list(near))
                for _, alike in rows.groupby(rows["unit"].map(len)):
                    yield from _top(alike, floor, 4)

    return compare


def _best(edges: DataFrame, floor: float) -> DataFrame:
    """The neighbour lists: each vector's ``LIST`` best distinct partners outside its group, and as many inside."""
    order = Window.partitionBy("a", "outer").orderBy(F.desc("sim"), "b")
    distinct = edges.groupBy("a", "b", "outer").agg(F.max("sim").alias("sim")).withColumn("place", F.row_number().over(order))
    return distinct.where((F.col("place") <= LIST) & ((F.col("sim") >= floor) | (F.col("place") <= PATHS))).select("a", "b", "sim", "outer")


def neighbour_graph(nodes: DataFrame, floor: float, trees: range, known: DataFrame | None = None, rounds: int = 4) -> DataFrame:
    """Neighbour lists (a, b, sim, outer) of ``nodes`` (id, unit, side, size), seeded by trees and refined by NN-descent.

    Vectors sorted by their place in a tree are compared in blocks. Then each
    round compares the neighbours of every vector with one another, and stops
    when fewer than one in a hundred entries is new. ``side`` is the group that a
    vector is known to be in; partners outside it have a list of their own, which
    the group cannot fill.
    """
    vectors = nodes.select("id", "unit", "side", "size")
    placed = vectors.mapInPandas(_keys(trees), "id long, unit binary, side long, size long, tree int, width int, place long")
    seeds = placed.repartitionByRange("tree", "width", "place", "id").sortWithinPartitions("tree", "width", "place", "id")
    seeds = seeds.mapInPandas(_within_blocks(floor), EDGES)
    if known is not None:
        a, b = (nodes.select(F.col("id").alias(end), F.col("side").alias(f"side_{end}")) for end in "ab")
        seeds = seeds.union(known.join(a, "a").join(b, "b").select("a", "b", "sim", (F.col("side_a") != F.col("side_b")).alias("outer")))
    graph = saved(_best(seeds, floor), "graph")
    size = graph.count()
    for _ in range(rounds):
        back = graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "sim", "outer")
        near = graph.union(_best(back, floor)).select("a", "b").distinct().join(vectors.withColumnRenamed("id", "b"), "b")
        gathered = near.groupBy("a").agg(F.collect_list(F.struct(F.col("b").alias("id"), "unit", "side")).alias("near"))
        better = saved(_best(graph.union(gathered.select("near").mapInPandas(_between_neighbours(floor), EDGES)), floor), "graph")
        fresh = better.join(graph, ["a", "b"], "left_anti").count()
        graph = better
        if fresh <= 0.01 * size:
            break
    return graph


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Up to ``SLICE`` vectors of one length in a row."""
    for batch in batches:
        for _, alike in batch.groupby(batch["unit"].map(len)):
            for k in range(0, len(alike), SLICE):
                part = alike[k : k + SLICE]
                yield pd.DataFrame({"ids": [part["id"].tolist()], "sides": [part["side"].tolist()], "units": [b"".join(part["unit"])]})


def _compare_all(threshold: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                a, b = (np.frombuffer(u, np.float64).reshape(len(i), -1) for i, u in ((row.ids, row.units), (row.other_ids, row.other_units)))
                if a.shape[1] == b.shape[1]:
                    ids, other = np.asarray(row.ids), np.asarray(row.other_ids)
                    linked = (a @ b.T >= threshold) & (ids[:, None] != other)
                    outer = linked & (np.asarray(row.sides)[:, None] != np.asarray(row.other_sides))
                    partner = pd.array(other[outer.argmax(1)], "Int64")
                    partner[~outer.any(1)] = pd.NA
                    yield pd.DataFrame({"a": ids, "b": partner, "n": linked.sum(1), "missed": outer.sum(1)})[linked.any(1)]

    return compare


def true_links(queries: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare ``queries`` with all ``nodes``: (a, b, n, missed) for each query and slice of nodes that it links with.

    ``n`` counts the links, ``missed`` those that lead out of the query's group; ``b`` is one of the latter.
    """
    shape = "ids array<long>, sides array<long>, units binary"
    asked, held = (df.select("id", "side", "unit").mapInPandas(_packed, shape) for df in (queries, nodes))
    held = held.select(*[F.col(c).alias(f"other_{c}") for c in held.columns]).repartition(nodes.count() // (4 * SLICE) + 1)
    return held.crossJoin(F.broadcast(asked) if queries is not nodes else asked).mapInPandas(_compare_all(threshold), "a long, b long, n long, missed long")


def _drawn(ids: DataFrame) -> DataFrame:
    """About ``AUDIT`` of the ids, or all if there are no more."""
    return ids.where(F.pmod(F.xxhash64("id"), F.lit(max(1, ids.count()))) < AUDIT)


def audited_recall(nodes: DataFrame, threshold: float, graph: DataFrame | None = None) -> float:
    """Mean share of a vector's true links that lie within its group, every linked vector counting alike.

    A sample of fixed size is compared with all vectors. With a ``graph``, so is one of the vectors
    that have a neighbour near the threshold, where links are most easily missed.
    """
    drawn = _drawn(nodes.select("id"))
    if graph is not None:
        near = F.abs(F.col("sim") - threshold) <= NEAR
        drawn = drawn.union(_drawn(graph.where(near).select(F.col("a").alias("id")).distinct()))
    sample = nodes.join(F.broadcast(drawn), "id", "left_semi")
    own = true_links(sample, nodes, threshold).groupBy("a").agg((1 - F.sum("missed") / F.sum("n")).alias("recall"))
    return own.agg(F.coalesce(F.avg("recall"), F.lit(1.0))).first()[0]


def _grouped(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``nodes`` with the group of each (``side``, its smallest member) and that group's number of nodes."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    known = groups.join(sizes, "component").select(F.col("node").alias("id"), F.col("component").alias("side"), "size")
    joined = nodes.select("id", "unit", "copies").join(known, "id", "left")
    return saved(joined.withColumn("side", F.coalesce("side", "id")).withColumn("size", F.coalesce("size", F.lit(1)).cast("long")), "nodes")


def linked_groups(nodes: DataFrame, threshold: float, recall: float, trees: int) -> DataFrame:
    """``nodes`` (id, unit, copies) with the group that their links join them to.

    A neighbour list full of links may have left some out. So the search goes on
    outside the groups found, until no list is full of links and the audit finds
    ``recall``. After three searches that fail the audit, each with twice the
    trees, all vectors are compared until no link leads out of a group.
    """
    floor = 2 * threshold**2 - 1
    known = nodes.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    grouped, graph, first, count = _grouped(nodes, known), None, 0, trees

    def joined(links: DataFrame) -> DataFrame:
        return saved(connected_components(links.select("a", "b").union(known.select("node", "component"))), "groups")

    while count < trees << 3:
        graph = neighbour_graph(grouped, floor, range(first, first + count), graph)
        first += count
        links = graph.where(F.col("sim") >= threshold)
        full = links.where("outer").groupBy("a").count().where(F.col("count") >= LIST)
        known = joined(links)
        grouped = _grouped(nodes, known)
        if full.isEmpty():
            if audited_recall(grouped, threshold, graph) >= recall:
                return grouped
            count *= 2
    while True:
        missed = saved(true_links(grouped, grouped, threshold).where("b is not null"), "missed")
        if missed.isEmpty():
            return grouped
        known = joined(missed)
        grouped = _grouped(nodes, known)


def _slice(key, rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"component": [key[0]], "ids": [rows["id"].tolist()], "copies": [rows["copies"].tolist()], "units": [b"".join(rows["unit"])]})


def _count_links(threshold: float):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                a, b = (np.frombuffer(u, np.float64).reshape(len(i), -1) for i, u in ((row.ids, row.units), (row.other_ids, row.other_units)))
                same = np.asarray(row.ids)[:, None] == np.asarray(row.other_ids)
                linked = (a @ b.T >= threshold) | same
                yield pd.DataFrame({"id": row.ids, "n": linked @ np.asarray(row.other_copies) - same.sum(1)})
                inner = np.asarray(row.other_core, bool)
                yield pd.DataFrame({"id": np.asarray(row.other_ids)[inner], "n": (np.asarray(row.copies) @ linked)[inner]})

    return count


def link_counts(nodes: DataFrame, threshold: float) -> DataFrame:
    """Number of links of each vector inside its group, copies included: (id, n_links).

    Neighbour lists are widened to the whole group. Vectors within half the threshold
    angle of the group's centre all link with one another, which needs no
    comparison; only the others are compared, in blocks of ``SLICE`` vectors.
    """
    alone = nodes.where("size = 1").select("id", (F.col("copies") - 1).alias("n"))
    members = nodes.where("size > 1").select("id", "unit", "copies", F.col("side").alias("component"))
    centres = members.where("id = component").select("component", F.col("unit").alias("centre"))
    half = math.cos(math.acos(threshold) / 2) + 1e-12

    def with_centre(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                close = [float(np.frombuffer(u, np.float64) @ np.frombuffer(c, np.float64)) >= half for u, c in zip(batch["unit"], batch["centre"])]
                yield batch[["component", "id", "unit", "copies"]].assign(core=close)

    placed = saved(members.join(centres, "component").mapInPandas(with_centre, "component long, id long, unit binary, copies long, core boolean"), "members")
    core = placed.where("core").groupBy("component").agg(F.sum("copies").alias("n"))
    inner = placed.where("core").select("component", "id").join(core, "component").select("id", (F.col("n") - 1).alias("n"))
    loose = placed.where("not core").groupBy("component").agg(F.count("*").alias("outer"))
    sizes = loose.join(placed.groupBy("component").agg(F.count("*").alias("all")), "component")
    cut = placed.join(sizes, "component").withColumn("slice", F.pmod(F.xxhash64("id"), F.ceil(F.col("all") / SLICE)))
    slices = saved(
        cut.groupBy("component", "slice", "core").applyInPandas(
            lambda key, rows: _slice(key, rows).assign(core=[[bool(key[2])] * len(rows)]),
            "component long, ids array<long>, copies array<long>, units binary, core array<boolean>"), "slices")
    other = slices.select("component", *[F.col(c).alias(f"other_{c}") for c in ("ids", "copies", "units", "core")])
    compared = slices.where("not core[0]").drop("core").join(other, "component").drop("component").mapInPandas(_count_links(threshold), "id long, n long")
    return alone.union(inner).union(compared).groupBy("id").agg(F.sum("n").alias("n_links"))


def linked_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.98, trees: int = 6, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per vector: its number of links, its group (smallest linked ``key``), and whether it is kept.

    Two vectors link when their cosine is at least ``threshold``. Equal vectors are
    searched as one. The graph also holds partners within twice that angle, since
    two links of one vector are no further apart, and the few nearest beyond. If an
    audit against all vectors finds less than ``recall`` of a vector's links, more
    trees are added. Null and zero vectors, and those with null or
    non-finite parts, link with nothing; so do vectors of different lengths.
    """
    ship_code(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(column).alias("vector"))
    units = saved(rows.where("id is not null").mapInPandas(_unit, "id long, unit binary"), "units")
    nodes = saved(units.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    grouped = linked_groups(nodes, threshold, recall, trees)
    found = grouped.join(link_counts(grouped, threshold), "id").select("unit", "side", "n_links")
    found = units.join(found, "unit").select("id", "side", "n_links")
    return (
        rows.select("id").join(found, "id", "left")
        .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("side", "id").alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )


def embedding_links_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return linked_vectors(read_table(spark, tables, "embeddings"))
