"""k-means++ seeding, Lloyd iterations, restarts, silhouette and cluster profiles.

Every pass over the points runs on the executors: each partition assigns its
points and returns per-cluster sums and counts, which are then added up. Only
these sums reach the driver, so an iteration is one read of the points, whatever the
catalog size. All restarts, and all K of a sweep, advance together in the same pass.

A run can need hundreds of iterations, but soon its centres move little, and only points
near a border between clusters can change sides. A pass therefore also sets a bounded number of
these points apart when few runs are left. The run goes on with them, and with the sums of all others, until its
centres have moved so far that another point could change sides. Then comes the next pass.
The points are kept as arrays in an RDD: a pass is one plain job, without a query to plan.

Semantics follow the classic loop: labels come from the centres an iteration
starts with; the iteration updates the centres (an empty cluster keeps its
centre) and stops once the Frobenius norm of the change is below ``tol`` or
after ``max_iter`` iterations. The reported inertia pairs the last labels with
the updated centres.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonara.session import ship_code

MAX_ITER = 300
TOL = 1e-4
N_INIT = 10
RANDOM_STATE = 42
SILHOUETTE_SAMPLE = 500
_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)


@dataclass
class LloydResult:
    """Outcome of one Lloyd run: the centres its last labels came from and the final centres."""

    label_centres: np.ndarray
    centres: np.ndarray
    iterations: int
    converged: bool = False


def _matrix(series: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def _sq_dists(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """n x K squared distances, each summed in position order."""
    total = np.zeros((len(x), len(centres)))
    for mine, theirs in zip(x.T, centres.T):
        total += (mine[:, None] - theirs) ** 2
    return total


def _to_centre(x: np.ndarray, centres: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Squared distance of each row to the centre it belongs to, summed in position order."""
    total = np.zeros(len(x))
    for mine, theirs in zip(x.T, centres.T):
        total += (mine - theirs[labels]) ** 2
    return total


def _nearest(x: np.ndarray, runs: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every set of centres: the index of each row's nearest one, and how much further away all others are at least.

    The lower index wins ties. One matrix product gives all distances up to rounding.
    Rows whose best centres are too close to call are measured again exactly.
    """
    every, rows = np.concatenate(runs), np.arange(len(x))
    size = (x * x).sum(1)
    rough = size[:, None] + (every * every).sum(1) - 2 * x @ every.T
    start = 0
    for centres in runs:
        part = rough[:, start : start + len(centres)]
        start += len(centres)
        label = part.argmin(axis=1)
        best = part[rows, label]
        part[rows, label] = np.inf
        second = part.min(axis=1)
        margin = 1e-10 * (1 + size + np.abs(centres).max(initial=0) ** 2 * centres.shape[1])
        close = np.flatnonzero(second <= best + margin)
        if len(close):
            label[close] = _sq_dists(x[close], centres).argmin(axis=1)
        yield label, np.sqrt(np.maximum(second - margin, 0)) - np.sqrt(np.maximum(best, 0) + margin)


def nearest_centres(x: np.ndarray, runs: list[np.ndarray]) -> list[np.ndarray]:
    """Index of each row's nearest centre, for every set of centres; the lower index wins ties."""
    return [label for label, _lead in _nearest(x, runs)]


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finalizer on uint64 arrays (a well-mixed seeded hash)."""
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK64
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK64
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK64
        return z ^ (z >> np.uint64(31))


def _uniform(seed: int, draw: int, ids: np.ndarray) -> np.ndarray:
    """Uniform (0, 1) values fixed by (seed, draw, id)."""
    with np.errstate(over="ignore"):
        base = _mix64(np.array([seed * 1_000_003 + draw], dtype=np.uint64))[0]
        h = _mix64(ids.astype(np.uint64) ^ base)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(2**53)


# ------------------------------------------------------------------ packed points

BLOCK_ROWS = 4096
# Points of a task: below this, starting the task would take longer than its work.
TASK_ROWS = 4 * BLOCK_ROWS
# Points of a task at most (about 250 MB), however many there are.
LARGEST_TASK_ROWS = 1 << 19
# Numbers that all tasks of a pass may send to the driver as they are (8 MB). More are added up on the executors first.
DIRECT_SUMS = 1 << 20
# Points near a border that a run sets apart in a pass (at most 32 MB).
BORDER_ROWS = 1 << 16
# With more runs than this, moving the points of all borders takes longer than the passes it saves.
BORDER_RUNS = 6


def pack_points(points: DataFrame, column: str = "fused", block_rows: int = BLOCK_ROWS, task_rows: int | None = None) -> DataFrame:
    """Points packed into blocks of about ``block_rows`` per row, in few tasks (no shuffle).

    Iterative passes then hand NumPy a few large row-major arrays instead of
    one small array per point, which removes per-point conversion cost. Small
    partitions are read together until a task has about ``task_rows`` points, as every pass pays
    for each of its tasks and each reports to the driver. Two tasks a core are enough for any catalog.
    """
    count, enough = points.count(), 2 * points.sparkSession.sparkContext.defaultParallelism
    tasks = min(-(-count // (task_rows or TASK_ROWS)), max(enough, -(-count // LARGEST_TASK_ROWS)))
    return _packed(points.select("id", column).coalesce(max(1, tasks)), column, block_rows)


def _packed(points: DataFrame, column: str = "fused", block_rows: int = BLOCK_ROWS) -> DataFrame:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, rows, held = [], [], 0

        def flush():
            x = np.vstack(rows)
            return pd.DataFrame({"ids": [np.concatenate(ids)], "x": [x.tobytes()], "n": [len(x)]})

        for pdf in batches:
            if pdf.empty:
                continue
            ids.append(pdf["id"].to_numpy(dtype=np.int64))
            rows.append(_matrix(pdf[column]))
            held += len(pdf)
            if held >= block_rows:
                yield flush()
                ids, rows, held = [], [], 0
        if held:
            yield flush()

    ship_code(points.sparkSession)
    return points.select("id", column).mapInPandas(pack, "ids array<long>, x binary, n int")


def _blocks(points: DataFrame | RDD) -> RDD:
    """(ids, x) arrays of some thousand points each, from a table of points, packed or not."""
    if isinstance(points, RDD):
        return points
    packed = points if "x" in points.columns else _packed(points)
    return packed.select("ids", "x", "n").rdd.map(
        lambda row: (np.array(row[0], dtype=np.int64), np.frombuffer(row[1], dtype=np.float64).reshape(row[2], -1)))


def _kept_blocks(points: DataFrame) -> RDD:
    """The blocks of all points, kept for many passes."""
    return _blocks(pack_points(points, task_rows=BLOCK_ROWS)).persist(StorageLevel.MEMORY_AND_DISK)


# ------------------------------------------------------------------ passes

def lloyd_pass(points: DataFrame | RDD, runs: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """One assignment pass for many runs: per run, the size and the coordinate sums of each cluster.

    The points are read once, whatever their number. Each partition returns the
    sums of all runs as one array. The driver adds up few or short arrays, which
    saves a shuffle in every pass; the executors add up the others.
    """
    centres = [np.asarray(c, dtype=np.float64) for c in runs.values()]
    first = np.cumsum([0, *map(len, centres)])
    width = centres[0].shape[1]

    def step(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = np.zeros((first[-1], width + 1))
        for _ids, x in blocks:
            member = np.zeros((len(x), first[-1]))
            for start, labels in zip(first, nearest_centres(x, centres)):
                member[np.arange(len(x)), start + labels] = 1
            total += member.T @ np.column_stack([x, np.ones(len(x))])
        yield total

    partial = _blocks(points).mapPartitions(step)
    if partial.getNumPartitions() * first[-1] * (width + 1) <= DIRECT_SUMS:
        total = sum(partial.collect(), np.zeros((first[-1], width + 1)))
    else:
        total = partial.treeReduce(np.add)
    parts = np.split(total, first[1:-1])
    return {run: (part[:, width].astype(np.int64), part[:, :width]) for run, part in zip(runs, parts)}


def moved_centres(old: np.ndarray, sizes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The mean of each cluster; an empty one keeps its centre."""
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], old)


def lloyd(points: DataFrame | RDD, starts: dict[int, np.ndarray], max_iter: int = MAX_ITER, tol: float = TOL,
          width: int = 64) -> dict[int, LloydResult]:
    """Lloyd iterations for several runs at once; converged runs drop out of later passes."""
    owned = not isinstance(points, RDD)
    if owned:
        points = _kept_blocks(points)
    try:
        return _lloyd_runs(points, starts, max_iter, tol)
    finally:
        if owned:
            points.unpersist()


class Border(NamedTuple):
    """Points of a run that may soon change sides, and the size and coordinate sums of each cluster without them.

    The other points stay where they are while no centre has moved by ``reach``.
    """

    x: np.ndarray
    lead: np.ndarray
    labels: np.ndarray
    sums: np.ndarray
    reach: float = np.inf

    def add(self, x: np.ndarray, lead: np.ndarray, labels: np.ndarray, rows: int) -> Border:
        """With more points, of which at most ``rows`` stay apart: those with the least lead of their centre."""
        x, lead, labels = np.concatenate([self.x, x]), np.concatenate([self.lead, lead]), np.concatenate([self.labels, labels])
        if len(x) <= rows:
            return Border(x, lead, labels, self.sums, self.reach)
        order = np.argpartition(lead, rows)
        near, settled = order[:rows], order[rows:]
        sums = self.sums + _cluster_sums(x[settled], labels[settled], len(self.sums))
        return Border(x[near], lead[near], labels[near], sums, min(self.reach, lead[order[rows]] / 2))


def _cluster_sums(x: np.ndarray, labels: np.ndarray, clusters: int) -> np.ndarray:
    """Coordinate sums and, in the last column, size of each cluster."""
    member = np.zeros((len(x), clusters))
    member[np.arange(len(x)), labels] = 1
    return np.column_stack([member.T @ x, member.sum(0)])


def _go_on(start: np.ndarray, border: Border, max_iter: int, tol: float) -> LloydResult:
    """Iterations from ``start`` for as long as only points of the border can change sides; at least one."""
    centres = start
    for done in range(1, max_iter + 1):
        (labels,) = nearest_centres(border.x, [centres])
        sums = border.sums + _cluster_sums(border.x, labels, len(centres))
        moved = moved_centres(centres, sums[:, -1], sums[:, :-1])
        result = LloydResult(centres, moved, done, bool(np.linalg.norm(moved - centres) < tol))
        if result.converged or np.linalg.norm(moved - start, axis=1).max() >= border.reach:
            break
        centres = moved
    return result


def _advance(points: RDD, runs: dict[int, LloydResult], max_iter: int, tol: float) -> dict[int, LloydResult]:
    """Every run some iterations further, with one pass over the points."""
    starts, so_far = [run.centres for run in runs.values()], [run.iterations for run in runs.values()]
    rows = max(1, BORDER_ROWS // points.getNumPartitions())

    def split(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, Border]]:
        borders: list[Border] = []
        for _ids, x in blocks:
            borders = borders or [Border(x[:0], np.zeros(0), np.zeros(0, np.int64), np.zeros((len(c), x.shape[1] + 1))) for c in starts]
            borders = [border.add(x, lead, labels, rows) for border, (labels, lead) in zip(borders, _nearest(x, starts))]
        yield from enumerate(borders)

    def go_on(parts: Iterator[tuple[int, Border]]) -> Iterator[tuple[int, LloydResult]]:
        run, borders = None, []
        for run, border in parts:
            borders.append(border)
        if borders:
            x, lead, labels = (np.concatenate(column) for column in list(zip(*borders))[:3])
            whole = Border(x, lead, labels, sum(b.sums for b in borders), min(b.reach for b in borders))
            yield run, _go_on(starts[run], whole, max_iter - so_far[run], tol)

    found = dict(points.mapPartitions(split).partitionBy(len(runs), int).mapPartitions(go_on).collect())
    return {
        run: LloydResult(found[i].label_centres, found[i].centres, so_far[i] + found[i].iterations, found[i].converged)
        for i, run in enumerate(runs)}


def _step(points: RDD, runs: dict[int, LloydResult], tol: float) -> dict[int, LloydResult]:
    """Every run one iteration further, with one pass over the points."""
    found = {}
    for r, stats in lloyd_pass(points, {r: run.centres for r, run in runs.items()}).items():
        old = runs[r].centres
        new = moved_centres(old, *stats)
        found[r] = LloydResult(old, new, runs[r].iterations + 1, bool(np.linalg.norm(new - old) < tol))
    return found


def _lloyd_runs(points: RDD, starts: dict[int, np.ndarray], max_iter: int, tol: float) -> dict[int, LloydResult]:
    fixed = {r: np.asarray(c, dtype=np.float64) for r, c in starts.items()}
    # Without any iteration, labels come from the start and the centres stay.
    results = {r: LloydResult(c, c, 0) for r, c in fixed.items()}
    while active := {r: run for r, run in results.items() if not run.converged and run.iterations < max_iter}:
        few = len(active) <= BORDER_RUNS
        results.update(_advance(points, active, max_iter, tol) if few else _step(points, active, tol))
    return results


def inertias(points: DataFrame | RDD, results: dict[int, LloydResult]) -> dict[int, float]:
    """Inertia of each run: last labels paired with the updated centres."""
    payload = {r: (res.label_centres, res.centres) for r, res in results.items()}

    def step(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = np.zeros(len(payload))
        for _ids, x in blocks:
            labels = nearest_centres(x, [before for before, _ in payload.values()])
            total += [_to_centre(x, after, label).sum() for (_, after), label in zip(payload.values(), labels)]
        yield total

    total = sum(_blocks(points).mapPartitions(step).collect(), np.zeros(len(payload)))
    return dict(zip(payload, total.tolist()))


def labels_of(points: DataFrame, result: LloydResult) -> DataFrame:
    """(id, cluster, d2) of one run: last labels and squared distance to the updated centre."""
    lab_c, fin_c = result.label_centres, result.centres

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            x = _matrix(pdf["fused"])
            (labels,) = nearest_centres(x, [lab_c])
            d2 = _to_centre(x, fin_c, labels)
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "cluster": labels.astype(np.int32), "d2": d2})

    ship_code(points.sparkSession)
    return points.select("id", "fused").mapInPandas(step, "id long, cluster int, d2 double")


def kmeans_pp(points: DataFrame | RDD, n_clusters: int, seeds: Sequence[int],
              width: int = 64) -> tuple[dict[int, np.ndarray], dict[int, list[int]]]:
    """k-means++ starting centres for one run per seed (all runs share each pass).

    Draw 0 is uniform. Each later draw picks a point with probability
    proportional to its squared distance to the nearest chosen centre, using
    exponential keys ``-log(u) / d2`` (the minimum key wins); if every distance
    is 0 the draw is uniform. One pass per draw; partitions send only their best
    candidate per run.
    """
    owned = not isinstance(points, RDD)
    blocks = _kept_blocks(points) if owned else points
    try:
        return _kmeans_pp_draws(blocks, n_clusters, seeds, width)
    finally:
        if owned:
            blocks.unpersist()


def _kmeans_pp_draws(points: RDD, n_clusters: int, seeds: Sequence[int], width: int) -> tuple[dict[int, np.ndarray], dict[int, list[int]]]:
    chosen: dict[int, list[np.ndarray]] = {s: [] for s in seeds}
    chosen_ids: dict[int, list[int]] = {s: [] for s in seeds}
    for draw in range(n_clusters):
        state = {s: (np.vstack(chosen[s]) if chosen[s] else np.zeros((0, width))) for s in seeds}

        def step(blocks: Iterator[tuple[np.ndarray, np.ndarray]], draw=draw, state=state):
            """Per run: the sum of all squared distances, and the best candidates (key, id, point) of a uniform and of a weighted draw."""
            best = {s: [0.0, None, None] for s in state}
            for ids, x in blocks:
                for s, cents in state.items():
                    ukey = -np.log(_uniform(s, draw, ids))
                    wkey = np.full(len(ids), np.inf)
                    if len(cents):
                        d2 = _sq_dists(x, cents).min(axis=1)
                        np.divide(ukey, d2, out=wkey, where=d2 > 0)
                        best[s][0] += float(d2.sum())
                    for place, key in ((1, ukey), (2, wkey)):
                        i = int(np.argmin(key))
                        best[s][place] = _lower(best[s][place], (float(key[i]), int(ids[i]), x[i]))
            yield best

        parts = points.mapPartitions(step).collect()
        for s in seeds:
            total = sum(part[s][0] for part in parts)
            place = 2 if draw > 0 and total > 0 else 1
            _key, found, point = reduce(_lower, [part[s][place] for part in parts])
            chosen[s].append(point)
            chosen_ids[s].append(found)
    return {s: np.vstack(chosen[s]) for s in seeds}, chosen_ids


def _lower(a: tuple | None, b: tuple | None) -> tuple | None:
    """The candidate with the lower key, ties by id; None stands for no candidate."""
    return min((c for c in (a, b) if c is not None), key=lambda c: c[:2], default=None)


@dataclass
class FitResult:
    run: int
    result: LloydResult
    inertia: float
    inertias: dict[int, float]
    runs: dict[int, LloydResult] | None = None  # every restart's run, keyed by its seed


def vector_width(points: DataFrame, column: str = "fused") -> int:
    row = points.select(F.max(F.size(column)).alias("w")).first()
    return int(row["w"]) if row and row["w"] is not None else 0


def fit(points: DataFrame, n_clusters: int = 8, n_init: int = N_INIT, max_iter: int = MAX_ITER,
        tol: float = TOL, random_state: int = RANDOM_STATE, width: int | None = None,
        warm: dict[int, LloydResult] | None = None) -> FitResult:
    """Restarts with seeds random_state + i; the lowest inertia wins (the first on ties).

    ``warm`` may hold runs of some of these seeds with the same K and tolerance
    (from a sweep with a lower iteration cap). Seeding does not depend on the
    cap, so a converged run is reused as it is and a capped one continues from
    its centres: the result equals fitting from scratch.
    """
    width = width or vector_width(points)
    seeds = [random_state + i for i in range(n_init)]
    warm = {s: r for s, r in (warm or {}).items() if s in seeds and len(r.centres) == n_clusters}
    packed = _kept_blocks(points)
    try:
        fresh = [s for s in seeds if s not in warm]
        results = {s: r for s, r in warm.items() if r.converged or r.iterations >= max_iter}
        if fresh:
            starts, _ids = kmeans_pp(packed, n_clusters, fresh, width)
            results.update(lloyd(packed, starts, max_iter, tol, width))
        resume = {s: r for s, r in warm.items() if s not in results}
        for done in sorted({r.iterations for r in resume.values()}):
            group = {s: r.centres for s, r in resume.items() if r.iterations == done}
            # Continuing from the centres follows the same path a fresh run would take.
            for s, r in lloyd(packed, group, max_iter - done, tol, width).items():
                results[s] = LloydResult(r.label_centres, r.centres, done + r.iterations, r.converged)
        ins = inertias(packed, results)
    finally:
        packed.unpersist()
    best = min(seeds, key=lambda s: (ins[s], seeds.index(s)))
    return FitResult(best, results[best], ins[best], ins, results)


def sweep(points: DataFrame, ks: Sequence[int], n_init: int = 3, max_iter: int = 150, tol: float = TOL,
          random_state: int = RANDOM_STATE, width: int | None = None, spare: int = 0) -> dict[int, FitResult]:
    """Fit every K of a sweep together: seeding once for the largest K and taking prefixes
    (draws do not depend on K), then advancing all (K, restart) runs in shared passes.

    ``spare`` extra restarts per K are run in the same passes for a later
    ``fit`` with more restarts; the sweep's results use the first ``n_init`` only.
    """
    width = width or vector_width(points)
    seeds = [random_state + i for i in range(n_init + spare)]
    packed = _kept_blocks(points)
    try:
        return _sweep_runs(packed, ks, seeds, n_init, max_iter, tol, width)
    finally:
        packed.unpersist()


def _sweep_runs(points: RDD, ks: Sequence[int], seeds: list[int], n_init: int, max_iter: int, tol: float,
                width: int) -> dict[int, FitResult]:
    starts_max, _ids = kmeans_pp(points, max(ks), seeds, width)
    starts, keyed = {}, {}
    for k in ks:
        for i, s in enumerate(seeds):
            run = k * 1000 + i
            starts[run] = starts_max[s][:k]
            keyed[run] = (k, i)
    results = lloyd(points, starts, max_iter, tol, width)
    ins = inertias(points, results)
    out = {}
    for k in ks:
        runs = [k * 1000 + i for i in range(n_init)]
        best = min(runs, key=lambda r: (ins[r], r))
        # Spare restarts (beyond n_init) ride along in the same passes for a later fit of
        # this K; they never take part in the sweep's own choice.
        by_seed = {s: results[k * 1000 + i] for i, s in enumerate(seeds)}
        out[k] = FitResult(best, results[best], ins[best], {r: ins[r] for r in runs}, by_seed)
    return out


# ------------------------------------------------------------------ expressions

def predict(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """(id, cluster, d2): each point's nearest centre; the lower index wins ties.

    Vectorised per Arrow batch: K x width distances summed in position order.
    """
    fixed = np.asarray(centres, dtype=np.float64)
    return labels_of(points, LloydResult(fixed, fixed, 0))


def update(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """(cluster, centre, size): the mean of the points nearest to each centre; an empty cluster keeps its old centre."""
    sizes, sums = lloyd_pass(points, {0: centres})[0]
    rows = [(i, c, int(n)) for i, (c, n) in enumerate(zip(moved_centres(centres, sizes, sums).tolist(), sizes))]
    return points.sparkSession.createDataFrame(rows, "cluster int, centre array<double>, size long")


def centres_frame(spark, centres: np.ndarray) -> DataFrame:
    return spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>")


# ------------------------------------------------------------------ silhouette

def silhouette_sample(points: DataFrame, size: int = SILHOUETTE_SAMPLE, seed: int = RANDOM_STATE) -> DataFrame:
    """size rows drawn uniformly without replacement (a seeded top-n, bounded by size)."""
    from sonara.operators import ordering

    return points.orderBy(ordering.seeded_hash(seed, "silhouette", "id"), "id").limit(int(size))


def silhouette_scores(sample: DataFrame, label_centres: dict[int, np.ndarray]) -> DataFrame:
    """Mean silhouette per run over a bounded sample, with plain Euclidean distances.

    The sample (at most a few hundred rows) is shipped to every task; the rows
    whose score a task computes are split over tasks. Labels are the nearest of
    each run's label centres. s = (b - a) / max(a, b); 0 for a singleton
    cluster, a lone sampled cluster or a zero divisor.
    """
    rows = sample.select("id", "fused").collect()
    if not rows:
        return sample.sparkSession.createDataFrame([], "run int, silhouette double")
    ids = np.array([r["id"] for r in rows], dtype=np.int64)
    x_all = np.vstack([np.asarray(r["fused"], dtype=np.float64) for r in rows])
    labels_all = {r: np.argmin(_sq_dists(x_all, c), axis=1) for r, c in label_centres.items()}
    bc = sample.sparkSession.sparkContext.broadcast((ids, x_all, labels_all))

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s_ids, xs, labs = bc.value
        index = {int(v): i for i, v in enumerate(s_ids)}
        for pdf in batches:
            if pdf.empty:
                continue
            pos = np.array([index[int(v)] for v in pdf["id"].to_numpy()])
            rows = np.arange(len(pos))
            distances = np.sqrt(np.maximum(_sq_dists(xs[pos], xs), 0.0))
            distances[rows, pos] = 0.0
            for run, labels in labs.items():
                member = np.eye(labels.max() + 1)[labels]  # sample x cluster, one 1 a row
                sizes, own = member.sum(0), labels[pos]
                totals = distances @ member
                means = np.where(sizes > 0, totals / np.maximum(sizes, 1), np.inf)
                means[rows, own] = np.inf
                within, nearest = totals[rows, own] / np.maximum(sizes[own] - 1, 1), means.min(1)
                widest = np.maximum(within, nearest)
                defined = (sizes[own] > 1) & np.isfinite(nearest) & (widest > 0)
                s = np.divide(nearest - within, widest, out=np.zeros(len(pos)), where=defined)
                yield pd.DataFrame({"run": run, "s": s})

    ship_code(sample.sparkSession)
    scores = sample.select("id").mapInPandas(step, "run int, s double")
    return scores.groupBy("run").agg(F.avg("s").alias("silhouette"))


# ------------------------------------------------------------------ profiles

def cluster_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def cluster_category_mix(labels: DataFrame, master: DataFrame, category: str = "playlist_genre") -> DataFrame:
    """Each category's count and share of a cluster's rows with a known category."""
    known = labels.select("id", "cluster").join(master.select("id", category), "id").where(F.col(category).isNotNull())
    counts = known.groupBy("cluster", category).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("cluster")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def cluster_top_categories(mix: DataFrame, n: int = 4, category: str = "playlist_genre") -> DataFrame:
    """Up to n most common categories per cluster, ties by category in binary order."""
    w = Window.partitionBy("cluster").orderBy(F.col("count").desc(), F.col(category).cast("binary"))
    ranked = mix.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("cluster", "rank", category, "share")


def cluster_description(top: DataFrame, clusters: DataFrame, category: str = "playlist_genre") -> DataFrame:
    """Caption per cluster: 1-based number and 'GENRE NN% · ...' in rank order."""
    rounded = F.round(F.col("share") * 100, 0).cast("long")  # halves away from zero
    parts = top.select("cluster", "rank", F.concat(F.upper(category), F.lit(" "), rounded.cast("string"), F.lit("%")).alias("part"))
    joined = parts.groupBy("cluster").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "part"))), lambda s: s["part"]), " · ").alias("summary"))
    return clusters.select("cluster").distinct().join(joined, "cluster", "left").select(
        "cluster", (F.col("cluster") + 1).cast("int").alias("playlist"), F.coalesce("summary", F.lit("")).alias("summary"))


def cluster_preview(labels: DataFrame, master: DataFrame, n: int = 10) -> DataFrame:
    """First n members of each cluster by id (table order), with names and genre.

    A per-cluster top-n: the window keeps only n rows per cluster in memory.
    """
    w = Window.partitionBy("cluster").orderBy("id")
    ranked = labels.select("id", "cluster").withColumn("position", F.row_number().over(w).cast("int")).where(
        F.col("position") <= n)
    return ranked.join(master.select("id", "track_name", "track_artist", "playlist_genre"), "id").select(
        "cluster", "position", "id", "track_name", "track_artist", "playlist_genre")
