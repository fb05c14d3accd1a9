"""Seeded randomness and dense orderings that stay distributed.

A dense position (0, 1, 2, ...) over a whole table is the classic single-task
trap: an unpartitioned window sorts everything in one task. Here rows are first
spread over buckets that follow the order, each bucket is numbered by its own
window, and the small table of bucket sizes turns into offsets. Buckets come
from a uniform hash (random orders) or from approximate quantiles (value
orders), so no bucket holds a large share of the rows, even when one group or
one key does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonara.session import materialize

HASH_BITS = 52
HASH_SCALE = float(2**HASH_BITS)
DEFAULT_BUCKETS = 1024


def seeded_hash(seed: int, purpose: str, *cols) -> Column:
    """A 52-bit unsigned hash of (seed, purpose, cols): the same on every run."""
    parts = [F.lit(int(seed)), F.lit(purpose)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - HASH_BITS)


def seeded_uniform(seed: int, purpose: str, *cols) -> Column:
    """A uniform draw in (0, 1) fixed by (seed, purpose, cols)."""
    return (seeded_hash(seed, purpose, *cols).cast("double") + F.lit(0.5)) / F.lit(HASH_SCALE)


def seeded_index(n: Column, seed: int, purpose: str, *cols) -> Column:
    """A uniform integer in [0, n) fixed by (seed, purpose, cols)."""
    return F.least(F.floor(seeded_uniform(seed, purpose, *cols) * n), n - 1).cast("long")


def _offsets(counts: list[tuple[int, int]]) -> dict[int, int]:
    offsets, running = {}, 0
    for bucket, n in sorted(counts):
        offsets[bucket] = running
        running += n
    return offsets


def positions_in_buckets(df: DataFrame, bucket: Column, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Dense 0-based positions over the whole table in the order (bucket, order...).

    ``bucket`` must be a small non-negative integer that does not decrease along
    the order. Bucket sizes (one row per bucket) are collected; each bucket is
    numbered by its own window partition.
    """
    tagged = df.withColumn("_bucket", bucket.cast("long"))
    counts = [(r["_bucket"], r["n"]) for r in tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()]
    offsets = _offsets(counts)
    if offsets:
        offset_map = F.create_map(*[x for b, o in offsets.items() for x in (F.lit(b), F.lit(o).cast("long"))])
        offset = F.element_at(offset_map, F.col("_bucket"))
    else:
        offset = F.lit(0).cast("long")
    w = Window.partitionBy("_bucket").orderBy(*order)
    return tagged.withColumn(name, offset + F.row_number().over(w) - 1).drop("_bucket")


def sorted_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Dense 0-based positions over the whole table in the given order, which must have no ties.

    Spark sorts by ranges, so no task holds more than its range. Numbers inside a range
    are then shifted by the sizes of the ranges before it (one row per range).
    """
    ranged = materialize(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)  # the upper bits of the id count partitions, the lower 33 rows
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect()
    starts = df.sparkSession.createDataFrame(list(_offsets([tuple(r) for r in sizes]).items()), "_part long, _start long")
    local = F.col("_row") - F.shiftleft("_part", 33)
    return ranged.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        name, F.col("_start") + local).drop("_part", "_start", "_row")


def random_positions(df: DataFrame, key: str, seed: int, purpose: str = "shuffle",
                     buckets: int = DEFAULT_BUCKETS, name: str = "position") -> DataFrame:
    """A seeded uniform random permutation: dense positions 0..n-1 over unique ``key``.

    Rows are ordered by a seeded hash of the key (ties by the key itself), which
    is a uniformly random order; hash buckets keep every window small.
    """
    h = seeded_hash(seed, purpose, key)
    bits = max(1, (buckets - 1).bit_length())
    hashed = df.withColumn("_h", h)
    out = positions_in_buckets(hashed, F.shiftright(F.col("_h"), HASH_BITS - bits), [F.col("_h"), F.col(key)], name)
    return out.drop("_h")


def ordinals_within_groups(df: DataFrame, group_cols: Sequence[str], key: str, seed: int,
                           purpose: str = "ordinal", spread: int = 64, name: str = "ordinal") -> DataFrame:
    """Dense 0-based ordinals of the rows of each group, in a seeded random order.

    Each group is cut into ``spread`` hash slices; slices are numbered by their own
    windows and shifted by the sizes of the slices before them. A group holding a
    third of all rows is thus numbered by ``spread`` tasks, not one.
    Adds ``group_size`` too.
    """
    g = list(group_cols)
    sliced = df.withColumn("_h", seeded_hash(seed, purpose, key)).withColumn("_slice", F.pmod(F.col("_h"), F.lit(spread)))
    sizes = sliced.groupBy(*g, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    wg = Window.partitionBy(*g).orderBy("_slice")
    sizes = sizes.select(
        *g, "_slice",
        (F.sum("_n").over(wg.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_start"),
        F.sum("_n").over(Window.partitionBy(*g)).alias("group_size"),
    )
    w = Window.partitionBy(*g, "_slice").orderBy("_h", key)
    numbered = sliced.withColumn("_local", F.row_number().over(w) - 1)
    out = numbered.join(sizes, [*g, "_slice"])
    return out.withColumn(name, F.col("_start") + F.col("_local")).drop("_h", "_slice", "_local", "_start")


def stable_shuffle(df: DataFrame, key: str = "id", seed: int = 42, purpose: str = "shuffle") -> DataFrame:
    """Seeded permutation of the rows with dense positions from 0."""
    return random_positions(df, key, seed, purpose).select(key, "position")


def count_at_most(df: DataFrame, group_cols: Sequence[str], value: str, is_reference: Column,
                  buckets: int = 64, name: str = "n_at_most") -> DataFrame:
    """For every row, the number of reference rows of its group whose value is <= its own.

    Exact running counts without a single-task window: values are cut into
    approximate-quantile buckets per group, counts of earlier buckets come from
    a small aggregate, and the running count inside a bucket from a window over
    that bucket only. On equal values reference rows count as "at most".
    """
    g = list(group_cols)
    tagged = df.withColumn("_ref", is_reference.cast("int"))
    if not g:
        tagged = tagged.withColumn("_all", F.lit(0))
        g = ["_all"]
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = tagged.groupBy(*g).agg(F.percentile_approx(value, fractions, 10000).alias("_bounds"))
    with_bounds = tagged.join(bounds, g)
    v = F.col(value)
    bucketed = with_bounds.withColumn(
        "_b", F.aggregate("_bounds", F.lit(0), lambda acc, b: acc + F.when(b < v, 1).otherwise(0))
    ).drop("_bounds")
    per_bucket = bucketed.groupBy(*g, "_b").agg(F.sum("_ref").alias("_refs"))
    wb = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*g, "_b", F.coalesce(F.sum("_refs").over(wb), F.lit(0)).alias("_before"))
    # Reference rows sort first among equal values, so a row counts the references equal to it.
    wr = Window.partitionBy(*g, "_b").orderBy(v, F.col("_ref").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = bucketed.withColumn("_run", F.sum("_ref").over(wr))
    out = running.join(before, [*g, "_b"])
    out = out.withColumn(name, (F.col("_before") + F.col("_run")).cast("long"))
    return out.drop("_ref", "_b", "_run", "_before", *(["_all"] if "_all" in g else []))
