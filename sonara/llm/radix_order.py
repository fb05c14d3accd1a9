"""Global positions of a table's rows by long keys, with a distributed radix sort."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonara.llm.stages import saved

DIGIT_BITS = 16
BLOCK = 1 << 14


def _digits(rows: DataFrame, keys: list[str]) -> Iterator[Column]:
    """The digits of the composite key up to each key's highest that differs between rows, least significant first."""
    ends = rows.agg(*[f(k).alias(f"{k}_{f.__name__}") for k in keys for f in (F.min, F.max)]).first()
    for key in reversed(keys):
        low, high = ends[f"{key}_min"], ends[f"{key}_max"]
        if low is None:
            return
        # A span beyond a signed long is sorted by its bits, with the sign bit turned over.
        narrow = high - low < 1 << 63
        value = F.col(key) - F.lit(low) if narrow else F.col(key).bitwiseXOR(F.lit(-(1 << 63)))
        for shift in range(0, max(1, (high - low).bit_length()) if narrow else 64, DIGIT_BITS):
            yield F.shiftrightunsigned(value, shift).bitwiseAND((1 << DIGIT_BITS) - 1)


def with_positions(rows: DataFrame, keys: list[str], position: str = "position") -> DataFrame:
    """``rows`` with their place (from 0) in ascending order of ``keys``, long columns without nulls.

    Each pass is a stable counting sort by one digit of the composite key, the
    least significant first. Rows are counted per digit and block of consecutive
    places. Running sums of these counts tell where each block's rows of a digit
    go, so no task ever holds more than a block. The driver sees one total per
    digit value, ``2 ** DIGIT_BITS`` at most. Rows equal in all keys keep an
    arbitrary order. An empty table stays empty.
    """
    placed = saved(rows.withColumn(position, F.monotonically_increasing_id()), "places")
    spark, names = rows.sparkSession, [*rows.columns, position]
    for digit in _digits(placed, keys):
        dealt = placed.withColumn("_digit", digit).withColumn("_block", F.floor(F.col(position) / BLOCK))
        counts = saved(dealt.groupBy("_digit", "_block").agg(F.count("*").alias("_count")), "digits")
        totals = sorted(counts.groupBy("_digit").agg(F.sum("_count")).collect())
        starts = spark.createDataFrame(
            list(zip((d for d, _ in totals), accumulate((n for _, n in totals), initial=0))), "_digit long, _start long")
        earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0))).join(F.broadcast(starts), "_digit")
        inside = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy(position))
        placed = saved(
            dealt.withColumn("_inside", inside).join(offsets, ["_digit", "_block"])
            .withColumn(position, F.col("_start") + F.col("_before") + F.col("_inside") - 1).select(*names), "places")
    return placed
