"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonara.sources.tables import read_table

SLICES = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Words each source should give: (source, source_size, target).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size. No target exceeds ``most`` times its source's size; what is
    cut there is shared again by weight. With sources ordered by the share at
    which they fill up, one running sum gives the final level. The table has one
    row per source, so its windows sort source names only, never documents.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place - 1) % len(weights) + 1)
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full", F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def systematic_copies(docs: DataFrame, key: str = "doc_id", seed: int = 0, most: int = 3) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents with ``source`` and ``text``.

    Every document of a source expects target / source_size copies. Running
    totals of that, moved by one random offset per source, cross an integer once
    per copy. Documents run in order of size, so long and short ones are taken
    alike. Positions come from counts of small (source, size band, slice) groups,
    so a source with most of the rows is numbered by many tasks.

    A null source is a source of its own; null and empty texts have size 0 and
    are drawn like others; rows equal in ``key`` are separate documents. Columns
    that clash with the added ones are replaced.
    """
    clean = docs.drop("size", "source_size", "target", "copies")
    sized = clean.withColumn("size", word_count(F.col("text")))
    placed = sized.withColumn("_band", F.floor(2 * F.log2(F.col("size") + 1)).cast("int")).withColumn(
        "_slice", F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SLICES)).cast("int"))
    group = ["source", "_band", "_slice"]
    before = Window.partitionBy("source").orderBy("_band", "_slice").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (
        placed.groupBy(*group).agg(F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(before) - F.col("_n"))
    )
    shares = source_targets(sized, most=most)
    starts = (
        offsets.alias("o").join(shares.alias("s"), F.col("o.source").eqNullSafe(F.col("s.source")))
        .select(F.struct("o.source", "_band", "_slice").alias("_group"), "_before", "source_size", "target")
    )
    within = Window.partitionBy(*group).orderBy("size", key)
    crossed = F.floor(F.col("_rank") * F.col("_each") + F.col("_shift"))
    passed = F.floor((F.col("_rank") - 1) * F.col("_each") + F.col("_shift"))
    return (
        placed.withColumn("_row", F.row_number().over(within)).withColumn("_group", F.struct(*group))
        .join(starts, "_group")
        .withColumn("_rank", F.col("_before") + F.col("_row"))
        .withColumn("_each", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
        .withColumn("_shift", F.pmod(F.xxhash64("source", F.lit(seed + 1)), F.lit(1 << 20)) / float(1 << 20))
        .withColumn("copies", F.least(crossed - passed, F.ceil("_each")).cast("long"))
        .select(*clean.columns, "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as it is drawn, with its own columns."""
    drawn = systematic_copies(docs, key, seed).where("copies > 0")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def mixing_plan_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    drawn = systematic_copies(read_table(spark, tables, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
