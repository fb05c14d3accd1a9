"""Remove lines that are spread over many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.stages import saved
from sonara.sources.tables import read_table

SKETCH_BITS = 11
SPACE = " \t\x0b\x0c\r"
LONG = 50


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(SPACE)))


def _sites_needed(line: Column, min_sites: int) -> Column:
    """``min_sites`` for a short line, evenly fewer the longer it is, two for one of over ``LONG`` words."""
    if min_sites <= 2:
        return F.lit(min_sites)
    words = F.size(F.split(F.btrim(line, F.lit(SPACE)), r"\s+"))
    return F.greatest(F.lit(2), min_sites - F.floor(words * (min_sites - 2) / (LONG + 1)).cast("int"))


def spread_lines(docs: DataFrame, site: str = "source", min_sites: int = 5, key: str = "doc_id") -> DataFrame:
    """Lines found on many different sites: (line, sites, first_doc).

    A short line needs ``min_sites``. Long passages hardly repeat by chance, so
    they need fewer, down to two. A HyperLogLog sketch of the sites per line hash
    is merged by the aggregation. Where the estimate is within three standard
    errors of the line's threshold, the sites are counted exactly. Blank lines never count, nor do
    documents without a site.
    """
    lines = (
        docs.select(F.col(site).cast("string").alias("site"), F.col(key).alias("doc"), F.explode(F.split("text", "\n")).alias("text"))
        .where(F.btrim("text", F.lit(SPACE)) != "").select("site", "doc", _line_key(F.col("text")).alias("line"), _sites_needed(F.col("text"), min_sites).alias("needed"))
    )
    error = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
    low, high = F.floor(F.col("needed") * (1 - error)), F.ceil(F.col("needed") * (1 + error))
    place = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("doc").alias("first_doc"),
        F.max("needed").alias("needed"), (F.min(place) != F.max(place)).alias("several"))
    wide = saved(sketched.where((F.col("sites") >= low) & (F.col("several") | (F.col("needed") < 2))), "lines")
    near = wide.where(F.col("sites") <= high)
    exact = (
        lines.join(near.select("line"), "line").where("site is not null").select("line", "site").distinct()
        .groupBy("line").agg(F.count("*").alias("exact"))
    )
    return (
        wide.join(exact, "line", "left").withColumn("sites", F.coalesce("exact", "sites"))
        .where("sites >= needed").select("line", "sites", "first_doc")
    )


def without_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = 5, key: str = "doc_id") -> DataFrame:
    """Documents with each widely spread line kept only in the document with the smallest ``key``.

    Adds ``n_lines`` and ``n_removed``. Other lines, their order and blank lines
    stay. Null and empty texts pass unchanged, and rows equal in key and text are
    treated alike. Columns that clash with the added ones are replaced.
    """
    clean = docs.drop("n_lines", "n_removed")
    marked = saved(spread_lines(clean, site, min_sites, key), "spread")
    row = F.xxhash64(key, "text")
    dropped = (
        clean.select(row.alias("_row"), F.col(key).alias("_key"), F.explode(F.split("text", "\n")).alias("_line"))
        .withColumn("line", _line_key(F.col("_line"))).join(marked, "line")
        .where(~F.col("_key").eqNullSafe(F.col("first_doc"))).groupBy("_row").agg(F.collect_set("line").alias("_dropped"))
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_dropped", _line_key(line)))
    return (
        clean.withColumn("_row", row).join(dropped, "_row", "left")
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn("_kept", F.when(F.col("_dropped").isNotNull(), kept))
        .withColumn("n_removed", F.when(F.col("_dropped").isNotNull(), F.col("n_lines") - F.size("_kept")).otherwise(0))
        .withColumn("text", F.when(F.col("_dropped").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .select(*clean.columns, "n_lines", "n_removed")
    )


def line_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that repeat across sites."""
    cleaned = without_spread_lines(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")
