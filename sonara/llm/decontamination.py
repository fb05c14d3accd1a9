"""Find benchmark items inside training documents with size-partitioned MinHash sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.llm.shingles import shingle_column
from sonara.llm.stages import saved
from sonara.sources.tables import read_table


def contained_items(docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least ``share`` of the item's shingles.

    Items are split by size into classes that double. Each item keeps its lowest
    MinHash values, one more than its class may miss, so every document that
    holds enough of an item holds one of them, however long the document is.
    Documents look their shingles up in these sketches; the pairs found are then
    checked on whole shingle sets. Rows: doc_id, item_id, n_shingles (of the
    item), n_shared, containment.

    Items and documents without words match nothing; an item of fewer than
    ``words`` words matches documents that consist of just those words. Repeated
    documents or items give one row per id and text. Null ids are kept.
    """
    grams = F.array_distinct(shingle_column(F.col("text"), words))
    listed = saved(items.select("item_id", grams.alias("item_grams")).where(F.size("item_grams") > 0).distinct(), "items")
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("item_grams"))) + 1) - 1
    width = F.floor(largest * (1 - share) + 1e-9).cast("int") + 1
    sketches = listed.select(
        F.xxhash64("item_grams").alias("item"), F.explode(F.slice(F.array_sort("item_grams"), F.lit(1), width)).alias("gram"))
    key = F.xxhash64("doc_id", "text")
    looked_up = docs.select(key.alias("doc"), F.explode(shingle_column(F.col("text"), words)).alias("gram"))
    found = saved(looked_up.join(sketches, "gram").select("doc", "item").distinct(), "candidates")
    suspects = (
        docs.select("doc_id", "text", key.alias("doc")).join(found.select("doc").distinct(), "doc")
        .select("doc_id", "doc", grams.alias("doc_grams")).distinct()
    )
    shared = F.size(F.array_intersect("item_grams", "doc_grams"))
    return (
        suspects.join(found, "doc").join(listed.withColumn("item", F.xxhash64("item_grams")), "item")
        .select("doc_id", "item_id", F.size("item_grams").alias("n_shingles"), shared.alias("n_shared"))
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("n_shared") >= F.ceil(F.col("n_shingles") * share - 1e-9))
    )


def benchmark_leaks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contained_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
