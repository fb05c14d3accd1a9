"""Headered CSV whose quoted values may hold line breaks, read by many tasks.

Spark cuts a file into blocks of lines. A block does not know whether its first line
stands inside a quoted value of the block before. That depends only on the number of
quotes before it: an even number means that a new record starts. So quotes are
summed per block first, then each line finds its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {"escape": '"', "multiLine": "true"}


def records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files as text: file, record (1, 2, ... in each file), value.

    Quotes inside quoted values are doubled. A quote that is never closed joins the rest of its file
    into one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    in_block = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    odd = (F.sum("quotes").over(in_block) - F.col("quotes")) % 2
    # Record starts so far in the block, if an even and if an odd number of quotes stand before it.
    counted = lines.withColumn("odd", odd).withColumn("if_even", F.sum(1 - F.col("odd")).over(in_block)).withColumn(
        "if_odd", F.sum("odd").over(in_block))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.max("if_even").alias("even"), F.max("if_odd").alias("odd"))
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    starts = F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))
    blocks = blocks.withColumn("starts", starts).select("file", "block", "inside", F.coalesce(F.sum("starts").over(before), F.lit(0)).alias("earlier"))
    record = F.col("earlier") + F.when(F.col("inside"), F.col("if_odd")).otherwise(F.col("if_even"))
    pieces = counted.join(blocks, ["file", "block"]).withColumn("record", record).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("pieces"))
    text = F.array_join(F.col("pieces.value"), "\n")
    return pieces.select("file", "record", F.regexp_replace(text, r"\r\z", "").alias("value"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of headered CSV files. Each file's first record is its header; empty lines are skipped."""
    layout = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    rows = records(spark, path).where((F.col("record") > 1) & (F.col("value") != ""))
    return rows.select(F.from_csv("value", layout, OPTIONS).alias("row")).select("row.*")
