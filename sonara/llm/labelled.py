"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonara.llm.stages import saved


def held_out(key: Column) -> Column:
    """True for the quarter of the keys whose labels no classifier may learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, grade: Column, per_grade: int, longest: int) -> pd.DataFrame:
    """At most about ``per_grade`` different texts of each grade, with columns ``text`` and ``grade``.

    Only labelled, not held-out documents of 1 to ``longest`` characters are
    drawn, by a hash of their text, so the sample is the same on every run and
    its size on the driver does not depend on the corpus.
    """
    graded = (
        docs.where(~held_out(F.col("doc_id")) & F.length("text").between(1, longest)).select("doc_id", F.xxhash64("text").alias("draw"))
        .join(labels.select("doc_id", grade.alias("grade")).where("grade is not null"), "doc_id")
        .select("grade", "draw", "doc_id")
    )
    counts = graded.groupBy("grade").agg(F.count("*").alias("n"))
    share = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30)
    chosen = saved(
        graded.join(F.broadcast(counts), "grade").where(share < per_grade / F.col("n"))
        .groupBy("draw").agg(F.min("grade").alias("grade"), F.min("doc_id").alias("doc_id")), "sample")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("draw", "doc_id").select("text", "grade").toPandas()
