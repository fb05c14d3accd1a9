"""Intermediate tables that cut lineage and can be read again after executors are lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonara.session import output_path

FILTER_BITS = 1 << 25


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared work folder and return the stored table.

    The stored table has a known size, so later joins are planned on facts.
    """
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def likely_in(df: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the only column of ``wanted``, both 64-bit hashes.

    A bitmap of ``FILTER_BITS`` bits (4 MB at any size of the input) is broadcast, so
    that a join that follows moves few of the rows that it would drop. No wanted row
    is lost; others pass by chance.
    """

    def place(value: Column) -> Column:
        return F.pmod(value, F.lit(FILTER_BITS)) + 1

    held = place(F.col(wanted.columns[0]))
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(held).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(held)).alias("_bits"))
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place(key)) == F.col("_bucket"))
    return found.where(F.get(F.array(*[byte.bitwiseAND(1 << k) for k in range(8)]), (bit % 8).cast("int")) != 0).select(*df.columns)
