"""Draw the documents that look most like a target text collection, by importance resampling on hashed n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sonara.llm.radix_order import with_positions
from sonara.llm.stages import saved
from sonara.llm.words import numbered, split_words, text_blocks
from sonara.session import ship_code
from sonara.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3

# Digits, a-z and all bytes of other scripts stay, A-Z become a-z, everything else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@lru_cache(maxsize=4096)
def _past(width: int) -> np.ndarray:
    """What each byte of a CRC-32 turns into when ``width`` more bytes follow: a table of 4 x 256 parts to combine by XOR."""
    zeros = bytes(width)
    base = zlib.crc32(zeros)
    parts = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        byte, power = divmod(bit, 8)
        parts[byte, 1 << power : 2 << power] = parts[byte, : 1 << power] ^ np.uint32(zlib.crc32(zeros, 1 << bit) ^ base)
    return parts


def ngram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of one to ``LONGEST_RUN`` words, the text each belongs to, and the words of each text.

    A bucket is the CRC-32 of the run's bytes modulo ``BUCKETS``. The checksum of
    a run is combined from those of its words, so every distinct word is hashed once.
    """
    codes, words, lengths = numbered(split_words(texts, _WORD_BYTES))
    owner = np.repeat(np.arange(len(texts)), lengths)
    alone = np.array([zlib.crc32(w) for w in words], np.uint32)[codes]
    spaced = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)[codes]
    widths, kind = np.unique(np.array([len(w) + 1 for w in words], np.int64), return_inverse=True)
    parts, kind = np.array([_past(int(w)) for w in widths], np.uint32).reshape(-1, 4, 256), kind[codes]
    checksum, found, owners = alone, [alone], [owner]
    for more in range(1, LONGEST_RUN):
        checksum, follow = checksum[: max(0, len(codes) - more)], kind[more:]
        moved = spaced[more:].copy()
        for byte in range(4):
            moved ^= parts[follow, byte, (checksum >> np.uint32(8 * byte)) & np.uint32(255)]
        inside = owner[more:] == owner[: max(0, len(codes) - more)]
        checksum = moved
        found.append(moved[inside])
        owners.append(owner[more:][inside])
    return np.concatenate(found) % np.uint32(BUCKETS), np.concatenate(owners), lengths


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BUCKETS, np.int64)
    for block in text_blocks(batches):
        total += np.bincount(ngram_buckets(list(block["text"]))[0], minlength=BUCKETS)
    yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often all whole texts of the column ``text`` hit each bucket: ``BUCKETS`` numbers at any size of the input."""
    ship_code(texts.sparkSession)
    rows = texts.select(F.col("text").cast("string")).mapInPandas(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed share in the target to that in the corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in text_blocks(batches):
            buckets, owner, lengths = ngram_buckets(list(block["text"]))
            weight = np.zeros(len(block), np.int64)
            np.add.at(weight, owner, gains[buckets])
            yield block.drop(columns="text").assign(
                n_words=lengths, n_features=np.bincount(owner, minlength=len(block)), weight=weight)

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document's similarity to the texts of ``target``, and the ranks of those drawn.

    Returns doc_id, n_words, n_features, weight, score and rank. The weight adds
    up the gains of a text's word runs (``bucket_gains``). The score adds noise
    that depends on ``seed`` and doc_id alone (Gumbel noise: the best scores are
    then a weighted draw without replacement). Of the documents with at least
    ``min_words`` words, ``percent`` in a hundred (rounded down) with the highest
    scores get ranks from 1; ties go to the smaller doc_id.

    Null, empty and wordless texts weigh 0. Rows without a doc_id have no score and are
    never drawn. Repeated rows are ranked one after another. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    named = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = StructType([named.schema["doc_id"]]).add("n_words", "long").add("n_features", "long").add("weight", "long")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / F.lit(2.0**32))))
    scored = saved(named.mapInPandas(_weigh(gains), schema).withColumn("score", F.col("weight") + noise), "scored")
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    ordered = with_positions(scored.where(eligible).withColumn("falling", -F.col("score")), ["falling", "doc_id"])
    drawn = ordered.count() * percent // 100
    ranked = ordered.select(*scored.columns, F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))
    return ranked.union(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))


def target_sample_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents against the benchmark texts and draw the best twentieth."""
    drawn = resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
