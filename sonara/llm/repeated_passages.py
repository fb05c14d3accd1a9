"""Remove passages that an earlier document already holds, found by seeds that are extended both ways."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sonara.llm.shingles import mix
from sonara.llm.stages import likely_in, saved
from sonara.llm.words import numbered, split_words, text_blocks
from sonara.session import ship_code
from sonara.sources.tables import read_table

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _grams(hashes: np.ndarray, words: int) -> np.ndarray:
    """One hash per stretch of ``words`` consecutive word hashes, put together from stretches that double."""
    power, size, total, done = hashes, 1, None, 0
    while True:
        if words & size:
            total = power if total is None else total[: len(hashes) - done - size + 1] * _BASE + power[done:]
            done += size
            total = mix(total[: len(hashes) - done + 1])
        if done == words:
            return total
        power = mix(power[:-size] * _BASE + power[size:])
        size *= 2


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def seeded_windows(texts: list[str | None], window: int) -> tuple[np.ndarray, ...]:
    """Windows of ``window`` words, and stretches of them that share a seed.

    A window's seed is its lowest hash over short word stretches (winnowing), so
    equal windows have equal seeds, and neighbouring windows mostly share theirs.
    Returns the hash of every window and, per stretch: its first window in that
    array, the text it belongs to, the word it starts at, and its seed.
    """
    numbers, distinct, lengths = numbered(split_words(texts))
    ends = np.cumsum(lengths)
    none = np.zeros(0, np.int64)
    if not len(numbers) or lengths.max() < window:
        return none.view(np.uint64), none, none, none, none.view(np.uint64)
    hashes = np.array([int.from_bytes(blake2b(w, digest_size=8).digest(), "little") for w in distinct], np.uint64)[numbers]
    short = max(1, 2 * window // 5)
    whole, seeds = _grams(hashes, window), _lowest(_grams(hashes, short), window - short + 1)
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(whole)]
    inside = np.flatnonzero(np.arange(len(whole)) + window <= ends[owner])
    whole, seeds, owner = whole[inside], seeds[inside], owner[inside]
    starts = np.flatnonzero(np.concatenate([[True], (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1])]))
    return whole, starts, owner[starts], inside[starts] - (ends - lengths)[owner[starts]], seeds[starts]


def _stretches(window: int, with_windows: bool):
    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in text_blocks(batches):
            whole, starts, owner, place, seeds = seeded_windows(list(block["text"]), window)
            if not len(starts):
                continue
            sizes = np.diff(starts, append=len(whole))
            step = (np.arange(len(whole)) - np.repeat(starts, sizes)).astype(np.uint64)
            context = np.add.reduceat(mix(whole + mix(step + np.uint64(1))), starts)
            rows = block.drop(columns="text").iloc[owner].assign(seed=seeds.view(np.int64), context=context.view(np.int64))
            if with_windows:
                yield rows.assign(windows=np.split(whole.view(np.int64), starts[1:]))
            else:
                yield rows.assign(start=place, n=sizes)

    return stretches


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Where a document repeats ``window`` words of one with a smaller doc_id: (row, spans), one row per such text.

    ``row`` is the hash of doc_id and text; ``spans`` lists (first window, last window) by starting word.

    1. Documents are cut into stretches of windows that share a seed, and meet on these seeds.
    2. Stretches equal in their whole context become one, with the smallest
       doc_id that holds it. Where a seed has one context, that settles all of its windows.
    3. Where a seed stands in several contexts, the match is extended from the
       seed to the left and right, in every way that makes ``window`` words.
       Each such extension keeps the smallest doc_id of all contexts that hold it.

    No pairs of documents are written: a seed of many copies costs one row per copy.
    """
    spark = docs.sparkSession
    ship_code(spark)
    named = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("string"))
    doc = StructType([named.schema["doc"]])
    found = saved(
        named.mapInPandas(_stretches(window, False), StructType(named.schema.fields[:2] + StructType.fromDDL(
            "seed long, context long, start int, n int").fields)), "stretches")
    contexts = saved(found.groupBy("seed", "context").agg(F.min("doc").alias("first"), F.max("doc").alias("last")), "contexts")
    seeds = contexts.groupBy("seed").agg(F.count("*").alias("contexts"), F.min("first").alias("low"), F.max("last").alias("high"))
    open_seeds = seeds.where("contexts > 1 and low < high").select("seed")
    several = saved(contexts.join(open_seeds, "seed").where("first is not null").select("seed", "context", "first"), "several")

    holders = likely_in(named, F.xxhash64("doc"), several.select(F.xxhash64("first")))
    windows = holders.select("doc", "text").mapInPandas(_stretches(window, True), StructType(
        doc.fields + StructType.fromDDL("seed long, context long, windows array<long>").fields))
    extended = saved(
        likely_in(windows, F.col("context"), several.select("context"))
        .join(several.withColumnRenamed("first", "doc"), ["seed", "context", "doc"]).dropDuplicates(["seed", "context"])
        .select("seed", "context", F.col("doc").alias("first"), F.posexplode("windows").alias("step", "window")), "extended")
    # Stored, so that the join below is planned by itself and a window of very many contexts can be split.
    earliest = saved(extended.groupBy("seed", "window").agg(F.min("first").alias("earliest")), "earliest")
    steps = extended.join(earliest, ["seed", "window"]).groupBy("seed", "context").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("step", "earliest"))), lambda s: s["earliest"]).alias("steps"))

    settled = contexts.join(several.select("seed", "context"), ["seed", "context"], "left_anti").where("first < last")
    known = saved(
        settled.select("seed", "context", "first", F.lit(None).cast(steps.schema["steps"].dataType).alias("steps"))
        .union(steps.select("seed", "context", F.array_min("steps"), "steps")), "known")
    places = F.filter(F.transform("steps", lambda first, k: F.when(first < F.col("doc"), F.col("start") + k)), lambda at: at.isNotNull())
    return (
        likely_in(found, F.col("context"), known.select("context")).join(known, ["seed", "context"]).where("first < doc")
        .select("row", F.when(F.col("steps").isNull(), F.array(F.struct(F.col("start").alias("low"), (F.col("start") + F.col("n") - 1).alias("high"))))
                .otherwise(F.transform(places, lambda at: F.struct(at.alias("low"), at.alias("high")))).alias("part"))
        .groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("part")))).alias("spans"))
    )


def _removed(window: int):
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in text_blocks(batches):
            split, texts, passages = split_words(list(block["text"])), [], []
            for words, spans in zip(split, block["spans"]):
                edges = np.zeros(len(words) + 2, np.int64)
                for low, high in (() if spans is None else ((s["low"], s["high"]) for s in spans)):
                    edges[low + 1] += 1
                    edges[high + window + 1] -= 1
                gone = np.cumsum(edges) > 0
                bounds = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
                passages.append([{"start": int(a), "length": int(b - a)} for a, b in bounds])
                texts.append(b" ".join([w for w, g in zip(words, gone[1:]) if not g]).decode("utf-8", "surrogatepass"))
            yield block.drop(columns="spans").assign(
                text=texts, n_words=[len(w) for w in split], n_removed=[sum(p["length"] for p in found) for found in passages], removed=passages)

    return remove


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the words that stand in a passage of ``window`` or more words of an earlier document.

    Earlier means a smaller doc_id. Returns doc_id, text (words left, joined by single
    spaces), n_words and n_removed, and ``removed``: the maximal repeated passages as
    (start, length) in words. All documents are judged as they came in, not on what is left
    of others, so the first document of a passage keeps it.

    Null, empty and short texts repeat nothing. A row without a doc_id is neither earlier
    nor later than others and stays whole. Rows with the same doc_id remove nothing from
    each other. Other columns are ignored.
    """
    spans = saved(repeated_windows(docs, window), "passages")
    named = docs.select("doc_id", F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("row"))
    joined = named.join(spans, "row", "left").drop("row")
    schema = StructType(named.schema.fields[:2] + StructType.fromDDL("n_words long, n_removed long, removed array<struct<start:int,length:int>>").fields)
    return joined.mapInPandas(_removed(window), schema)


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without passages of 50 words or more that an earlier document holds."""
    cleaned = without_repeated_passages(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
