"""File-safe keys, file stems, request keys and failure classification as column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sonara.functions import keys
from sonara.operators import ingest

# Titles, artists, paths and error texts below are made up for these tests.


def one(spark, expr, **cols):
    row = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} string" for k in cols)).select(expr.alias("v"))
    return row.first()["v"]


def safe(spark, title, artist):
    return one(spark, keys.safe_key("t", "a"), t=title, a=artist)


def test_safe_key_keeps_leading_space_and_joins_with_two_spaces(spark):
    assert safe(spark, " Up, Down!", "Salt & Sand") == " Up Down  Salt  Sand"


def test_safe_key_keeps_case_accents_and_scripts(spark):
    assert safe(spark, "Café Ñandú", "東京 Band") == "Café Ñandú  東京 Band"


def test_safe_key_drops_emoji_and_symbols(spark):
    assert safe(spark, "Fire 🔥 (feat. X)", "A+B") == "Fire  feat X  AB"


def test_null_name_gives_null_key(spark):
    assert safe(spark, None, "Band") is None


@pytest.mark.parametrize("path,stem,ext", [
    ("/data/audio/shard_001/batch_02/x.y.m4a", "x.y", "m4a"),
    ("/data/audio/a.info.json", "a.info", "json"),
    ("/data/audio/no extension", "no extension", ""),
    ("/data/audio/Ünïcode 123.mp3", "Ünïcode 123", "mp3"),
])
def test_file_stem_and_extension(spark, path, stem, ext):
    assert one(spark, keys.file_stem("p"), p=path) == stem
    assert one(spark, keys.file_ext("p"), p=path) == ext


def test_request_key_cuts_after_trimming(spark):
    text = "  " + "word " * 20 + "!!"
    key = one(spark, keys.request_key("s"), s=text)
    assert key.startswith("analysis_")
    assert len(key) == len("analysis_") + 50
    assert key == "analysis_" + ("  " + "word " * 20).rstrip()[:50]


@pytest.mark.parametrize("error,transient", [
    ("HTTP Error 429: Too Many Requests", True),
    ("Sign in to confirm you're not a bot", True),
    ("Sign in to confirm your age", False),
    ("Video unavailable", True),
    ("Read timed out", True),
    ("No search entries returned", False),
    ("Downloaded file not found", False),
    ("Robot check failed", True),
    (None, False),
])
def test_classify_failure_by_substrings(spark, error, transient):
    got = spark.createDataFrame([(error,)], "error string").select(ingest.is_transient("error").alias("t")).first()["t"]
    assert got is transient


ALPHABET = "aZé Ñü東京ß٣3²½!?&-_.,'\"()🔥🎵 \t"


def python_safe_key(title, artist):
    if title is None or artist is None:
        return None
    import unicodedata

    joined = f"{title} - {artist}"
    kept = "".join(ch for ch in joined if ch == " " or unicodedata.category(ch).startswith("L")
                   or unicodedata.category(ch) == "Nd")
    return kept.rstrip(" ")


def test_safe_key_matches_a_plain_rule_on_mixed_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    names = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))
    collected = []

    @settings(max_examples=200, deadline=None)
    @given(names, names)
    def collect(title, artist):
        collected.append((title, artist))

    collect()
    df = spark.createDataFrame(collected, "t string, a string").select(
        "t", "a", keys.safe_key("t", "a").alias("k"))
    for row in df.collect():
        assert row["k"] == python_safe_key(row["t"], row["a"]), (row["t"], row["a"])
