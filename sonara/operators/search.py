"""Hybrid similarity search.

``score = meta_dist + lambda * emb_dist`` where ``meta_dist`` is the mean squared
difference of the 8 metadata values and ``emb_dist = 1 - cos`` of the audio
vectors (``cos = 0`` when either vector is zero). ``mse_only`` and ``cos_only``
keep one term. Ties always go to the lower id.

Two physical shapes:

* One seed: the seed's two vectors (72 numbers) are inlined as literals, the
  candidates are scored by flat arithmetic inside whole-stage codegen, and
  ``orderBy(score, id).limit(k)`` becomes a per-partition top-k plus a merge.
* Many seeds: seeds and candidates meet on the executors in groups of bounded
  size (``sonara.operators.nearest``). No seed-candidate pair ever becomes a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonara.functions import vectors
from sonara.functions.names import MODES
from sonara.operators.nearest import top_k_search

def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown scoring mode {mode!r}; expected one of {', '.join(MODES)}")
    return mode


def mode_weights(mode: str, lam: float) -> tuple[float, float]:
    """(metadata weight, audio weight) of a scoring mode."""
    check_mode(mode)
    if mode == "mse_only":
        return 1.0, 0.0
    if mode == "cos_only":
        return 0.0, 1.0
    return 1.0, float(lam)


def mode_score(meta_dist, emb_dist, mode: str, lam: float):
    """Score column of a mode, written so that each single-term mode is exact."""
    check_mode(mode)
    if mode == "mse_only":
        return meta_dist
    if mode == "cos_only":
        return emb_dist
    return meta_dist + F.lit(float(lam)) * emb_dist


def no_genre_filter(genre) -> bool:
    return genre is None or genre == "" or genre == "All"


def normalized_genre(col):
    """Null when the filter means 'no filter' (null, empty or 'All')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == "") | (c == "All"), F.lit(None).cast("string")).otherwise(c)


# ---------------------------------------------------------------- one seed

def seed_vectors(space: DataFrame, seed_id: int):
    row = space.where(F.col("id") == F.lit(seed_id)).select("meta", "audio").first()
    return None if row is None else (list(row["meta"]), list(row["audio"]))


def candidate_filter(space: DataFrame, seed_id: int, genre: str | None = None) -> DataFrame:
    """Rows a seed may be matched with: every other row, or the other rows of one genre."""
    out = space.where(F.col("id") != F.lit(seed_id))
    if not no_genre_filter(genre):
        out = out.where(F.col("playlist_genre") == F.lit(genre))
    return out


def score_candidates(space: DataFrame, seed_id: int, lam: float = 0.5, mode: str = "hybrid",
                     genre: str | None = None) -> DataFrame:
    """Scores of one seed against every eligible candidate, before ranking."""
    check_mode(mode)
    seed = seed_vectors(space, seed_id)
    if seed is None:
        return space.sparkSession.createDataFrame([], "id long, meta_dist double, emb_dist double, score double")
    meta, audio = seed
    meta_dist = vectors.mean_squared_difference_to("meta", meta)
    emb_dist = F.lit(1.0) - vectors.cosine_similarity_to("audio", audio)
    scored = candidate_filter(space, seed_id, genre).select(
        "id", meta_dist.alias("meta_dist"), emb_dist.alias("emb_dist")
    )
    return scored.withColumn("score", mode_score(F.col("meta_dist"), F.col("emb_dist"), mode, lam))


def recommend(space: DataFrame, seed_id: int, lam: float = 0.5, k: int = 5, genre: str | None = None,
              mode: str = "hybrid") -> DataFrame:
    """The k best candidates for one seed (fewer if fewer exist; never the seed)."""
    scored = score_candidates(space, seed_id, lam, mode, genre)
    top = scored.orderBy("score", "id").limit(int(k))
    # The at most k kept rows are numbered in (score, id) order as one sorted list.
    listed = top.agg(F.array_sort(F.collect_list(F.struct("score", "id", "meta_dist", "emb_dist"))).alias("_hits"))
    ranked = listed.select(F.posexplode("_hits").alias("_pos", "_h"))
    return ranked.select(
        F.lit(seed_id).cast("long").alias("query_id"), (F.col("_pos") + 1).cast("int").alias("rank"),
        "_h.id", "_h.score", "_h.meta_dist", "_h.emb_dist",
    )


# ---------------------------------------------------------------- many seeds

def catalog_queries(space: DataFrame, mode: str, lam: float, k: int, seeds: DataFrame | None = None,
                    genre=None) -> DataFrame:
    """Query rows for catalog seeds (each seed excludes itself)."""
    w_meta, w_emb = mode_weights(mode, lam)
    src = space if seeds is None else space.join(seeds.select("id").distinct(), "id", "left_semi")
    return src.select(
        F.col("id").alias("query_id"), F.col("id").alias("exclude_id"),
        F.col("meta").alias("q_meta"), F.col("audio").alias("q_audio"),
        F.lit(w_meta).alias("w_meta"), F.lit(w_emb).alias("w_emb"),
        (F.lit(None).cast("string") if genre is None else F.lit(genre)).alias("genre"),
        F.lit(int(k)).alias("k"),
    )


def recommend_batch(space: DataFrame, mode: str = "hybrid", lam: float = 0.5, k: int = 5,
                    seeds: DataFrame | None = None) -> DataFrame:
    """Top k per seed for every catalog row (or the given seed ids) as a seed."""
    check_mode(mode)
    return top_k_search(catalog_queries(space, mode, lam, k, seeds), space)


# ---------------------------------------------------------------- pair scores

def pair_components(pairs: DataFrame, space: DataFrame, left: str = "left_id", right: str = "right_id") -> DataFrame:
    """meta_dist and emb_dist of given (left, right) pairs of catalog rows."""
    lv = space.select(F.col("id").alias(left), F.col("meta").alias("_lm"), F.col("audio").alias("_la"))
    rv = space.select(F.col("id").alias(right), F.col("meta").alias("_rm"), F.col("audio").alias("_ra"))
    joined = pairs.join(lv, left).join(rv, right)
    out = joined.withColumn("meta_dist", vectors.mean_squared_difference("_lm", "_rm")).withColumn(
        "emb_dist", vectors.cosine_distance("_la", "_ra"))
    return out.drop("_lm", "_la", "_rm", "_ra")


def hybrid_score(pairs: DataFrame, space: DataFrame, lam: float = 0.5, mode: str = "hybrid",
                 left: str = "left_id", right: str = "right_id") -> DataFrame:
    comps = pair_components(pairs, space, left, right)
    return comps.withColumn("score", mode_score(F.col("meta_dist"), F.col("emb_dist"), mode, lam))


# ---------------------------------------------------------------- lookups

def lookup_by_title(titles: DataFrame, master: DataFrame, title: str = "title") -> DataFrame:
    """Smallest master id whose lower-cased title equals the lower-cased typed title."""
    firsts = master.groupBy(F.lower("track_name").alias("_lt")).agg(F.min("id").alias("id"))
    return titles.withColumn("_lt", F.lower(title)).join(firsts, "_lt", "left").drop("_lt")


LABEL_SEPARATOR = " — "  # an em dash between single spaces


def track_label(title="track_name", artist="track_artist"):
    return F.concat(F.col(title), F.lit(LABEL_SEPARATOR), F.col(artist))


def lookup_by_label(labels: DataFrame, master: DataFrame, label: str = "seed_label") -> DataFrame:
    """Smallest master id whose 'title — artist' label equals the label exactly."""
    firsts = master.groupBy(track_label().alias(label)).agg(F.min("id").alias("id"))
    return labels.join(firsts, label, "left")


def enrich_results(hits: DataFrame, master: DataFrame) -> DataFrame:
    """Hits with the title, artist and genre of the hit row."""
    names = master.select("id", "track_name", "track_artist", "playlist_genre")
    return hits.join(names, "id", "left")


def radio_queue(hits: DataFrame, seeds: DataFrame, include_seed: bool = True) -> DataFrame:
    """Play queue of each of ``seeds`` (column id): the seed first (optional), then hits by rank, with prev/next ids.

    A seed without hits has a queue of its own track alone.
    """
    queue = hits.select("query_id", F.col("rank").alias("position"), "id")
    if include_seed:
        queue = seeds.select(F.col("id").alias("query_id"), F.lit(0).alias("position"), "id").unionByName(queue)
    w = Window.partitionBy("query_id").orderBy("position")
    return queue.select(
        "query_id", F.col("position").cast("int"), "id",
        F.lag("id").over(w).alias("prev_id"), F.lead("id").over(w).alias("next_id"),
    )


def match_external(external_audio: DataFrame, space: DataFrame, k: int = 10, key: str = "request_id") -> DataFrame:
    """The k catalog rows closest in audio (cosine distance) to each outside vector."""
    queries = external_audio.select(
        F.col(key).alias("query_id"), F.lit(None).cast("long").alias("exclude_id"),
        F.lit(None).cast("array<double>").alias("q_meta"), F.col("audio").alias("q_audio"),
        F.lit(0.0).alias("w_meta"), F.lit(1.0).alias("w_emb"),
        F.lit(None).cast("string").alias("genre"), F.lit(int(k)).alias("k"),
    )
    hits = top_k_search(queries, space)
    return hits.select(F.col("query_id").alias(key), "rank", "id", F.col("score").alias("distance"))


def match_tracks(tracks: DataFrame, published: DataFrame, lam: float = 0.1, k: int = 10) -> DataFrame:
    """The k published tracks most similar to each outside track: line_no, rank, id, score, meta_dist, emb_dist.

    ``tracks``: line_no (unique), safe_name, and meta and audio in the published space.
    ``published``: id, safe_name (unique), meta, audio. A published track of the same safe name is no match.
    """
    same = published.select(F.col("id").alias("exclude_id"), "safe_name")
    queries = tracks.join(same, "safe_name", "left").select(
        F.col("line_no").alias("query_id"), "exclude_id", F.col("meta").alias("q_meta"), F.col("audio").alias("q_audio"),
        F.lit(1.0).alias("w_meta"), F.lit(float(lam)).alias("w_emb"), F.lit(None).cast("string").alias("genre"), F.lit(int(k)).alias("k"))
    hits = top_k_search(queries, published.withColumn("playlist_genre", F.lit(None).cast("string")))
    return hits.withColumnRenamed("query_id", "line_no")


def triplet_check(checks: DataFrame, master: DataFrame, space: DataFrame) -> DataFrame:
    """Whether song A is strictly closer to B than to C, with both scores and their parts.

    Checks are turned into one row per (check, role), resolved by title and
    given their vectors with one join each, then regrouped per check; the
    scores are one projection. An unresolved or null title names the first such
    field in ``error`` and leaves the scores null.
    """
    roles = ("song_a", "song_b", "song_c")
    long = checks.select(
        "check_id", "lambda_weight",
        F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("title")) for r in roles])).alias("_e"),
    ).select("check_id", "lambda_weight", "_e.role", "_e.title")
    titles = long.select("title").where(F.col("title").isNotNull()).distinct()
    resolved = lookup_by_title(titles, master)
    vectors_by_id = space.select("id", "meta", "audio")
    named = long.join(resolved, "title", "left").join(vectors_by_id, "id", "left")

    def pick(role: str, col: str):
        return F.first(F.when(F.col("role") == role, F.col(col)), ignorenulls=True)

    wide = named.groupBy("check_id", "lambda_weight").agg(
        *[pick(r, "id").alias(f"{r}_id") for r in roles],
        *[pick(r, "meta").alias(f"{r}_meta") for r in roles],
        *[pick(r, "audio").alias(f"{r}_audio") for r in roles],
    )
    error = (
        F.when(F.col("song_a_id").isNull(), F.lit("song_a"))
        .when(F.col("song_b_id").isNull(), F.lit("song_b"))
        .when(F.col("song_c_id").isNull(), F.lit("song_c"))
    )
    ok = error.isNull()
    lam = F.col("lambda_weight").cast("double")
    meta_ab = vectors.mean_squared_difference("song_a_meta", "song_b_meta")
    emb_ab = vectors.cosine_distance("song_a_audio", "song_b_audio")
    meta_ac = vectors.mean_squared_difference("song_a_meta", "song_c_meta")
    emb_ac = vectors.cosine_distance("song_a_audio", "song_c_audio")
    parts = wide.select(
        "check_id", "lambda_weight", error.alias("error"),
        F.when(ok, meta_ab).alias("meta_ab"), F.when(ok, emb_ab).alias("emb_ab"),
        F.when(ok, meta_ac).alias("meta_ac"), F.when(ok, emb_ac).alias("emb_ac"),
    )
    score_ab = F.col("meta_ab") + lam * F.col("emb_ab")
    score_ac = F.col("meta_ac") + lam * F.col("emb_ac")
    return parts.select(
        "check_id", score_ab.alias("score_ab"), score_ac.alias("score_ac"), "meta_ab", "emb_ab", "meta_ac", "emb_ac",
        F.when(F.col("error").isNull(), score_ab < score_ac).alias("a_closer_to_b"), "error",
    )
