"""Search jobs over a table folder: the search space, top-k search and lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonara.functions import vectors
from sonara.functions.names import METADATA_COLUMNS
from sonara.operators import catalog, requests, search, space
from sonara.plans import common
from sonara.session import materialize, output_path
from sonara.sources import parts, sinks, tables

PAIR_LEFT_ROWS = 20


def metadata_vector_job(spark: SparkSession, root: str) -> DataFrame:
    return space.metadata_vector(common.master_table(spark, root)).select("id", "meta")


def feature_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return space.stats_rows(common.master_table(spark, root))


def standardize_job(spark: SparkSession, root: str) -> DataFrame:
    built = common.load_catalog(spark, root)
    return space.standardize(built.master, built.stats).select("id", "z")


def l2_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    return common.search_space(spark, root).select("id", "audio")


def search_space_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The searchable table; its per-position statistics are saved for reuse."""
    built = common.load_catalog(spark, root)
    target = out_dir or output_path(spark, "search_space")
    sinks.replace_parquet(spark.createDataFrame(built.stats.to_rows(), space.STATS_SCHEMA), os.path.join(target, "stats"))
    return built.space


def fused_vector_job(spark: SparkSession, root: str) -> DataFrame:
    return space.fused_vector(common.search_space(spark, root)).select("id", "fused")


def feature_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return space.feature_profile(common.master_table(spark, root))


def normalize_external_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Outside vectors in the catalog's audio space; requests without a valid vector are written aside."""
    built = common.load_catalog(spark, root)
    req = tables.read_table(spark, root, tables.OUTSIDE_REQUESTS)
    audio, rejects = space.normalize_external(req, built.stats)
    target = out_dir or output_path(spark, "outside_vectors")
    sinks.replace_parquet(rejects, os.path.join(target, "rejects"))
    return audio


def normalize_external_rejects(spark: SparkSession, root: str) -> DataFrame:
    built = common.load_catalog(spark, root)
    req = tables.read_table(spark, root, tables.OUTSIDE_REQUESTS)
    return space.normalize_external(req, built.stats)[1]


def _left_rows(spark: SparkSession, root: str, n: int = PAIR_LEFT_ROWS) -> DataFrame:
    """The n smallest master ids (a bounded top-n)."""
    return common.search_space(spark, root).select("id").orderBy("id").limit(n)


def built_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each of the 20 smallest master ids paired with every master row.

    The left side is a top-20 (bounded by construction): its ids are collected
    and each row is expanded by a literal array, so there is no join at all.
    """
    left_ids = [int(r["id"]) for r in _left_rows(spark, root).collect()]
    right = common.search_space(spark, root).select(F.col("id").alias("right_id"))
    pairs = right.select(F.explode(F.array(*[F.lit(i).cast("long") for i in left_ids])).alias("left_id"), "right_id")
    return pairs


def hybrid_score_job(spark: SparkSession, root: str, lam: float = 0.5, mode: str = "hybrid") -> DataFrame:
    sp = common.search_space(spark, root)
    scored = search.hybrid_score(built_pairs(spark, root), sp, lam, mode)
    return scored.select("left_id", "right_id", "meta_dist", "emb_dist", "score")


def mse_distance_job(spark: SparkSession, root: str) -> DataFrame:
    sp = common.search_space(spark, root)
    comps = search.pair_components(built_pairs(spark, root), sp)
    return comps.select("left_id", "right_id", F.col("meta_dist").alias("mse"))


def euclidean_distance_job(spark: SparkSession, root: str) -> DataFrame:
    fused = space.fused_vector(common.search_space(spark, root)).select("id", "fused")
    pairs = built_pairs(spark, root)
    lf = fused.select(F.col("id").alias("left_id"), F.col("fused").alias("_l"))
    rf = fused.select(F.col("id").alias("right_id"), F.col("fused").alias("_r"))
    out = pairs.join(lf, "left_id").join(rf, "right_id").withColumn("d2", vectors.squared_distance("_l", "_r"))
    return out.select("left_id", "right_id", "d2", F.sqrt("d2").alias("d"))


def cosine_similarity_job(spark: SparkSession, root: str) -> DataFrame:
    """Audio cosine similarity of every master row against the smallest-id row."""
    sp = common.search_space(spark, root)
    seed = search.seed_vectors(sp, common.smallest_master_id(spark, root))
    return sp.select("id", vectors.cosine_similarity_to("audio", seed[1]).alias("similarity"))


def candidate_filter_job(spark: SparkSession, root: str, seed_id: int | None = None,
                         genre: str | None = None) -> DataFrame:
    seed = common.smallest_master_id(spark, root) if seed_id is None else seed_id
    return search.candidate_filter(common.search_space(spark, root), seed, genre).select("id")


def score_candidates_job(spark: SparkSession, root: str, lam: float = 0.1) -> DataFrame:
    seed = common.smallest_master_id(spark, root)
    return search.score_candidates(common.search_space(spark, root), seed, lam).select(
        "id", "meta_dist", "emb_dist", "score")


def recommend_job(spark: SparkSession, root: str, seed_id: int | None = None, lam: float = 0.5, k: int = 5,
                  genre: str | None = None) -> DataFrame:
    """Top k for one seed (default: the smallest master id)."""
    seed = common.smallest_master_id(spark, root) if seed_id is None else seed_id
    return search.recommend(common.search_space(spark, root), seed, lam, k, genre)


def recommend_batch_job(spark: SparkSession, root: str, mode: str = "hybrid", lam: float = 0.5,
                        k: int = 5) -> DataFrame:
    hits = search.recommend_batch(common.search_space(spark, root), mode, lam, k)
    return hits.select("query_id", "rank", "id", "score")


def enrich_results_job(spark: SparkSession, root: str) -> DataFrame:
    hits = search.recommend_batch(common.search_space(spark, root), "hybrid", 0.1, 10)
    out = search.enrich_results(hits, common.master_table(spark, root))
    return out.select("query_id", "rank", "id", "score", "track_name", "track_artist", "playlist_genre")


def radio_queue_job(spark: SparkSession, root: str, include_seed: bool = True) -> DataFrame:
    space_rows = common.search_space(spark, root)
    return search.radio_queue(search.recommend_batch(space_rows, "hybrid", 0.1, 10), space_rows, include_seed)


def lookup_by_title_job(spark: SparkSession, root: str) -> DataFrame:
    checks = tables.read_table(spark, root, tables.TRIPLET_CHECKS)
    titles = (
        checks.select(F.explode(F.array("song_a", "song_b", "song_c")).alias("title"))
        .where(F.col("title").isNotNull()).distinct()
    )
    return search.lookup_by_title(titles, common.master_table(spark, root)).select("title", "id")


def lookup_by_label_job(spark: SparkSession, root: str) -> DataFrame:
    log = tables.read_table(spark, root, tables.SEARCH_LOG)
    labels = log.select("seed_label").where(F.col("seed_label").isNotNull()).distinct()
    return search.lookup_by_label(labels, common.master_table(spark, root)).select("seed_label", "id")


def match_external_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    built = common.load_catalog(spark, root)
    req = tables.read_table(spark, root, tables.OUTSIDE_REQUESTS)
    audio, _rejects = space.normalize_external(req, built.stats)
    return search.match_external(audio, built.space, k)


def triplet_check_job(spark: SparkSession, root: str) -> DataFrame:
    built = common.load_catalog(spark, root)
    checks = tables.read_table(spark, root, tables.TRIPLET_CHECKS)
    return search.triplet_check(checks, built.master, built.space)


def search_log_recommendations_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Answer every logged request; unresolved requests are written beside the answers."""
    built = common.load_catalog(spark, root)
    log = tables.read_table(spark, root, tables.SEARCH_LOG)
    answers, unresolved = requests.answer_requests(log, built.master, built.space)
    target = out_dir or output_path(spark, "search_log_answers")
    sinks.replace_parquet(unresolved, os.path.join(target, "unresolved"))
    return answers


def publish_catalog(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, space.FeatureStats]:
    """The searchable catalog and its statistics, written to ``folder`` unless they are there already, and read back."""
    tracks, stats = os.path.join(folder, "tracks"), os.path.join(folder, "statistics")
    if 0 not in parts.complete_parts(spark, stats):
        built = common.load_catalog(spark, root)
        parts.write_part(built.space.join(built.master.select("id", "safe_name"), "id"), tracks, 0)
        parts.write_part(spark.createDataFrame(built.stats.to_rows(), space.STATS_SCHEMA), stats, 0)
    rows = sorted(spark.read.parquet(parts.complete_parts(spark, stats)[0]).collect())
    published = spark.read.parquet(parts.complete_parts(spark, tracks)[0])
    return published, space.FeatureStats(tuple(r["mean"] for r in rows), tuple(r["std"] for r in rows))


def new_track_matches_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ten published tracks most similar to each newly extracted track.

    New tracks are the catalog lines whose audio has features but which are not registered yet.
    The search reads only the published tables, so new tracks change neither the
    statistics nor each other's matches. Those without valid values are written to ``rejects``.
    """
    target = out_dir or output_path(spark, "new_track_matches")
    published, stats = publish_catalog(spark, root, os.path.join(target, "published"))
    features = tables.read_table(spark, root, tables.AUDIO_FEATURES)
    grown = catalog.register_extracted(
        tables.read_table(spark, root, tables.TRACKS), tables.read_table(spark, root, tables.PROCESSED_TRACKS), features)
    first = features.groupBy(F.col("track_id").alias("safe_name")).agg(F.min("row_no").alias("row_no"))
    new = catalog.with_safe_name(grown.where("new")).join(first, "safe_name", "left").join(
        features.select("row_no", "embedding"), "row_no", "left")
    checked = materialize(new.select("line_no", "safe_name", "embedding", *METADATA_COLUMNS, catalog.rejection_reason().alias("reason")))
    sinks.replace_parquet(checked.where("reason is not null").select("line_no", "safe_name", "reason"), os.path.join(target, "rejects"))
    good = space.metadata_vector(checked.where("reason is null"))
    return search.match_tracks(space.l2_normalize(space.standardize(good, stats)), published)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NEW_TRACK_MATCHES_SQL = common.catalog_sql(f"""
SELECT line_no, rank, id, score, meta_dist, emb_dist FROM (
  SELECT *, meta_dist + 0.1 * emb_dist AS score,
         (row_number() OVER (PARTITION BY line_no ORDER BY meta_dist + 0.1 * emb_dist, id))::INTEGER AS rank
  FROM (
    SELECT n.line_no, s.id, {common.mse_sql('n.meta', 's.meta')} AS meta_dist, {common.cos_dist_sql('n.z', 's.audio')} AS emb_dist
    FROM new_vectors n JOIN space s ON true JOIN master m ON m.id = s.id AND m.safe_name <> n.safe_name))
WHERE rank <= 10
""", f"""
todo AS (
  SELECT *, {common.SAFE_KEY_SQL_EXPR.format(t="track_name", a="track_artist")} AS safe_name FROM tracks
  WHERE track_id NOT IN (SELECT track_id FROM processed_tracks)
),
added AS (
  SELECT * FROM todo WHERE track_id IN (SELECT track_id FROM todo WHERE safe_name IN (SELECT track_id FROM audio_features))
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_no) = 1
),
new_values AS (
  SELECT l.line_no, unnest(f.embedding)::DOUBLE AS v, generate_subscripts(f.embedding, 1) - 1 AS pos
  FROM added l JOIN first_features f USING (safe_name)
  WHERE len(f.embedding) = 56 AND list_bool_and(list_transform(f.embedding, lambda x: x IS NOT NULL AND isfinite(x)))
),
new_vectors AS (
  SELECT a.line_no, a.safe_name, z.z,
         [a.danceability, a.energy, a.speechiness, a.acousticness, a.instrumentalness, a.liveness, a.valence, a.tempo / 200.0] AS meta
  FROM added a JOIN (
    SELECT line_no, list((v - mean) / std ORDER BY pos) AS z FROM new_values JOIN stats USING (pos) GROUP BY line_no) z USING (line_no)
  WHERE list_bool_and(list_transform(meta, lambda x: x IS NOT NULL AND isfinite(x)))
)""")

_PAIRS = """
pairs AS (
  SELECT l.id AS left_id, r.id AS right_id, l.meta AS lm, r.meta AS rm, l.audio AS la, r.audio AS ra
  FROM (SELECT * FROM space ORDER BY id LIMIT 20) l CROSS JOIN space r
)"""
_META_DIST = common.mse_sql("lm", "rm")
_EMB_DIST = common.cos_dist_sql("la", "ra")

METADATA_VECTOR_SQL = common.catalog_sql("SELECT id, meta FROM space")
FEATURE_STATS_SQL = common.catalog_sql("SELECT pos, mean, std FROM stats")
STANDARDIZE_SQL = common.catalog_sql("SELECT id, z FROM standardized")
L2_NORMALIZE_SQL = common.catalog_sql("SELECT id, audio FROM space")
SEARCH_SPACE_SQL = common.catalog_sql("SELECT id, track_name, track_artist, playlist_genre, meta, audio FROM space")
FUSED_VECTOR_SQL = common.catalog_sql("SELECT id, list_concat(meta, audio) AS fused FROM space")
FEATURE_PROFILE_SQL = common.catalog_sql("""
SELECT id, feature, value FROM (
  UNPIVOT (SELECT id, danceability, energy, speechiness, acousticness, instrumentalness, liveness, valence FROM master)
  ON danceability, energy, speechiness, acousticness, instrumentalness, liveness, valence
  INTO NAME feature VALUE value)
""")

HYBRID_SCORE_SQL = common.catalog_sql(f"""
SELECT left_id, right_id, {_META_DIST} AS meta_dist, {_EMB_DIST} AS emb_dist,
       {_META_DIST} + 0.5 * {_EMB_DIST} AS score
FROM pairs
""", _PAIRS)
MSE_DISTANCE_SQL = common.catalog_sql(f"SELECT left_id, right_id, {_META_DIST} AS mse FROM pairs", _PAIRS)
EUCLIDEAN_DISTANCE_SQL = common.catalog_sql(f"""
SELECT left_id, right_id, {common.sq_dist_sql('list_concat(lm, la)', 'list_concat(rm, ra)')} AS d2,
       sqrt({common.sq_dist_sql('list_concat(lm, la)', 'list_concat(rm, ra)')}) AS d
FROM pairs
""", _PAIRS)

_SEED = "seed AS (SELECT * FROM space ORDER BY id LIMIT 1)"
COSINE_SIMILARITY_SQL = common.catalog_sql(f"""
SELECT c.id, 1.0 - {common.cos_dist_sql('c.audio', 's.audio')} AS similarity FROM space c CROSS JOIN seed s
""", _SEED)
CANDIDATE_FILTER_SQL = common.catalog_sql("SELECT id FROM master WHERE id <> (SELECT min(id) FROM master)")

_CANDIDATES = f"""
scored AS (
  SELECT s.id AS query_id, c.id,
         {common.mse_sql('s.meta', 'c.meta')} AS meta_dist, {common.cos_dist_sql('s.audio', 'c.audio')} AS emb_dist
  FROM {{seeds}} s JOIN space c ON c.id <> s.id
)"""
SCORE_CANDIDATES_SQL = common.catalog_sql(
    "SELECT id, meta_dist, emb_dist, meta_dist + 0.1 * emb_dist AS score FROM scored",
    _SEED + "," + _CANDIDATES.format(seeds="seed"))
RECOMMEND_SQL = common.catalog_sql("""
SELECT query_id, rank::INTEGER AS rank, id, score, meta_dist, emb_dist FROM (
  SELECT *, meta_dist + 0.5 * emb_dist AS score,
         row_number() OVER (PARTITION BY query_id ORDER BY meta_dist + 0.5 * emb_dist, id) AS rank
  FROM scored) WHERE rank <= 5
""", _SEED + "," + _CANDIDATES.format(seeds="seed"))


def _batch_sql(lam: float, k: int, select: str) -> str:
    return common.catalog_sql(select, _CANDIDATES.format(seeds="space") + f""",
ranked AS (
  SELECT query_id, id, meta_dist + {lam} * emb_dist AS score,
         (row_number() OVER (PARTITION BY query_id ORDER BY meta_dist + {lam} * emb_dist, id))::INTEGER AS rank
  FROM scored
  QUALIFY rank <= {k}
)""")


RECOMMEND_BATCH_SQL = _batch_sql(0.5, 5, "SELECT query_id, rank, id, score FROM ranked")
ENRICH_RESULTS_SQL = _batch_sql(0.1, 10, """
SELECT r.query_id, r.rank, r.id, r.score, m.track_name, m.track_artist, m.playlist_genre
FROM ranked r JOIN master m ON m.id = r.id
""")
RADIO_QUEUE_SQL = _batch_sql(0.1, 10, """
SELECT query_id, position, id,
       lag(id) OVER (PARTITION BY query_id ORDER BY position) AS prev_id,
       lead(id) OVER (PARTITION BY query_id ORDER BY position) AS next_id
FROM (SELECT query_id, rank AS position, id FROM ranked
      UNION ALL SELECT id, 0, id FROM space)
""")

LOOKUP_BY_TITLE_SQL = common.catalog_sql("""
SELECT t.title, (SELECT min(m.id) FROM master m WHERE lower(m.track_name) = lower(t.title)) AS id
FROM (SELECT DISTINCT title FROM (
        SELECT song_a AS title FROM triplet_checks UNION ALL SELECT song_b FROM triplet_checks
        UNION ALL SELECT song_c FROM triplet_checks) WHERE title IS NOT NULL) t
""")
LOOKUP_BY_LABEL_SQL = common.catalog_sql("""
SELECT l.seed_label,
       (SELECT min(m.id) FROM master m WHERE m.track_name || ' — ' || m.track_artist = l.seed_label) AS id
FROM (SELECT DISTINCT seed_label FROM search_log WHERE seed_label IS NOT NULL) l
""")

_EXTERNAL = """
req_values AS (
  SELECT request_id, unnest(embedding)::DOUBLE AS v, generate_subscripts(embedding, 1) - 1 AS pos
  FROM outside_requests
  WHERE embedding IS NOT NULL AND len(embedding) = 56
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
),
req_z AS (
  SELECT r.request_id, list((r.v - s.mean) / s.std ORDER BY r.pos) AS z
  FROM req_values r JOIN stats s USING (pos) GROUP BY r.request_id
),
external AS (
  SELECT request_id,
         CASE WHEN sqrt(list_sum(list_transform(z, lambda x: x * x))) = 0 THEN z
              ELSE list_transform(z, lambda x: x / sqrt(list_sum(list_transform(z, lambda y: y * y)))) END AS audio
  FROM req_z
)"""
NORMALIZE_EXTERNAL_SQL = common.catalog_sql("SELECT request_id, audio FROM external", _EXTERNAL)
MATCH_EXTERNAL_SQL = common.catalog_sql(f"""
SELECT request_id, rank::INTEGER AS rank, id, distance FROM (
  SELECT e.request_id, c.id, {common.cos_dist_sql('e.audio', 'c.audio')} AS distance,
         row_number() OVER (PARTITION BY e.request_id ORDER BY {common.cos_dist_sql('e.audio', 'c.audio')}, c.id) AS rank
  FROM external e CROSS JOIN space c) WHERE rank <= 10
""", _EXTERNAL)

TRIPLET_CHECK_SQL = common.catalog_sql(f"""
SELECT check_id,
       CASE WHEN error IS NULL THEN mab + lambda_weight * eab END AS score_ab,
       CASE WHEN error IS NULL THEN mac + lambda_weight * eac END AS score_ac,
       CASE WHEN error IS NULL THEN mab END AS meta_ab, CASE WHEN error IS NULL THEN eab END AS emb_ab,
       CASE WHEN error IS NULL THEN mac END AS meta_ac, CASE WHEN error IS NULL THEN eac END AS emb_ac,
       CASE WHEN error IS NULL THEN mab + lambda_weight * eab < mac + lambda_weight * eac END AS a_closer_to_b,
       error
FROM (
  SELECT t.check_id, t.lambda_weight,
         CASE WHEN a.id IS NULL THEN 'song_a' WHEN b.id IS NULL THEN 'song_b' WHEN c.id IS NULL THEN 'song_c' END AS error,
         {common.mse_sql('a.meta', 'b.meta')} AS mab, {common.cos_dist_sql('a.audio', 'b.audio')} AS eab,
         {common.mse_sql('a.meta', 'c.meta')} AS mac, {common.cos_dist_sql('a.audio', 'c.audio')} AS eac
  FROM triplet_checks t
  LEFT JOIN titles ta ON ta.title = t.song_a LEFT JOIN space a ON a.id = ta.id
  LEFT JOIN titles tb ON tb.title = t.song_b LEFT JOIN space b ON b.id = tb.id
  LEFT JOIN titles tc ON tc.title = t.song_c LEFT JOIN space c ON c.id = tc.id)
""", """
titles AS (
  SELECT t.title, (SELECT min(m.id) FROM master m WHERE lower(m.track_name) = lower(t.title)) AS id
  FROM (SELECT DISTINCT song_a AS title FROM triplet_checks UNION SELECT song_b FROM triplet_checks
        UNION SELECT song_c FROM triplet_checks) t WHERE t.title IS NOT NULL
)""")

SEARCH_LOG_RECOMMENDATIONS_SQL = common.catalog_sql(f"""
SELECT request_id, rank::INTEGER AS rank, id, score FROM (
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score, id) AS rank FROM (
  SELECT r.request_id, c.id,
         CASE r.mode WHEN 'mse_only' THEN {common.mse_sql('s.meta', 'c.meta')}
                     WHEN 'cos_only' THEN {common.cos_dist_sql('s.audio', 'c.audio')}
                     ELSE {common.mse_sql('s.meta', 'c.meta')} + r.lambda_weight * {common.cos_dist_sql('s.audio', 'c.audio')}
         END AS score,
         r.top_k
  FROM requests r JOIN space s ON s.id = r.seed_id
  JOIN space c ON c.id <> s.id AND (r.genre IS NULL OR c.playlist_genre = r.genre)
  WHERE r.mode IN ('hybrid', 'mse_only', 'cos_only'))) WHERE rank <= top_k
""", """
requests AS (
  SELECT d.request_id, d.mode, d.lambda_weight, d.top_k,
         CASE WHEN d.genre_filter IS NULL OR d.genre_filter = '' OR d.genre_filter = 'All' THEN NULL
              ELSE d.genre_filter END AS genre,
         coalesce((SELECT min(m.id) FROM master m WHERE m.track_name || ' — ' || m.track_artist = d.seed_label),
                  (SELECT min(m.id) FROM master m WHERE lower(m.track_name) = lower(d.seed_label))) AS seed_id
  FROM (SELECT DISTINCT * FROM search_log) d
)""")
