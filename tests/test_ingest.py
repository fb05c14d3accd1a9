"""Manifest, pending list, failure log and progress laws on the table folders."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd

from conftest import data_folder
from sonara.plans import ingest_jobs


def fresh_dir():
    return tempfile.mkdtemp(prefix="sonara-test-")


def test_manifest_laws_and_reuse(spark):
    root = data_folder("sf0.01")
    path = os.path.join(fresh_dir(), "manifest")
    manifest = ingest_jobs.build_manifest_job(spark, root, manifest_dir=path).collect()
    n = len(manifest)
    assert sorted(r["ordinal"] for r in manifest) == list(range(n))
    assert all(r["batch"] == r["ordinal"] // 1000 for r in manifest)
    unprocessed = ingest_jobs.tables.read_table(spark, root, "tracks").join(
        ingest_jobs.tables.read_table(spark, root, "processed_tracks").select("track_id"), "track_id", "left_anti")
    assert n == unprocessed.count()
    # A second folder built with the same seed gets the same ordinals.
    again = ingest_jobs.build_manifest_job(spark, root, manifest_dir=os.path.join(fresh_dir(), "m2")).collect()
    assert {r["line_no"]: r["ordinal"] for r in again} == {r["line_no"]: r["ordinal"] for r in manifest}
    # An existing manifest is reused, even for another catalog.
    reused = ingest_jobs.build_manifest_job(spark, data_folder("sf0.001"), manifest_dir=path).collect()
    assert {r["line_no"]: r["ordinal"] for r in reused} == {r["line_no"]: r["ordinal"] for r in manifest}


def test_batches_partition_the_manifest(spark):
    root = data_folder("sf0.1")
    path = os.path.join(fresh_dir(), "manifest")
    total = ingest_jobs.build_manifest_job(spark, root, manifest_dir=path).count()
    sizes = []
    b = 0
    while True:
        n = ingest_jobs.manifest_batch_job(spark, root, b, manifest_dir=path).count()
        if n == 0:
            break
        sizes.append(n)
        b += 1
    assert sum(sizes) == total
    assert all(s == 1000 for s in sizes[:-1])


def test_pending_is_manifest_minus_done(spark):
    root = data_folder("sf0.01")
    path = os.path.join(fresh_dir(), "manifest")
    manifest = ingest_jobs.build_manifest_job(spark, root, manifest_dir=path)
    done = {r["safe_name"] for r in ingest_jobs.done_keys_job(spark, root).collect()}
    want = {r["line_no"] for r in manifest.collect() if r["safe_name"] is not None and r["safe_name"] not in done}
    pending = ingest_jobs.pending_downloads_job(spark, root, manifest_dir=path).collect()
    assert {r["line_no"] for r in pending} == want
    one = ingest_jobs.pending_downloads_job(spark, root, batch=0, manifest_dir=path).collect()
    assert {r["line_no"] for r in one} == {r["line_no"] for r in pending if r["batch"] == 0}
    progress = ingest_jobs.batch_progress_job(spark, root, manifest_dir=path).collect()
    assert sum(r["total"] for r in progress) == manifest.count()
    assert sum(r["pending"] for r in progress) == len(pending)
    assert all(r["done"] == r["total"] - r["pending"] for r in progress)


def parse_like_a_reader(lines):
    out = {}
    for line_no, line in lines:
        try:
            obj = json.loads(line.strip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(obj, dict) and obj.get("track_name") is not None and obj.get("artist_name") is not None:
            out[line_no] = (obj["track_name"], obj["artist_name"], obj.get("query"), obj.get("error"))
    return out


def test_scan_failure_log_matches_a_json_reader(spark):
    for folder in ("odd", "sf0.01"):
        root = data_folder(folder)
        raw = pd.read_parquet(os.path.join(root, "failure_log.parquet"))
        want = parse_like_a_reader(zip(raw["line_no"], raw["line"]))
        got = {r["line_no"]: (r["track_name"], r["artist_name"], r["query"], r["error"])
               for r in ingest_jobs.scan_failure_log_job(spark, root).collect()}
        assert got == want


def test_only_strict_json_objects_with_string_names_count(spark):
    """Made-up log lines: invalid ones that lenient parsers accept, and valid ones of odd form."""
    good = '{"track_name":"a","artist_name":"b","error":5}'
    lines = [good, f" \t{good}\r", good.replace('"', "'"), good + " junk }", good + "," + good, good + "}", good + "]", f"[{good}]", "", None,
             good[:-1], '{"track_name":1,"artist_name":{"x":2}}', '{"track_name":null,"artist_name":"b"}', '{"track_name":"\\u00e9","artist_name":"b"}']
    table = spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")
    entries = sorted(tuple(r) for r in ingest_jobs.tables.parse_failure_lines(table).collect())
    strings = [(0, "a", "b", None, "5"), (1, "a", "b", None, "5"), (13, "é", "b", None, None)]
    assert entries == sorted([*strings, (11, "1", '{"x":2}', None, None)])
    assert sorted(tuple(r) for r in ingest_jobs.tables.parse_failure_lines(table, strings_only=True).collect()) == strings


def part_lines(folder):
    """Lines of every part, in the order of part and file names."""
    found = []
    for part in sorted(os.listdir(folder)):
        for name in sorted(n for n in os.listdir(os.path.join(folder, part)) if n.startswith("part-")):
            with open(os.path.join(folder, part, name), encoding="utf-8", newline="\n") as lines:
                found += lines.read().split("\n")[:-1]
    return found


def test_a_half_written_manifest_is_built_again(spark):
    root = data_folder("odd")
    path = os.path.join(fresh_dir(), "manifest")
    want = ingest_jobs.build_manifest_job(spark, root, manifest_dir=path).count()
    (part,) = os.listdir(path)
    os.remove(os.path.join(path, part, "_SUCCESS"))
    os.remove(next(os.path.join(d, n) for d, _, names in os.walk(os.path.join(path, part)) for n in names if n.endswith(".parquet")))
    assert ingest_jobs.build_manifest_job(spark, root, manifest_dir=path).count() == want
    assert len(os.listdir(path)) == 2


def test_classify_failure_one_row_per_attempt(spark):
    rows = ingest_jobs.classify_failure_job(spark, data_folder("odd")).collect()
    assert len(rows) == len({r["attempt_id"] for r in rows})
