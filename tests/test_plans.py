"""Physical plans: pruning and pushdown reach the scans, and no wide job hides a single-task step."""

from __future__ import annotations

import os
import tempfile

from conftest import data_folder
from sonara.operators import catalog
from sonara.plans import catalog_jobs, ingest_jobs
from sonara.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_manifest_batch_prunes_to_one_batch_folder(spark):
    root = data_folder("sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="sonara-plan-"), "manifest")
    ingest_jobs.build_manifest_job(spark, root, manifest_dir=path).count()
    plan = plan_of(ingest_jobs.manifest_batch_job(spark, root, 1, manifest_dir=path))
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "batch" in partition_filters and "= 1" in partition_filters


def test_key_job_reads_only_the_columns_it_needs(spark):
    plan = plan_of(catalog_jobs.safe_key_job(spark, data_folder("sf0.01")))
    schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert {f.split(":")[0] for f in schema.split(",")} == {"line_no", "track_name", "track_artist"}


def test_media_scan_pushes_its_filters(spark):
    plan = plan_of(ingest_jobs.scan_media_files_job(spark, data_folder("sf0.01")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "length" in pushed


def test_vectors_are_never_sorted(spark):
    root = data_folder("sf0.01")
    features = tables.read_table(spark, root, "audio_features")
    for rows in (catalog.master_candidates(tables.read_table(spark, root, "processed_tracks"), features),
                 catalog.first_rows(features, "track_id", "row_no")):
        plan = plan_of(rows)
        assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortOrder", "")
