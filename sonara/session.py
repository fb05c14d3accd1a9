"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sonara") -> SparkSession:
    """A local session with the settings the library expects (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_BASE: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Base of the shared folder for checkpoints, job outputs and job state.

    On a cluster this is ``spark.checkpoint.dir`` (visible to every executor).
    Only when nothing is configured, as in local development and tests, a
    fresh folder is created once per context.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(sc._jsc)
    if key not in _LOCAL_BASE:
        _LOCAL_BASE[key] = tempfile.mkdtemp(prefix="sonara-work-")
    return _LOCAL_BASE[key]


def work_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this context (set under the shared folder when unset)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
    return sc.getCheckpointDir()


def state_path(spark: SparkSession, name: str, *scope: str) -> str:
    """A stable location for state a job keeps between runs (a manifest, a log, a stream).

    The same name and scope (such as the input folder) give the same path on
    every run that shares the configured folder.
    """
    import hashlib

    tag = hashlib.md5("\x00".join(scope).encode("utf-8")).hexdigest()[:12] if scope else "default"
    return os.path.join(shared_dir(spark), "state", f"{name}-{tag}")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared work folder.

    A checkpoint survives the loss of executors (unlike a cache or a local
    checkpoint), so a long job never recomputes a finished stage from scratch.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows of decoded audio that are read and handed to Python together. One can hold millions of samples.
LARGE_ROWS = 4


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """What runs inside reads and hands over very large rows a few at a time.

    By default a Parquet reader decodes 4,096 rows together and Python gets up to 10,000,
    which no executor can hold if each row is the sound of a clip.
    """
    names = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, str(LARGE_ROWS))
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one job output under the shared work folder."""
    return os.path.join(shared_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[int] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``), once per context.

    Jobs that run NumPy code on executors (Arrow-batched ``mapInPandas`` and
    ``applyInPandas``) pickle functions of this package by reference, so each
    worker must be able to import it. A cluster that installs the package on
    its executors needs nothing; otherwise the driver zips the package and
    Spark distributes it with the job's other files.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED or sc.getConf().get("spark.sonara.shipCode", "true").lower() == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sonara-code-"), "sonara.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
