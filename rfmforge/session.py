"""Spark session settings the library relies on, and the checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rfmforge.files import remove


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "rfmforge",
                  **extra_conf: str) -> SparkSession:
    """Session with UTC time, ANSI SQL and adaptive execution.

    Timestamps in the invoice tables carry no zone; pinning the session zone to UTC makes the
    day and month arithmetic independent of the machine.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in extra_conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


_SHIPPED: set[str] = set()


def runs_locally(spark: SparkSession) -> bool:
    """Whether the session's tasks run in the driver's own process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Vectorized per-partition steps (``mapInPandas``) run library helpers inside the workers.
    In local mode the package is zipped once per application and added with ``addPyFile``; a
    cluster deployment ships it with the job (``--py-files`` or the executors' environment), so
    nothing is written to a machine-local folder there.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not runs_locally(spark):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="rfmforge-pkg-"), "rfmforge.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only where the session has none.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and must be shared storage.
    Only a local-mode session without that setting gets a fresh folder of its own.
    """
    ship_package(spark)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not runs_locally(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="rfmforge-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


_STAGE_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but in one job, and the re-read table keeps column
    pruning and filter pushdown for every later job. Used where later jobs must see exactly the
    same rows and partitions (distributed ranks), and where many jobs reuse one stage. The files
    live in shared storage, so the table survives the loss of any executor.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    stage = spark.read.parquet(path)
    _STAGE_PATHS[stage] = path
    return stage


def drop_stages(*stages: DataFrame) -> None:
    """Delete the files of tables that ``checkpointed`` returned, once nothing reads them again."""
    for stage in stages:
        remove(stage.sparkSession, _STAGE_PATHS.pop(stage))


PARTS_PER_SPLIT = 16    # a split of 128 MB of Parquet files may hold over ten million lines


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt by ``columns`` over enough partitions to group each one in memory.

    Grouping rows that hardly ever repeat before they are dealt fills a task's memory in vain and
    spills. ``rows`` must come straight from a table: its splits are counted without running a job.
    """
    parts = PARTS_PER_SPLIT * rows.rdd.getNumPartitions()
    if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(parts, *columns)
    return rows.repartition(*columns)
