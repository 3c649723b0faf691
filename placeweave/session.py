"""Session helpers: building a local session and locating shared work folders.

Jobs that must cut lineage or persist a result write into a folder the cluster
shares.  That folder comes from the session: ``spark.checkpoint.dir`` (or the
checkpoint directory already set on the SparkContext).  Only a local-mode
session without one gets a fresh folder of its own, so tests and local runs
work out of the box; on a cluster a missing setting is an error, because a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.placeweave.outputDir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "placeweave") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed.

    Reads ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory.
    When neither is set and the master is local, a fresh folder under the
    system temporary directory is created and registered; otherwise a
    ``RuntimeError`` asks for the setting.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: the server reads spark.checkpoint.dir itself.
        if conf_dir:
            return conf_dir
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    current = sc.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="placeweave-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and files the jobs write.

    ``spark.placeweave.outputDir`` wins; otherwise a folder beside the shared
    checkpoint directory.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/placeweave-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`output_root` for a named result."""
    return "/".join([output_root(spark), *parts])


def job_path(spark: SparkSession, folder: str, job: str, *parts: str) -> str:
    """Where ``job`` keeps what it writes for the input tables in ``folder``.

    Every job and input folder has a path of its own, so a result that is
    still to be read is replaced only by a rerun of the same job on the same
    input.
    """
    return output_path(spark, job, hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16], *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the output root (for round-trip checks)."""
    return output_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet input table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with
    its lineage cut, so later steps reuse it instead of recomputing it and a
    lost executor does not replay the whole plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_partitioned(df, *keys: str):
    """``df`` in executor memory (spilling to disk), partitioned by ``keys``, for
    loops that read it many times.

    The number of tasks is fixed to that of a shuffle, since adaptive execution
    would otherwise keep a compact table in very few of them.  Grouping by
    ``keys`` then needs no shuffle.  A lost block is worked out again.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys).persist(StorageLevel.MEMORY_AND_DISK)
