"""Session helpers: building a session and finding shared scratch storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "riskframe",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    AQE stays on so that joins against small aggregates become broadcasts only
    after their real size is known, skewed partitions are split at run time,
    and a generous ``shuffle_partitions`` is coalesced to partitions of about
    128 MB.  Scans split Parquet into 256 MB partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 * 1024 * 1024))
               .config("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh folder of
    its own; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="riskframe-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session):
    zip it into the shared checkpoint folder and add it to the workers'
    path, as ``--py-files`` would."""
    sc = spark.sparkContext
    if sc.getLocalProperty("riskframe.shipped") == "1" or getattr(sc, "_riskframe_shipped", False):
        return
    import shutil
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = scratch_path(spark, "pyfiles")
    local = target.removeprefix("file:")
    if os.path.isdir(local):
        archive = shutil.make_archive(os.path.join(local, "riskframe"), "zip", os.path.dirname(pkg), "riskframe")
    else:
        tmp = tempfile.mkdtemp(prefix="riskframe-zip-")
        archive = shutil.make_archive(os.path.join(tmp, "riskframe"), "zip", os.path.dirname(pkg), "riskframe")
    sc.addPyFile(archive)
    sc._riskframe_shipped = True
