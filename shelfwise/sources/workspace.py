"""Where jobs write their tables: the cluster's shared checkpoint folder.

Jobs that must persist results (model files, quarantine tables, stored lists)
or cut a long lineage write under ``spark.checkpoint.dir``, which on a cluster
names shared storage that survives the loss of an executor.  Each run gets a
fresh sub-folder, so a job only ever overwrites paths it created itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a local-mode session without one gets a private temporary folder;
    a cluster session must name shared storage in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shelfwise jobs")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/shelfwise/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back.

    Reading back gives later steps a short lineage that does not depend on
    recomputing (possibly non-deterministic) upstream stages after a failure.
    An existing ``path`` is an error: nothing already there is replaced.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
