"""Session helpers: shared work folders and lineage cuts.

Jobs that write intermediate files or cut lineage use the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by every executor,
unlike a machine-local temporary folder, so lost executors can be replaced
without losing the written data.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a job must not fall back to a
    machine-local folder on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return base.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/quarry-work/{name}-{uuid.uuid4().hex[:12]}"


def kept_path(spark: SparkSession, name: str, source: str) -> str:
    """The path below the shared folder where jobs over one ``source`` folder keep ``name``.

    Unlike a work path it is the same in every run, so a later job finds what an
    earlier one left: stream progress, fitted models, prepared data.
    """
    return f"{shared_dir(spark)}/quarry-kept/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}/{name}"


def keep(spark: SparkSession, name: str, source: str, path: str) -> None:
    """Note that ``path`` now holds ``name`` for a source folder."""
    spark.createDataFrame([(time.time_ns(), path)], "kept_at long, path string").write.mode("append").parquet(
        kept_path(spark, name, source))


def kept(spark: SparkSession, name: str, source: str) -> str | None:
    """The path that was last kept under ``name`` for a source folder, if any."""
    try:
        notes = spark.read.schema("kept_at long, path string").parquet(kept_path(spark, name, source))
    except AnalysisException:  # nothing was kept so far
        return None
    last = notes.orderBy(F.desc("kept_at")).first()
    return last and last.path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder so ``checkpoint()`` works."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/quarry-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably and return it with a short plan.

    Used between the rounds of iterative jobs.  ``checkpoint`` writes to the
    shared folder, so the data survives the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
