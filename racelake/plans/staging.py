"""Materialising intermediate tables to cut lineage.

An intermediate read by several consumers (the cleaned table feeds the fact
and two dimensions) is written once as Parquet under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and read back. The read-back
table has real file statistics, so the planner sizes joins on it correctly,
its scans prune columns and push filters, and a lost executor re-reads files
instead of re-running the whole cleaning lineage.
"""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and return the stored copy.

    Raises ValueError if the session has no checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{_new_folder(_root(spark))}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _root(spark: SparkSession) -> str:
    root = shared_checkpoint_dir(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder: tables are stored there")
    return root


def _new_folder(root: str) -> str:
    return f"{root.rstrip('/')}/racelake-stage-{uuid.uuid4().hex}"


def _remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this module created, through the cluster's file
    system (works for HDFS, object stores and local paths alike)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def staged_for_block(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Store ``df`` like :func:`stage` for the duration of a ``with`` block
    and delete the stored copy when the block ends.

    For intermediates whose readers all finish inside the block (for
    example a view that is itself stored before the block ends), so that
    repeated runs do not pile up copies of large tables under the
    checkpoint folder. Only the folder created here is removed.
    """
    spark = df.sparkSession
    folder = _new_folder(_root(spark))
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    try:
        yield spark.read.parquet(f"{folder}/{name}")
    finally:
        # The block's result is already stored; a failed cleanup leaves the
        # copy behind but must neither fail the job nor hide its error.
        try:
            _remove_folder(spark, folder)
        except Exception as err:
            warnings.warn(f"could not remove stored intermediate {folder}: {err}", stacklevel=2)
