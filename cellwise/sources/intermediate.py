"""Intermediate tables in the folder that every executor of the cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cellwise.sources.files import COMPRESSION


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors can reach.

    Only a session that runs in one local process may do without the setting; it
    gets a fresh temporary folder. On a cluster a missing setting is an error, as
    executors would write to disks of their own.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cellwise-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_path(spark: SparkSession, what: str) -> str:
    """An unused path for a table of this run below the shared folder."""
    return f"{shared_folder(spark)}/{what}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, what: str) -> DataFrame:
    """The same rows, written once and read back.

    Later steps start from the written table: nothing above it runs twice, and a
    lost executor costs no more than rereading a file.
    """
    path = new_path(df.sparkSession, what)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
