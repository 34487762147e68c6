"""Lineage cuts: tables that are written once for several readers.

Lineage is cut by writing the table as Parquet under the folder the session
names in ``spark.checkpoint.dir`` (a shared file system on a cluster) and
reading it back, never with local checkpoints, so a lost executor only costs a
recomputation of the stage that reads the written files.  A written table is
computed once (an RDD checkpoint of an unpersisted DataFrame computes it twice:
once for the action, once for the checkpoint files), and its read-back gets
column pruning, filter pushdown and file-size statistics for join planning.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None on a cluster that has none.

    A session on a single machine without one gets a new temporary folder.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="staffmetrics-"))
        folder = context.getCheckpointDir()
    return folder


def new_table_path(spark: SparkSession) -> str:
    """A folder for a written table that no other table uses; fails on a cluster that names no checkpoint folder."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return f"{folder.rstrip('/')}/tables/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several statistics or outputs re-read.

    Writes the table once as Parquet in a fresh folder under the session's
    checkpoint folder and returns its read-back.  Readers may rely on the rows
    staying as they were written, so a cluster without such a folder is an error.
    """
    path = new_table_path(df.sparkSession)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
