"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """This session's folder in ``spark.checkpoint.dir``.

    A session without that setting runs on one machine and gets a new local folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors cost no recomputation.

    The shuffle files it took are removed at once instead of with the session's next clean-up.
    """
    conf = df.sparkSession.conf
    shared_folder(df.sparkSession)
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(REMOVE_SHUFFLES, before)
