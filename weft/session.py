"""Session helpers: a configured SparkSession and the shared work folders a job may write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "weft", conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with UTC time, adaptive execution and the UI off.

    ``conf`` entries override the defaults. On a cluster, leave ``master`` unset and let
    spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    Raises when neither is set: iterative jobs must cut lineage in a folder every executor sees.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder")
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared work root for one run of a job that writes files.

    The root is ``weft.work.dir`` when set, else a ``weft-work`` folder beside the checkpoints.
    Each call returns a fresh path, so reruns never touch another run's output.
    """
    root = spark.conf.get("weft.work.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/weft-work"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the truncated frame.

    Used by iterative jobs once per round so plans stay small and a lost executor only costs
    the current round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
