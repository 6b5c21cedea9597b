"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_local_temp_folder(spark)
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/crewtally-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return the result with its lineage truncated."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but round-trip through Parquet, for iterative algorithms.

    A checkpoint inherits its plan's size estimate, which each iteration's joins multiply until
    query planning stalls. A Parquet table's estimate is based on its actual size.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Trigger a JVM GC so that Spark cleans up shuffles and broadcasts from finished iterations.

    Spark waits for their references to be garbage collected, which can otherwise take 30 minutes.
    """
    spark.sparkContext._jvm.System.gc()


def _get_local_temp_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="crewtally-")
