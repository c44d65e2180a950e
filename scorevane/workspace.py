"""Manage the shared folder that holds job checkpoints and, by default, job outputs.

Reused results are persisted there rather than on executors, so they survive executor loss.
"""

import os
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from scorevane.functions.sql import exprs
from scorevane.session import is_local, session_settings
from scorevane.sources.files import create_temp_dir

_SHARED_FOLDER_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def resolve_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then works in ``$SCOREVANE_WORK_DIR`` or else in its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            local_dir = (
                os.environ.get("SCOREVANE_WORK_DIR")
                or f"{spark.conf.get('spark.sql.warehouse.dir')}/scorevane"
            )
            sc.setCheckpointDir(configured_dir or local_dir)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared folder for this job run."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{resolve_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder."""
    resolve_shared_folder(df.sparkSession)
    return df.checkpoint()


def observe_metrics(df: DataFrame, *metrics: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action on the returned DataFrame."""
    observation = Observation()
    return df.observe(observation, *exprs(*metrics)), observation


def checkpoint_with_metrics(df: DataFrame, *metrics: str) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with the values of ``metrics``, computed in the same pass."""
    df, observation = observe_metrics(df, *metrics)
    return checkpoint(df), observation.get


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder for the lifetime of the application.

    Unlike a checkpoint, the table is compressed and supports column pruning, which suits large results.
    Upstream shuffle files are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    path = f"{create_temp_dir(spark, resolve_shared_folder(spark))}/table"
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store_with_metrics(df: DataFrame, *metrics: str) -> tuple[DataFrame, dict]:
    """Materialize ``df`` as Parquet and return it with the values of ``metrics``, computed in the same pass."""
    df, observation = observe_metrics(df, *metrics)
    return stored(df), observation.get
