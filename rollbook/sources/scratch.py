"""Scratch storage in the cluster's shared checkpoint directory.

Reused results and the intermediate results of iterative algorithms are written here as Parquet.
They survive executor loss and give Spark accurate size statistics for planning later joins.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.operators.rows import observe_metrics
from rollbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Create a uniquely named scratch directory that is deleted when the application exits."""
    folder = _create_scratch_dir(spark)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a uniquely named scratch directory that is deleted when the ``with`` block exits."""
    folder = _create_scratch_dir(spark)
    try:
        yield folder
    finally:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(
    frame: DataFrame, folder: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to ``folder`` or a new scratch directory and read it back, truncating its lineage.

    Args:
        spark: The session used to read the result; defaults to the DataFrame's own. Pass this for a
            micro-batch to switch away from the stream's session, which has adaptive query execution disabled.
    """
    spark = spark or frame.sparkSession
    path = files.join(folder or new_folder(spark), uuid.uuid4().hex)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(
    frame: DataFrame, folder: str | None = None, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the aggregate metrics observed during the write."""
    observed_df, observation = observe_metrics(frame, **measures)
    return materialize(observed_df, folder), observation.get


class IterationCheckpointer:
    """Checkpoints each iteration of an algorithm, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, frame: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
        """Write a checkpoint with ``materialize_measured``, then delete the one returned by the previous call."""
        previous_folder, self._folder = self._folder, new_folder(frame.sparkSession)
        result = materialize_measured(frame, self._folder, **measures)
        if previous_folder:
            file_system, hadoop_path = files.resolve_hadoop_path(
                frame.sparkSession, previous_folder
            )
            file_system.delete(hadoop_path, True)
        return result


def _create_scratch_dir(spark: SparkSession) -> str:
    folder = files.join(get_checkpoint_dir(spark), f"rollbook-{uuid.uuid4().hex}")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return folder
