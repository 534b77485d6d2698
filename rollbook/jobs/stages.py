"""Shared job utilities for running independent writes concurrently and detecting incomplete output.

A job writes several folders, which the file system cannot replace atomically. Each job therefore keeps a
status file next to them, set to 'unfinished' from before the first write until the last one completes.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.rows import create_literal_df
from rollbook.sources import files
from rollbook.sources.csv_folders import read_typed

_STATUS_FILE = "_status"
_FINISHED, _UNFINISHED = "finished", "unfinished"


class UnfinishedInputError(RuntimeError):
    """The upstream job that writes an input folder is still running or stopped before completing."""


def csv_dataset_path(folder: str, dataset: str) -> str:
    """Return the path of a cleaned table or report within a job's output folder."""
    return files.join(folder, f"{dataset}_csv")


@contextmanager
def writing(spark: SparkSession, folder: str, targets: Iterable[str]) -> Iterator[None]:
    """Mark an output folder as unfinished until the ``with`` block exits successfully.

    If any path in ``targets`` is unsafe to overwrite, fail before modifying the folder.
    """
    for target in targets:
        files.require_safe_overwrite(spark, target)
    status_path = files.join(folder, _STATUS_FILE)
    files.write_text(spark, status_path, _UNFINISHED)
    yield
    files.write_text(spark, status_path, _FINISHED)


def is_unfinished(spark: SparkSession, folder: str) -> bool:
    """Return whether a job started writing the folder but has not finished. Other tools write no status file."""
    return files.read_text(spark, files.join(folder, _STATUS_FILE)) not in (
        None,
        _FINISHED,
    )


def check_inputs(spark: SparkSession, folder: str, paths: Iterable[str]) -> None:
    """Fail unless all paths in an input folder exist and are completely written."""
    paths = list(paths)
    files.require_paths(spark, paths)
    # An interrupted Spark write leaves '_temporary' behind, regardless of which application started it.
    unfinished_paths = [
        path for path in paths if files.exists(spark, files.join(path, "_temporary"))
    ]
    if unfinished_paths or is_unfinished(spark, folder):
        raise UnfinishedInputError(
            f"Not completely written: {', '.join(unfinished_paths) or folder}"
        )


def run_concurrently(spark: SparkSession, actions: Mapping[str, Callable]) -> dict:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def read_datasets(
    spark: SparkSession, folder: str, datasets: Iterable[str]
) -> dict[str, DataFrame]:
    """Read cleaned tables or reports from a job's output folder, restoring their column types."""
    return run_concurrently(
        spark,
        {
            name: partial(read_typed, spark, csv_dataset_path(folder, name))
            for name in datasets
        },
    )


def build_count_report(
    spark: SparkSession, **counts_by_stage: Mapping[str, int]
) -> DataFrame:
    """Return a job's row counts by stage and dataset."""
    rows = [
        (stage, dataset, count)
        for stage, counts in counts_by_stage.items()
        for dataset, count in counts.items()
    ]
    return create_literal_df(
        spark, rows, "stage string, dataset string, row_count bigint"
    )
