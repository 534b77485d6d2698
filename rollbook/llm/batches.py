"""Helpers for the NumPy and Arrow code that runs on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MiB unless the session already sets a limit.

    Each task holds several off-heap copies of a batch. At Spark's default limit, which text data does reach, that
    adds up to hundreds of megabytes per executor.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply a function to chunks of a text column, passed as Arrow arrays of UTF-8 bytes.

    Values are never split. A chunk holds a few megabytes or one larger value, so the function's memory usage does
    not depend on the session config.
    """
    use_small_batches(SparkSession.active())

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            byte_offsets = offsets(pc.binary_length(batch).fill_null(0).to_numpy())[:-1]
            for start, length in zip(*find_runs(byte_offsets // _BATCH_BYTES)):
                yield func(batch.slice(start, length))

    # Mark the UDF nondeterministic, or Spark evaluates it once for a filter and again for the following projection.
    return F.arrow_udf(
        apply_in_chunks, from_arrow_type(return_type)
    ).asNondeterministic()(text.cast("binary"))


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values, mapping nulls to empty strings and invalid bytes to the replacement character."""
    return [text.decode(errors="replace") if text else "" for text in texts.to_pylist()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
