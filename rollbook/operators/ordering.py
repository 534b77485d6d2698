"""Global row numbering, ranking and sampling without sorting a whole table in a single partition."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.sources.scratch import materialize

_MAX_BIGINT = 2**63 - 1

# monotonically_increasing_id() stores the row index in its lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33

# Hash bits resolved per sampling pass, so each pass collects at most 1,024 bucket counts.
_BITS_PER_PASS = 10


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, ordered by columns that uniquely identify a row.

    Each range partition is numbered independently and then offset by the row counts of the preceding
    partitions. Only those counts, one per partition, are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    if after + sum(sizes.values()) > _MAX_BIGINT:
        raise OverflowError(
            f"There is no room for {sum(sizes.values())} numbers after {after}"
        )
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=after,
        )
    )
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), partition_id)
    return indexed_df.withColumn(
        output_col, offset + F.col(output_col) % 2**_ROW_BITS + 1
    )


def rank_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each value's descending ``rank`` within its group, and the group's row count as ``size``.

    Rows are counted per value before ranking, so the window processes each value once. This suits
    low-cardinality columns, such as rounded scores, regardless of group size.
    """
    counts = df.groupBy(*group_cols, value_col).count()
    window = Window.partitionBy(*group_cols)
    running_count = F.sum("count").over(window.orderBy(F.desc(value_col)))
    return counts.select(
        *group_cols,
        value_col,
        (running_count - F.col("count") + 1).alias("rank"),
        F.sum("count").over(window).alias("size"),
    )


def exact_sample(
    df: DataFrame, key: str, fraction: float, seed: int, sort_limit: int = 10_000
) -> DataFrame:
    """Return a uniform sample of exactly ``fraction`` of the rows, rounded down but at least one.

    Selects the rows with the smallest hashes of ``seed`` and ``key``, which must be unique, so the sample
    is independent of the physical layout. Histograms of the hash narrow down the cutoff until its bucket
    holds at most ``sort_limit`` rows. Only that bucket is sorted; the other rows are simply filtered.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    key_hash = F.xxhash64(F.lit(seed), key)
    cutoff_df, rows_needed = df, None
    for shift in [*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0]:
        bucket = F.shiftright(key_hash, shift)
        histogram = sorted(cutoff_df.groupBy(bucket).count().collect())
        if not histogram:
            return df
        if rows_needed is None:
            rows_needed = max(
                1,
                math.floor(
                    Fraction(str(fraction)) * sum(size for _, size in histogram)
                ),
            )
        cutoff_bucket, size, rows_needed = _find_bucket(histogram, rows_needed)
        cutoff_df = df.filter(bucket == cutoff_bucket)
        if size <= sort_limit:
            break
    return df.filter(bucket < cutoff_bucket).unionByName(
        cutoff_df.orderBy(key_hash, key).limit(rows_needed)
    )


def _find_bucket(
    histogram: Sequence[tuple[int, int]], position: int
) -> tuple[int, int, int]:
    """Return the bucket containing a 1-based row position, its size, and the position within it."""
    for bucket, size in histogram:
        if position <= size:
            return bucket, size, position
        position -= size
    raise ValueError("The table changed while it was sampled")
