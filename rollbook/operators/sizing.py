"""Aggregation with bounded task sizes, for tables whose grouping keys are nearly unique.

Spark runs a partial aggregation before the shuffle. For such tables this does not reduce the data and keeps an entire
file split in memory, about 20 million rows for a compressed split. This module repartitions the rows first instead.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.rows import aggregate, select_columns

ROWS_PER_TASK = 1_000_000

# Number of rows sampled per task, and the fraction of a task's rows at which a key is considered hot.
_SAMPLES_PER_TASK = 1000
_HOT_KEY_FRACTION = 0.25

# Approximate memory cost of a row during aggregation, relative to a row buffered for a shuffle.
_GROUPING_COST = 3


def aggregate_in_partitions(
    table: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    dealt_by: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Group ``transform(table)`` by ``keys`` and compute the named aggregations in tasks of bounded size.

    Hot keys are partially aggregated before the shuffle to avoid skewed tasks. The table is counted eagerly,
    and sampled if it is large. This only affects the execution plan and never changes the result.

    Args:
        transform: Row-wise parsing and filtering. Applied after counting and sampling so they avoid its cost.
        dealt_by: Subset of ``keys`` to repartition by. Groups with the same values share a partition, unless hot.
    """

    def aggregate_by_keys(df: DataFrame) -> DataFrame:
        return (
            aggregate(df, keys, **aggregations)
            if aggregations
            else select_columns(df, *keys).distinct()
        )

    rows = transform(table)
    if table.isStreaming or (row_count := table.count()) <= ROWS_PER_TASK:
        return aggregate_by_keys(rows)
    num_partitions = _choose_partition_count(table, row_count)
    key_hash = F.xxhash64(*dealt_by)
    fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    sample_counts = transform(table.sample(fraction, seed=0)).groupBy(key_hash).count()
    hot_hashes = [
        value
        for value, _ in sample_counts.filter(
            F.col("count") >= fraction * ROWS_PER_TASK * _HOT_KEY_FRACTION
        ).collect()
    ]
    if not hot_hashes:
        return aggregate_by_keys(rows.repartition(num_partitions, *dealt_by))
    return aggregate_by_keys(
        rows.filter(~key_hash.isin(hot_hashes)).repartition(num_partitions, *dealt_by)
    ).union(aggregate_by_keys(rows.filter(key_hash.isin(hot_hashes))))


def _choose_partition_count(table: DataFrame, size: int) -> int:
    """Choose one partition per ``ROWS_PER_TASK`` rows, unless fewer, larger partitions use less memory.

    By default, Spark streams shuffle writes for up to 200 partitions. Above that, each task first buffers its entire
    file split. The count is therefore capped at that threshold until a partition would use more memory than a split.
    """
    sc = table.sparkSession.sparkContext
    target_partitions = math.ceil(size / ROWS_PER_TASK)
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        sc.defaultParallelism <= bypass_threshold < target_partitions
        and table.rdd.getNumPartitions() * _GROUPING_COST < bypass_threshold
    ):
        return bypass_threshold
    return max(target_partitions, sc.defaultParallelism)
