"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.rows import compute_once


def join_dimension(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    No broadcast is forced: Spark broadcasts the dimension if its size is under the session's
    threshold. Otherwise both sides are shuffled and adaptive query execution (AQE) splits skewed partitions.
    AQE does so only if both sides come directly from a shuffle, and a dimension that was just grouped
    by the join key would skip its shuffle. Recomputing the key hides that partitioning from the planner.

    AQE also skips the split if the result is next grouped by the same keys. Aggregate first in that case.
    """
    return facts.join(
        compute_once(dimension, **{key: F.expr(key) for key in join_keys}),
        list(join_keys),
        how,
    )


def join_one_to_one(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables that each have one row per key.

    Tables that were just grouped by the join key are co-partitioned, so a sort-merge join needs no
    shuffle. The hint keeps Spark from broadcasting one side because its compressed source looks small.
    """
    return left.join(right.hint("merge"), list(join_keys), how)
