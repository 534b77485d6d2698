"""Cogroup queries and indexed rows into tiles that keep task size bounded, even for skewed cells."""

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

_TILE_KEY = ["cell", "slice", "block"]


def plan_tile_grid(
    indexed: DataFrame, queries: DataFrame, slices_agg: Column, blocks_agg: Column
) -> DataFrame:
    """Compute slice and block counts from the given aggregate expressions for each ``cell`` present in both inputs."""
    slice_counts = indexed.groupBy("cell").agg(F.ceil(slices_agg).alias("slices"))
    return slice_counts.join(
        queries.groupBy("cell").agg(F.ceil(blocks_agg).alias("blocks")), "cell"
    )


def cogroup_tiles(
    indexed: DataFrame, queries: DataFrame, tile_grid: DataFrame, partition_hash: Column
) -> PandasCogroupedOps:
    """Cogroup each slice of a cell's indexed rows with each block of its queries, so every pair occurs exactly once.

    Args:
        tile_grid: The output of ``plan_tile_grid``.
        partition_hash: Hash expression that assigns rows to slices or blocks.
    """

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(tile_grid, "cell").withColumn(
            salt_col, F.pmod(partition_hash, F.col(f"{salt_col}s"))
        )
        salted = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        return salted.select(
            *(F.col(name).alias(name) for name in (*df.columns, "slice", "block"))
        )

    return (
        assign_tiles(indexed, "slice", "block")
        .groupBy(_TILE_KEY)
        .cogroup(assign_tiles(queries, "block", "slice").groupBy(_TILE_KEY))
    )
