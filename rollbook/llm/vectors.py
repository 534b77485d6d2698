"""Shared helpers for the two vector searches: input validation, tiling and top-k ranking.

Inputs have ``vec_id`` (long) and ``embedding`` columns. Rows are dropped if the id or vector is null, or if any
component is null or non-finite. Shorter vectors are zero-padded. Each valid row is a candidate for every query with
a different id, so duplicate rows can produce duplicate matches. Queries are deduplicated by id, keeping the
lexicographically smallest vector. Other columns are ignored. The result is empty if there are no queries or no candidates.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.tiles import plan_tile_grid, cogroup_tiles

SearchFunction = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class TilingConfig:
    """The approximate number of points and queries a task holds in memory at a time."""

    points: int = 8192
    queries: int = 4096


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``vector`` for rows with a non-null id and only finite components."""
    typed = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    all_finite = F.forall(
        "vector", lambda x: F.isnotnull(x) & (F.abs(x) < float("inf"))
    )
    return typed.filter(F.isnotnull("vec_id") & all_finite)


def deduplicate_by_id(queries: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest ``vector`` for each ``vec_id``."""
    return queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def search_tiles(
    points: DataFrame,
    queries: DataFrame,
    search_fn: SearchFunction,
    score_type: str,
    tiling: TilingConfig,
) -> DataFrame:
    """Apply ``search_fn`` to each tile, covering every query-point pair within a ``cell`` exactly once.

    A cell's points are hash-partitioned into slices and its queries into blocks, sized from the actual row counts. A
    tile is one slice and one block. The hash includes the id, so tiles stay small even if most vectors are equal.
    The number of cells must be small enough to broadcast the tile grid.
    """
    tile_grid = F.broadcast(
        plan_tile_grid(
            points, queries, F.count("*") / tiling.points, F.count("*") / tiling.queries
        )
    )

    def search_tile(tile_points: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return (
            search_fn(tile_points, tile_queries)
            if len(tile_points) and len(tile_queries)
            else pa.table({})
        )

    tiles = cogroup_tiles(points, queries, tile_grid, F.xxhash64("vec_id", "vector"))
    return tiles.applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )


def rank_top_k(candidates: DataFrame, k: int, sort_order: Column) -> DataFrame:
    """Return the top ``k`` rows per query with their ``rank``. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(sort_order, "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def to_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = [np.zeros((len(column), width)) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices


def build_result_table(
    query_ids: np.ndarray, matches: list[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Build a tile's result table from each query's matched ids and scores."""
    ids, scores = zip(*matches)
    repeated_query_ids = query_ids.repeat([len(match_ids) for match_ids in ids])
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
