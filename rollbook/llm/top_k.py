"""Exact top-k inner product search using columnar branch and bound (de Vries, Mamoulis, Nes and Kersten, 2002).

A tile's points are vertically partitioned into blocks of dimensions. Each query accumulates its inner products block
by block, starting with its largest-norm blocks. By the Cauchy-Schwarz inequality, the remaining blocks can add at most
the product of the remaining query and point norms. After each block, candidates that cannot reach the current k-th
best score are pruned. Scores are integers, so ties are exact and there is no rounding error.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.vectors import (
    TilingConfig,
    build_result_table,
    to_matrices,
    deduplicate_by_id,
    rank_top_k,
    search_tiles,
    select_valid_vectors,
)
from rollbook.operators.rows import compute_once

_BLOCK_DIMENSIONS = 16
# The bounds are computed in floating point, so widen them by a margin well above their rounding error.
_ROUNDING_MARGIN = 1e-9


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: float = 64.0,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component x is first quantized to floor(scale * x). Ties go to the smaller id, and a query with fewer than
    ``k`` candidates returns them all. See the ``vectors`` module for which rows are eligible. Raises an error if
    scores could overflow 64 bits.
    """

    def search(tile_points: pa.Table, tile_queries: pa.Table) -> pa.Table:
        point_matrix, query_matrix = (
            np.floor(scale * matrix)
            for matrix in to_matrices(tile_points["vector"], tile_queries["vector"])
        )
        if (
            np.prod(
                [
                    max(1, np.linalg.norm(matrix, axis=1).max())
                    for matrix in (point_matrix, query_matrix)
                ]
            )
            >= 2.0**62
        ):
            raise OverflowError(
                "The inner products may not fit 64 bits; choose a smaller scale"
            )
        store = VerticalStore(
            tile_points["vec_id"].to_numpy(), point_matrix.astype(np.int64)
        )
        query_ids = tile_queries["vec_id"].to_numpy()
        return build_result_table(
            query_ids,
            [
                store.top(*query, k)
                for query in zip(query_ids, query_matrix.astype(np.int64))
            ],
        )

    # All rows share one cell. Hiding the constant from the optimizer keeps the tile grid lookup a hash join.
    points, unique_queries = (
        compute_once(df, cell=F.lit(0))
        for df in (
            select_valid_vectors(vectors),
            deduplicate_by_id(select_valid_vectors(queries)),
        )
    )
    return rank_top_k(
        search_tiles(points, unique_queries, search, "long", tiling), k, F.desc("score")
    )


class VerticalStore:
    """Stores integer vectors in blocks of dimensions, along with each vector's squared norm per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._cuts = np.arange(_BLOCK_DIMENSIONS, vectors.shape[1], _BLOCK_DIMENSIONS)
        self._blocks = [
            np.ascontiguousarray(block) for block in np.hsplit(vectors, self._cuts)
        ]
        self._masses = np.array(
            [np.square(block, dtype=float).sum(axis=1) for block in self._blocks]
        )
        self._total_masses = self._masses.sum(axis=0) * (1 + _ROUNDING_MARGIN)

    def top(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by descending score, excluding ``query_id``."""
        candidates, scores = self.survivors(query_id, query, k)
        top_indices = np.lexsort((self._ids[candidates], -scores))[:k]
        return self._ids[candidates[top_indices]], scores[top_indices]

    def survivors(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and full scores of the candidates that remain after pruning."""
        query_blocks = np.split(query, self._cuts)
        query_sq_norms = np.array(
            [np.square(query_block, dtype=float).sum() for query_block in query_blocks]
        )
        pending_blocks = np.argsort(query_sq_norms).tolist()
        candidates = np.flatnonzero(self._ids != query_id)
        partial_scores = np.zeros(len(candidates), np.int64)
        remaining_sq_norms = self._total_masses[candidates]
        threshold = np.iinfo(np.int64).min // 2
        while pending_blocks:
            block = pending_blocks.pop()
            partial_scores += (
                self._blocks[block].take(candidates, axis=0) @ query_blocks[block]
            )
            remaining_sq_norms -= self._masses[block].take(candidates)
            if len(candidates) > k:
                # Branch: fully scoring the k most promising candidates gives a lower bound on the k-th best score.
                top_indices = np.argpartition(partial_scores, -k)[-k:]
                remaining_scores = sum(
                    self._blocks[i][candidates[top_indices]] @ query_blocks[i]
                    for i in pending_blocks
                )
                threshold = max(
                    threshold, (partial_scores[top_indices] + remaining_scores).min()
                )
                keep_indices = np.flatnonzero(
                    threshold - partial_scores
                    <= np.sqrt(
                        remaining_sq_norms * query_sq_norms[pending_blocks].sum()
                    )
                )
                candidates, partial_scores, remaining_sq_norms = (
                    candidates[keep_indices],
                    partial_scores[keep_indices],
                    remaining_sq_norms[keep_indices],
                )
        return candidates, partial_scores
