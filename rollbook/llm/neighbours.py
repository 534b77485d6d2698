"""Approximate nearest neighbour search with 2-stable random projections (Sun, Wang, Qin, Zhang and Lin, 2014).

Gaussian projections are 2-stable: the squared distance between two vectors in ``m`` projections is their true squared
distance times a chi-square variable with ``m`` degrees of freedom. A query scans a kd-tree in order of projected
distance and computes each candidate's exact distance. It terminates early once the projected distance is so large
that a point closer than its k-th best would already have been seen, at the configured confidence.

The top levels of the tree are fitted on a bounded sample and partition the points into cells; tasks build the subtrees
within each cell. A query searches its home cell first, then only the cells that its search radius cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.kd_tree import KdTree
from rollbook.llm.sampling import uniform
from rollbook.llm.vectors import (
    TilingConfig,
    build_result_table,
    to_matrices,
    deduplicate_by_id,
    rank_top_k,
    search_tiles,
    select_valid_vectors,
)
from rollbook.sources.scratch import materialize

_LEAF_SIZE = 128
_SAMPLES_PER_CELL = 16


@dataclass(frozen=True)
class Projections:
    """Settings for the random projections and the early-termination test.

    Attributes:
        count: The number of projected dimensions; must be even.
        confidence: The minimum probability of finding each true neighbour.
        seed: The random seed for the projection matrix.
    """

    count: int = 12
    confidence: float = 0.97
    seed: int = 0

    def __post_init__(self) -> None:
        if self.count < 2 or self.count % 2 or not 0 < self.confidence < 1:
            raise ValueError(
                "The projections must be an even number, and the confidence between 0 and 1"
            )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Project the vectors. Trailing zero padding does not affect the result."""
        return vectors @ np.random.RandomState(self.seed).standard_normal(
            (vectors.shape[1], self.count)
        )

    def stretch(self) -> float:
        """Return the chi-square quantile at ``confidence``, bounding the projected-to-true squared distance ratio."""
        low, high = 0.0, 100.0 * self.count
        for _ in range(60):
            half_mid = (low + high) / 4
            tail_prob = sum(
                math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
                for i in range(self.count // 2)
            )
            low, high = (
                (2 * half_mid, high)
                if 1 - tail_prob < self.confidence
                else (low, 2 * half_mid)
            )
        return high


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of all valid, non-zero vectors and their ``cell``. See the ``vectors`` module for the validity rules."""

    points: DataFrame
    cells: KdTree
    projections: Projections
    tiling: TilingConfig

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        projections: Projections = Projections(),
        sample_size: int = 65_536,
        tiling: TilingConfig = TilingConfig(),
    ) -> "NeighbourIndex":
        """Index all rows, fitting the cells on at most ``sample_size`` projected vectors."""
        points = _drop_zero_vectors(select_valid_vectors(vectors))
        n_rows = vectors.count()
        depth = _depth(min(n_rows / tiling.points, sample_size / _SAMPLES_PER_CELL))

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                projected = projections.of(*to_matrices(batch["vector"]))
                yield pa.record_batch(
                    {"vector": pa.array(list(projected), pa.list_(pa.float64()))}
                )

        sampled_points = points.filter(
            uniform(F.col("vec_id")) * n_rows < 0.9 * sample_size
        )
        sample = (
            sampled_points.mapInArrow(project, "vector array<double>")
            .limit(sample_size)
            .toArrow()
        )
        flat = sample["vector"].combine_chunks().flatten().to_numpy()
        cells = KdTree(
            np.unique(flat.reshape(-1, projections.count), axis=0), depth
        ).without_points()
        return cls(
            materialize(_assign_cells(points, cells, projections)),
            cells,
            projections,
            tiling,
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Scores are Euclidean distances between the original vectors. Ties go to the smaller id, and a query with fewer
        than ``k`` candidates returns all of them.
        """
        assigned_queries = materialize(
            _assign_cells(
                deduplicate_by_id(_drop_zero_vectors(select_valid_vectors(queries))),
                self.cells,
                self.projections,
            )
        )
        home_cell_results = materialize(
            self._nearest_in_cells(
                assigned_queries.withColumn("bound", F.lit(math.inf)), k
            )
        )
        bounds = home_cell_results.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bound"
        )
        bounded_queries = assigned_queries.join(bounds, "vec_id", "left").fillna(
            {"bound": math.inf}
        )
        other_cell_results = self._nearest_in_cells(
            materialize(self._sent_further(bounded_queries)), k
        )
        return rank_top_k(
            home_cell_results.union(other_cell_results), k, F.asc("score")
        )

    def _sent_further(self, queries: DataFrame) -> DataFrame:
        """Fan out each query to every other cell whose bounding box intersects its search radius, one row per cell."""
        cells = self.cells
        projections = self.projections
        quantile = self.projections.stretch()

        def find_candidate_cells(vectors: pa.Array, bounds: pa.Array) -> pa.Array:
            bounded_queries = zip(
                projections.of(*to_matrices(vectors)), bounds.to_numpy()
            )
            cell_masks = (
                cells.box_distances(query)
                <= _squared_search_radius(query, bound, quantile)
                for query, bound in bounded_queries
            )
            return pa.array(
                [np.flatnonzero(mask).astype(np.int32) for mask in cell_masks],
                pa.list_(pa.int32()),
            )

        candidate_cells = F.arrow_udf(
            find_candidate_cells, "array<int>"
        ).asNondeterministic()("vector", "bound")
        other_cells = F.array_remove("reached", F.col("cell"))
        return (
            queries.withColumn("reached", candidate_cells)
            .withColumn("cell", F.explode(other_cells))
            .drop("reached")
        )

    def _nearest_in_cells(self, queries: DataFrame, k: int) -> DataFrame:
        projections = self.projections
        quantile = self.projections.stretch()

        def search(points: pa.Table, tile_queries: pa.Table) -> pa.Table:
            points = points.sort_by("vec_id")
            vectors, query_vectors = to_matrices(
                points["vector"], tile_queries["vector"]
            )
            tile = _Tile(
                points["vec_id"].to_numpy(), vectors, projections.of(vectors), quantile
            )
            query_ids = tile_queries["vec_id"].to_numpy()
            query_args = zip(
                query_ids,
                query_vectors,
                projections.of(query_vectors),
                tile_queries["bound"].to_numpy(),
            )
            return build_result_table(
                query_ids, [tile.nearest(*args, k) for args in query_args]
            )

        return rank_top_k(
            search_tiles(self.points, queries, search, "double", self.tiling),
            k,
            F.asc("score"),
        )


class _Tile:
    """A subset of one cell's points, with a kd-tree over their projections."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projected: np.ndarray,
        quantile: float,
    ):
        self._ids = ids
        self._vectors = vectors
        self._stretch = quantile
        self._tree = KdTree(projected, _depth(len(ids) / _LEAF_SIZE))

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        projected: np.ndarray,
        bound: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of up to ``k`` points within ``bound``, the k-th best distance so far."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        for rows, projected_distances in self._tree.nearest_first(projected, 4 * k):
            if projected_distances[0] > _squared_search_radius(
                projected, bound, self._stretch
            ):
                break
            rows = rows[self._ids[rows] != query_id]
            exact_distances = np.sqrt(
                np.square(self._vectors.take(rows, axis=0) - query).sum(axis=1)
            )
            ids = np.concatenate([ids, self._ids[rows[exact_distances <= bound]]])
            distances = np.concatenate(
                [distances, exact_distances[exact_distances <= bound]]
            )
            top_k = np.lexsort((ids, distances))[:k]
            ids, distances = ids[top_k], distances[top_k]
            if len(top_k) == k:
                bound = distances[-1]
        return ids, distances


def _squared_search_radius(
    projected: np.ndarray, bound: float, quantile: float
) -> float:
    """Return the squared projected search radius, with a tolerance as equal vectors' projections may round apart."""
    return quantile * bound**2 + 1e-24 * (projected @ projected)


def _assign_cells(
    rows: DataFrame, cells: KdTree, projections: Projections
) -> DataFrame:
    def find_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(
            cells.leaves_of(projections.of(*to_matrices(vectors))), pa.int32()
        )

    return rows.withColumn("cell", F.arrow_udf(find_cells, "int")("vector"))


def _drop_zero_vectors(rows: DataFrame) -> DataFrame:
    return rows.filter(F.exists("vector", lambda x: x != 0))


def _depth(n_leaves: float) -> int:
    return math.ceil(math.log2(max(n_leaves, 1)))
