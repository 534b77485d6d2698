"""Student segmentation by overall score and attendance, as an alternative to fixed thresholds.

Uses k-means, initialized from the four quadrants around the two medians. MLlib's k-means uses random
initial centroids that depend on the partitioning, and may leave a cluster empty. Here all sums use
integer hundredths, so the segments are deterministic for a given set of students. Each iteration is
one aggregation, and only its four result rows are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.rounding import to_hundredths
from rollbook.plans.standing import ATTENDANCE, SCORE
from rollbook.sources.scratch import materialize

SEGMENT_COUNT = 4

_FEATURE_COLUMNS = (SCORE, ATTENDANCE)

Point = tuple[float, ...]


def student_segments(summary: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Assign a ``segment`` and its centroid to each student with both features present.

    Distances are in standard deviations. Segments are numbered from 1 in ascending centroid order.

    Args:
        tolerance: Convergence threshold on the largest centroid shift. At convergence, a student is at most
            twice this much farther from their assigned centroid than from the nearest one.
    """
    students = materialize(
        summary.select("student_id", *_FEATURE_COLUMNS).dropna(subset=_FEATURE_COLUMNS)
    )
    medians, scales = _medians_and_scales(students)
    is_high_score, is_high_attendance = (
        F.col(name) > median for name, median in zip(_FEATURE_COLUMNS, medians)
    )
    centroids = _compute_centroids(
        students, is_high_score.cast("int") * 2 + is_high_attendance.cast("int")
    )
    while True:
        prev_centroids = _reseed_centroids(students, list(centroids.values()), scales)
        cluster_id = _nearest_centroid(prev_centroids, scales)
        centroids = _compute_centroids(students, cluster_id)
        shifts = (
            _scaled_distance(prev_centroids[index], centroid, scales)
            for index, centroid in centroids.items()
        )
        if (
            len(centroids) == len(prev_centroids)
            and max(shifts, default=0) <= tolerance
        ):
            return students.select(
                "*", _lookup_segment(cluster_id, centroids).alias("own")
            ).select(*students.columns, "own.*")


def _medians_and_scales(students: DataFrame) -> tuple[Point, Point]:
    """Return each feature's median and scale: its inverse standard deviation, or 0 if it is constant.

    The exact median is cheap, since Spark counts rows per value and there are at most 10,001 values.
    The standard deviation is rounded because its last digits depend on row order.
    """
    stats = students.agg(
        *(
            F.struct(F.median(name), F.round(F.stddev_pop(name), 9))
            for name in _FEATURE_COLUMNS
        )
    ).first()
    medians, stddevs = zip(*stats)
    return medians, tuple(1 / stddev if stddev else 0.0 for stddev in stddevs)


def _compute_centroids(students: DataFrame, cluster_id: Column) -> dict[int, Point]:
    """Return the centroid of each non-empty cluster, ordered by cluster id."""
    means = (
        F.sum(to_hundredths(name)) / (F.count("*") * 100) for name in _FEATURE_COLUMNS
    )
    return {
        index: tuple(centroid)
        for index, *centroid in sorted(
            students.groupBy(cluster_id).agg(*means).collect()
        )
    }


def _reseed_centroids(
    students: DataFrame, centroids: list[Point], scales: Point
) -> list[Point]:
    """Reseed each empty cluster with the point farthest from its nearest centroid, while distinct points remain."""
    while 0 < len(centroids) < SEGMENT_COUNT:
        min_sq_distance = F.array_min(F.array(*_squared_distances(centroids, scales)))
        sq_distance, *point = students.agg(
            F.max(F.struct(min_sq_distance, *_FEATURE_COLUMNS))
        ).first()[0]
        if sq_distance == 0:
            break
        centroids = [*centroids, tuple(point)]
    return centroids


def _squared_distances(centroids: Sequence[Point], scales: Point) -> list[Column]:
    def squared_distance_to(centroid: Point) -> Column:
        deltas = (
            f"({name} - {value!r}D) * {scale!r}D"
            for name, value, scale in zip(_FEATURE_COLUMNS, centroid, scales)
        )
        return F.expr(" + ".join(f"pow({delta}, 2)" for delta in deltas))

    return [squared_distance_to(centroid) for centroid in centroids]


def _nearest_centroid(centroids: Sequence[Point], scales: Point) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = F.array(*_squared_distances(centroids, scales)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _scaled_distance(point_a: Point, point_b: Point, scales: Point) -> float:
    return math.hypot(
        *((a - b) * scale for a, b, scale in zip(point_a, point_b, scales))
    )


def _lookup_segment(cluster_id: Column, centroids: dict[int, Point]) -> Column:
    sorted_centroids = sorted(centroids.values())
    segments = (
        F.struct(F.lit(sorted_centroids.index(centroid) + 1), *map(F.lit, centroid))
        for centroid in centroids.values()
    )
    lookup = F.array(*segments).cast(
        "array<struct<segment int, centre_score double, centre_attendance double>>"
    )
    return F.get(lookup, cluster_id)
