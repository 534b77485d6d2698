"""Bounded, deterministic sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id, cast to string, assigns it to ``fold``. Null ids belong to no fold."""
    return (F.crc32(doc_id.cast("string")) % n_folds).eqNullSafe(fold)


def uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def sample_by_hash(rows: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows deterministically, regardless of input partitioning.

    Rows are first filtered by hash to about twice that many distinct rows, so only those are shuffled.
    """
    row_hash = uniform(*map(F.col, rows.columns))
    # Duplicates share a hash, so using the total row count could filter a heavily duplicated input down to nothing.
    n_distinct = rows.agg(F.approx_count_distinct(row_hash)).first()[0]
    return (
        rows.filter(row_hash * n_distinct < 2 * size)
        .distinct()
        .orderBy(row_hash, *rows.columns)
        .limit(size)
    )
