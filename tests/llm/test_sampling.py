"""Tests for hash-based sampling of heavily duplicated rows."""

import pytest

from rollbook.llm.sampling import sample_by_hash
from tests.support import assert_rows_equal


@pytest.mark.parametrize(("different", "size"), [(100, 200), (1000, 50), (0, 50)])
def test_duplicates_do_not_affect_sample(spark, different, size):
    duplicated_df = spark.range(1000 * different).selectExpr(
        "concat('page ', id DIV 1000) AS html"
    )
    sample = sample_by_hash(duplicated_df, size).collect()
    assert len(sample) == min(different, size)
    assert_rows_equal(sample, sample_by_hash(duplicated_df.distinct(), size))
