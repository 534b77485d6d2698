"""Test the generic DataFrame operators against brute-force implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.operators.components import connected_components
from rollbook.operators.joins import join_dimension
from rollbook.operators.ordering import exact_sample, add_row_numbers, rank_values
from rollbook.operators.rows import deduplicate_by_key
from rollbook.queries.quality import grade_audit_sample
from tests.support import (
    assert_rows_equal,
    make_df,
    add_sequence_ids,
    settings,
    write_tables,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_deduplicate_keeps_first_row_in_ascending_order_with_nulls_last(spark):
    rows = [
        (1, None, "a"),
        (1, "b", None),
        (1, "b", "z"),
        (2, None, None),
        (3, "a", "x"),
        (3, "B", "y"),
    ]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, rows, "id int, one string, two string"), "id", ["one", "two"]
    )
    assert_rows_equal(deduplicated_df, [(1, "b", "z"), (2, None, None), (3, "B", "y")])


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys = random.Random(2).sample(range(-(10**6), 10**6), 500) + [2**62]
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = add_row_numbers(
            make_df(spark, [(key,) for key in keys], "key bigint"),
            ["key"],
            "number",
            after=2**60,
        )
    assert_rows_equal(
        numbered_df,
        [(key, number) for number, key in enumerate(sorted(keys), 2**60 + 1)],
    )


def test_row_numbering_raises_on_overflow(spark):
    assert (
        add_row_numbers(spark.range(1), ["id"], "number", after=2**63 - 2)
        .first()
        .number
        == 2**63 - 1
    )
    with pytest.raises(OverflowError):
        add_row_numbers(spark.range(2), ["id"], "number", after=2**63 - 2)


def test_ties_share_rank_and_leave_gap(spark):
    scores_df = make_df(
        spark,
        [("a", 9.0), ("a", 9.0), ("a", 7.0), (None, 7.0)],
        "team string, score double",
    )
    assert_rows_equal(
        rank_values(scores_df, "score", ["team"]),
        [("a", 9.0, 1, 3), ("a", 7.0, 3, 3), (None, 7.0, 1, 1)],
    )


@pytest.mark.parametrize(
    ("rows", "fraction", "size"),
    [(0, 0.5, 0), (99, 0.01, 1), (100, 0.29, 29), (50, 1, 50)],
)
def test_sample_has_exact_size(spark, rows, fraction, size):
    assert (
        exact_sample(spark.range(rows), "id", fraction, seed=1).distinct().count()
        == size
    )


def test_sample_is_uniform_and_deterministic_for_seed(spark):
    def sample_ids(df, seed, **options):
        return sorted(
            row.id for row in exact_sample(df, "id", 0.05, seed, **options).collect()
        )

    df = spark.range(40_000)
    sample = sample_ids(df, 42)
    assert sample == sorted(
        row.id for row in df.orderBy(F.xxhash64(F.lit(42), "id")).take(2000)
    )
    assert sample == sample_ids(df.repartition(5), 42, sort_limit=1)
    assert len(set(sample) & set(sample_ids(df, 43))) < 200
    assert all(
        abs(count - 200) < 60
        for count in Counter(key // 4000 for key in sample).values()
    )


def test_audit_sample_preserves_raw_values(spark, tmp_path):
    grades = add_sequence_ids([(" 1 ", "", None, "85%", "tbd")] * 250)
    sample = grade_audit_sample(spark, write_tables(tmp_path, grades=grades)).collect()
    assert len(sample) == 2 and set(map(tuple, sample)) < set(grades)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    chain_nodes = rng.sample(range(300), 300)
    star_edges = [(5000, leaf) for leaf in range(4000, 4500)]
    random_edges = [
        (rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(110)
    ]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *random_edges,
        (-1, -2),
        (-2, -1),
        (9000, 9000),
    ]

    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a bigint, b bigint"), "a", "b"),
        expected,
    )


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark, capsys):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    range_df = spark.range(0, 90_000, numPartitions=8)
    fact_df = range_df.selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key", "xxhash64(id) AS payload"
    )
    dimension_df = (
        spark.range(0, 2000, numPartitions=4)
        .groupBy((F.col("id") % 999).alias("key"))
        .count()
    )
    with settings(spark, skew_join_settings):
        joined_df = join_dimension(fact_df, dimension_df, ["key"])
        assert len(joined_df.collect()) == 90_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
