"""Tests for source mixing by Poisson replication: exact counts, target proportions and global ordering."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.mixing import mix_sources, compute_source_rates
from rollbook.llm.sampling import uniform
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

WEIGHTS = {"web": 2, "books": 5, "rare": 2, None: 1, "absent": 9}
SIZES = {"web": 6000, "books": 2000, "rare": 2, None: 998, "unnamed": 1000}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return make_documents_df(
        spark, [(i, "text", None, source) for i, source in enumerate(sources)]
    )


def poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_source_rates_match_target_weights(corpus):
    expected = [
        ("web", 0.2, 1 / 3),
        ("books", 0.5, 2.5),
        ("rare", 0.2, 1000.0),
        (None, 0.1, 1000 / 998),
    ]
    assert_rows_equal(compute_source_rates(corpus, WEIGHTS).drop("size"), expected)
    assert_rows_equal(
        compute_source_rates(corpus, exponent=1, epochs=2).select("rate"), [(2.0,)] * 5
    )


def test_copy_counts_match_poisson_quantiles_and_rows_are_shuffled(corpus, capsys):
    mixed_df = mix_sources(corpus, WEIGHTS, seed=7)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(mixed_df, capsys)
    )
    mixed_pdf = mixed_df.toPandas()
    rates = dict(
        compute_source_rates(corpus, WEIGHTS).select("source", "rate").collect()
    )
    draws = corpus.select(
        "doc_id", "source", uniform(F.xxhash64(F.lit(7), "doc_id", "source", "text"))
    ).collect()
    counts = {
        doc_id: poisson_quantile(rates[source], draw)
        for doc_id, source, draw in draws
        if source in rates
    }
    assert sorted(zip(mixed_pdf.doc_id, mixed_pdf["copy"])) == [
        (i, copy) for i in sorted(counts) for copy in range(counts[i])
    ]
    proportions = mixed_pdf.source.fillna("none").value_counts(normalize=True)
    assert dict(proportions) == pytest.approx(
        {"web": 0.2, "books": 0.5, "rare": 0.2, "none": 0.1}, abs=0.015
    )
    assert (
        mixed_pdf.shuffle_key.is_monotonic_increasing
        and abs(np.corrcoef(mixed_pdf.index, mixed_pdf.doc_id)[0, 1]) < 0.05
    )


def test_mixing_depends_on_seed_but_not_partitioning(corpus):
    baseline = mix_sources(corpus).collect()
    assert (
        baseline
        == mix_sources(corpus.repartition(5)).collect()
        != mix_sources(corpus, seed=1).collect()
    )


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        (None, "x" * 300_000, None, "a"),
        (4, None, None, "sizeless"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows + [(3, "twice", None, None)] * 2),
        ["copy", "count", "row", "least"],
    )
    mixed_df = mix_sources(documents_df, exponent=1, epochs=20, annotate=False)
    counts = dict(
        mixed_df.groupBy("doc_id").agg(F.count_if(F.col("copy") == "kept")).collect()
    )
    assert mixed_df.dtypes == documents_df.dtypes and set(counts) == {1, 2, None, 3}
    assert min(counts.values()) > 5 and counts[3] % 2 == 0
    assert mix_sources(documents_df).columns.count("copy") == 1


def test_mixing_handles_empty_inputs_and_rejects_negative_weights(spark, corpus):
    assert (
        mix_sources(make_documents_df(spark, [])).collect()
        == mix_sources(corpus, {}).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(corpus, {"web": -1})


def test_source_mixture_query_samples_about_one_epoch(spark, samples):
    data_dir = str(samples / "sf0.1")
    dfs = queries.source_mixture(spark, data_dir), queries.read_table(
        spark, data_dir, "documents"
    )
    sampled_chars, input_chars = (
        df.agg(F.sum(F.length("text"))).first()[0] for df in dfs
    )
    assert sampled_chars == pytest.approx(input_chars, rel=0.06)
