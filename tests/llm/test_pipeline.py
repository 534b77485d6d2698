"""Tests for the corpus pipeline on synthetic data with low-quality text, duplicates and edge cases."""

import random

import pytest

import corpus_pipeline
from rollbook.sources.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df

CLEAN = range(300)
JUNK = range(300, 400)
NO_LANGUAGE = range(400, 403)
COPIES = range(403, 443)


def write_corpus(spark, data_dir, rows, labels) -> str:
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["score", "document", "copy"]
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    languages = list(SYLLABLES)[:2]
    texts = [
        (prose if i in CLEAN else junk)(rng, 150, languages[i % 2])
        for i in (*CLEAN, *JUNK)
    ]
    texts += [None, "", "12345"] + [texts[i % 5] + " kalo" * (i % 2) for i in COPIES]
    sources = ["hot", "hot", "hot", "cold", None]
    rows = [
        (i, text, languages[i % 2] if i < 250 else None, sources[i % 5])
        for i, text in enumerate(texts)
    ]
    labels = [(i, int(i in CLEAN)) for i in (*CLEAN, *JUNK) if i % 7]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows + rows[:3], labels
    )


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, quality_filtered, language_filtered, deduplicated, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    def get_doc_ids(rows) -> list[int]:
        return sorted(row.doc_id for row in rows)

    assert (
        set(mixed)
        <= set(deduplicated)
        <= set(language_filtered)
        <= set(quality_filtered)
        <= set(raw)
    )
    assert (
        set(get_doc_ids(quality_filtered)) - set(NO_LANGUAGE)
        == set(get_doc_ids(language_filtered))
        == {*CLEAN, *COPIES}
    )
    assert get_doc_ids(deduplicated) == list(CLEAN)
    assert 0.35 < sum(row.source == "hot" for row in mixed) / len(mixed) < 0.56
    assert get_doc_ids(encoded) == get_doc_ids(mixed) and all(
        row.round_trip and row.n_pieces > 150 for row in encoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
