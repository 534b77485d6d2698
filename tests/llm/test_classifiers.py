"""Tests for language identification and quality classification on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.language import LanguageIdentifier, codewords
from rollbook.llm.quality import CompressionClassifier
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    junk,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def generate_multilingual_rows(
    seed: int, rows_per_language: int, n_words: int
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (i, prose(rng, n_words, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * rows_per_language)
    ]


def generate_quality_labelled_rows(seed: int, n_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (i, (prose if i % 3 else junk)(rng, rng.randint(40, 200)), int(i % 3 > 0))
        for i in range(n_rows)
    ]


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def identifier(spark):
    noisy_rows = [(None, None, "aa"), (1, "123", "ee"), (2, "unlabelled", None)] + [
        (3, "kalo mitu", "aa")
    ] * 20
    return LanguageIdentifier.fit(
        make_documents_df(spark, generate_multilingual_rows(0, 30, 40) + noisy_rows),
        sample_size=100,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = generate_quality_labelled_rows(0, 600)
    documents = [row[:2] for row in rows] + [rows[0][:2], (600, None), (None, "no id")]
    labels = [(i, quality) for i, _, quality in rows] + [
        (1, 0),
        (2, None),
        (3, 0),
        (600, 1),
        (None, 1),
        (999, 0),
    ]
    return CompressionClassifier.fit(
        make_documents_df(spark, documents), make_labels_df(spark, labels)
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (20, 14)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    n_languages, distance
):
    codebook = codewords(n_languages)
    hamming_distances = (codebook[:, None] != codebook[None]).sum(axis=2)
    assert hamming_distances[~np.eye(n_languages, dtype=bool)].min() >= distance
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_single_bit_errors_and_weights_by_confidence(identifier):
    codebook = identifier.codewords
    for language, bit in np.ndindex(codebook.shape):
        margins = (
            3
            * codebook[language]
            * np.where(np.arange(codebook.shape[1]) == bit, -1, 1)
        )
        assert identifier.decode(margins[None]).argmax() == language
    ambiguous_scores = identifier.decode((3 * codebook[0] + 3 * codebook[1])[None])[0]
    assert ambiguous_scores[:2] == pytest.approx([0.5, 0.5], abs=0.04)


def test_identifies_language_of_unseen_texts(spark, identifier, capsys):
    predictions = identifier.identify(
        make_documents_df(spark, generate_multilingual_rows(1, 25, 5))
    )
    assert identifier.languages == tuple(
        SYLLABLES
    ) and "Exchange" not in get_physical_plan(predictions, capsys)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 and not row.ambiguous
        for row in predictions.collect()
    )


def test_language_identifier_handles_edge_case_texts(spark, identifier):
    rng = random.Random(2)
    mixed_language_text = f"{prose(rng, 5000, 'aa')} {prose(rng, 200_000, 'bb')}"
    texts = [None, "", "12 !? ²", "KALO MITU", "KALO MITU", mixed_language_text, "語"]
    documents = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), ["lang_pred", "score", "note"]
    )
    predictions = (
        identifier.identify(documents, least_lead=0.9).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert [row.ambiguous for row in predictions] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert (
        predictions[0].score == 0
        and predictions[3].score == predictions[4].score
        and predictions[0].note == "kept"
    )


def test_learns_language_dominated_by_duplicates(spark):
    duplicates = spark.range(200_000).selectExpr("id", "'404'", "'bb'", "string(NULL)")
    model = LanguageIdentifier.fit(
        make_documents_df(spark, generate_multilingual_rows(0, 30, 40)).union(
            duplicates
        ),
        sample_size=100,
    )
    predictions = model.identify(
        make_documents_df(spark, generate_multilingual_rows(1, 10, 20))
    )
    assert all(row.lang_pred == row.lang for row in predictions.collect())


def test_language_identifier_handles_fewer_than_two_languages(spark):
    documents = make_documents_df(spark, [(1, "kalo", "aa")])
    empty_model = LanguageIdentifier.fit(make_documents_df(spark, []))
    assert_rows_equal(
        empty_model.identify(documents).select("lang_pred", "score"), [("und", 0.0)]
    )
    assert empty_model.identify(make_documents_df(spark, [])).collect() == []
    assert_rows_equal(
        LanguageIdentifier.fit(documents)
        .identify(documents)
        .select("lang_pred", "score"),
        [("aa", 1.0)],
    )


def test_unseen_texts_get_calibrated_quality_scores(spark, classifier, capsys):
    rows = generate_quality_labelled_rows(1, 300)
    scored = classifier.classify(make_documents_df(spark, (row[:2] for row in rows)))
    predictions = scored.orderBy("doc_id").toPandas()
    labels = np.array([row[2] for row in rows])
    assert "Exchange" not in get_physical_plan(scored, capsys)
    assert (predictions.predicted == labels).mean() >= 0.98 and (
        (predictions.score - labels) ** 2
    ).mean() < 0.02


def test_long_negative_examples_do_not_dominate_compression_dictionary(spark):
    rng = random.Random(4)
    train_rows = generate_quality_labelled_rows(0, 150) + [
        (1000 + i, rng.randbytes(200_000).hex(" ", 4), 0) for i in range(8)
    ]
    labels = make_labels_df(spark, [(i, quality) for i, _, quality in train_rows])
    model = CompressionClassifier.fit(
        make_documents_df(spark, (row[:2] for row in train_rows)), labels
    )
    test_rows = generate_quality_labelled_rows(1, 300)
    predictions = (
        model.classify(make_documents_df(spark, (row[:2] for row in test_rows)))
        .orderBy("doc_id")
        .toPandas()
    )
    assert (predictions.predicted == [row[2] for row in test_rows]).mean() >= 0.98


def test_quality_classifier_handles_edge_case_texts(spark, classifier):
    rng = random.Random(3)
    clean_text, noisy_text = prose(rng, 100), "### ".join(prose(rng, 300).split())
    texts = [
        None,
        "",
        clean_text,
        clean_text,
        f"{clean_text[:100]} {noisy_text}",
        prose(rng, 200_000),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), ["score", "predicted", "note"]
    )
    predictions = classifier.classify(documents).orderBy("doc_id").collect()
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.3)
        and row.note == "kept"
        for row in predictions
    )
    assert (
        predictions[0].score == predictions[1].score
        and predictions[2].score == predictions[3].score > 0.9 > predictions[4].score
    )


@pytest.mark.parametrize(("quality", "predicted"), [(None, 1), (1, 1), (0, 0)])
def test_quality_classifier_handles_fewer_than_two_classes(spark, quality, predicted):
    documents = make_documents_df(
        spark, (row[:2] for row in generate_quality_labelled_rows(2, 20))
    )
    model = CompressionClassifier.fit(
        documents, make_labels_df(spark, [(i, quality) for i in range(20)])
    )
    assert {row.predicted for row in model.classify(documents).collect()} == {predicted}
    assert model.classify(make_documents_df(spark, [])).collect() == []


def test_queries_are_accurate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    documents, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    language_predictions = queries.document_languages(spark, data_dir).join(
        documents, "doc_id"
    )
    quality_predictions = queries.document_quality(spark, data_dir).join(
        labels, "doc_id"
    )
    for predictions, is_correct_sql, min_accuracy in [
        (language_predictions, "lang_pred = lang", 0.98),
        (quality_predictions, "predicted = quality", 0.96),
    ]:
        assert (
            predictions.where("held_out")
            .agg(F.avg(F.expr(is_correct_sql).cast("int")))
            .first()[0]
            >= min_accuracy
        )
