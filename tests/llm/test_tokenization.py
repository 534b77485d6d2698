"""Tests for n-best segmentation against brute force and SentencePiece, and for encode/decode round trips."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from rollbook.llm import queries, tokenization
from rollbook.llm.lattice import segment
from rollbook.llm.pieces import Vocabulary
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

PIECE_SCORES = {
    "▁": -3,
    "a": -2,
    "b": -2,
    "c": -4,
    "ab": -4,
    "ba": -3,
    "aa": -4,
    "abc": -5,
    "▁a": -4,
    "▁▁": -6,
    "b▁a": -6,
}
TINY_VOCABULARY = Vocabulary.of(
    [None] * 256 + list(PIECE_SCORES),
    [0] * 256 + list(PIECE_SCORES.values()),
    range(256),
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


def list_segmentations(
    text: str, vocabulary: Vocabulary, n_best: int
) -> list[tuple[float, list[int]]]:
    result = segment([b"other ab", text.encode(), None], vocabulary, n_best)[1].as_py()
    segmentations = [(result["score"], result["ids"])]
    for alternative in result["alternatives"]:
        ids = list(result["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["stop"]] = edit["ids"]
        segmentations.append((alternative["score"], ids))
    return segmentations


def brute_force_scores(normalized_text: str) -> list[float]:
    if not normalized_text:
        return [0]
    prefix_scores = {
        piece: score
        for piece, score in PIECE_SCORES.items()
        if normalized_text.startswith(piece)
    }
    candidates = prefix_scores or {
        normalized_text[0]: -16 * len(normalized_text[0].encode())
    }
    return [
        score + suffix_score
        for piece, score in candidates.items()
        for suffix_score in brute_force_scores(normalized_text[len(piece) :])
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aaabbc é", min_size=1, max_size=12), st.integers(1, 9))
def test_n_best_segmentations_match_brute_force(text, n_best):
    segmentations = list_segmentations(text, TINY_VOCABULARY, n_best)
    assert [score for score, _ in segmentations] == sorted(
        brute_force_scores(f" {text}".replace(" ", "▁")), reverse=True
    )[:n_best]
    assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)
    for score, ids in segmentations:
        assert TINY_VOCABULARY.scores[ids].sum() == score
        assert (
            b"".join(TINY_VOCABULARY.surfaces.take(ids).to_pylist()).decode()
            == f" {text}"
        )


def test_ranking_matches_sentencepiece_unigram_model(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(
        Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL).read_bytes()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces:
        piece.score = max(piece.score, -32_000) / 4096 - 1
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    unigram_vocabulary = Vocabulary.load(str(tmp_path / "unigram.model"))
    rng = random.Random(0)
    for text in (prose(rng, 8, lang) for lang in ("aa", "bb", "cc", "dd") * 5):
        expected = [
            sum(map(model.get_score, ids))
            for ids in model.nbest_encode(text, nbest_size=6)
        ]
        assert [
            score for score, _ in list_segmentations(text, unigram_vocabulary, 6)
        ] == pytest.approx(expected)


def test_edge_case_texts_round_trip_for_all_alternatives(spark, vocabulary, capsys):
    texts = [
        None,
        "",
        " ",
        "  two  blanks ",
        "a\r\n\tb\0",
        "<s> ▁ </s>",
        "梦 🦩 e\u0301",
        "same",
        "same",
        "a" * 20_000,
    ]
    texts.append(prose(random.Random(1), 100_000, "cc"))
    documents_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)),
        ["ids", "score", "alternatives", "note"],
    )
    encoded_df = tokenization.encode(documents_df, vocabulary)
    assert "Exchange" not in get_physical_plan(encoded_df, capsys)
    actual = encoded_df.orderBy("doc_id").collect()
    assert all(row.round_trip and row.note == "kept" for row in actual)
    assert (actual[0].ids, actual[0].score, actual[0].alternatives) == ([], 0, [])
    assert (
        actual[7].alternatives == actual[8].alternatives
        and len(actual[-1].alternatives) == 3
    )

    alternative_ids = F.transform(
        "alternatives", lambda alt: tokenization.apply_edits(F.col("ids"), alt["edits"])
    )
    variants_df = encoded_df.select(
        "text",
        F.explode(F.array_prepend(alternative_ids, F.col("ids"))).alias("variant"),
    )
    decoded_rows = variants_df.select(
        "text", tokenization.decode(F.col("variant"), vocabulary)
    ).collect()
    assert len(decoded_rows) > 30 and all(
        (text or "") == decoded_text for text, decoded_text in decoded_rows
    )


def test_decode_handles_edge_case_token_ids(spark, vocabulary):
    id_lists = [None, [], [1, 264, 2], [264, None], [-1], [32_000], [3 + 0xC3]]
    tokens_df = make_df(spark, enumerate(id_lists), "id int, ids array<int>")
    decoded_df = tokens_df.select("id", tokenization.decode(F.col("ids"), vocabulary))
    assert_rows_equal(
        decoded_df, enumerate([None, "", "a", None, None, None, "\ufffd"])
    )


def test_empty_input_returns_no_encodings(spark, vocabulary):
    assert tokenization.encode(make_documents_df(spark, []), vocabulary).collect() == []


def test_sentencepiece_decodes_query_output_to_original_text(spark, samples):
    model = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    data_dir = str(samples / "sf0.001")
    joined_df = queries.piece_encodings(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert {model.decode(row.ids) == row.text for row in joined_df.collect()} == {True}
