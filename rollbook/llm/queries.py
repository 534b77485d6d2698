"""The operators applied to whole tables of a corpus folder, with production settings.

A corpus folder holds ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``, each as
``<table>.parquet``. The constants state, in DuckDB's SQL, the results that SQL can state; the tests compare the two.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import jaccard, mixing, tokenization, top_k
from rollbook.llm.language import LanguageIdentifier
from rollbook.llm.neighbours import NeighbourIndex
from rollbook.llm.pieces import Vocabulary
from rollbook.llm.quality import CompressionClassifier
from rollbook.llm.sampling import held_out
from rollbook.sources import files

PIECE_MODEL = "piece_bpe_32k.model"

HIGHEST_INNER_PRODUCTS_SQL = """
WITH points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, point.vec_id, list_dot_product(query.vector, point.vector)::BIGINT AS score
    FROM points AS query JOIN points AS point ON query.vec_id <> point.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 75 * (one.n_shingles + other.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM sizes
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The SentencePiece model in a folder, by default the one that the variable TOKENIZER_DIR names."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them. The rest are marked as held out."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(F.col("doc_id"), 3, 1)
    )
    model = LanguageIdentifier.fit(documents.filter(~F.col("held_out")))
    return model.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them. The rest are held out."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    unseen = held_out(F.col("doc_id"), 5, 0)
    model = CompressionClassifier.fit(documents, labels.filter(~unseen))
    return model.classify(documents).select(
        "doc_id", unseen.alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of five-word shingles, and the least id among its direct and indirect near copies."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shuffled epoch of the documents, in which each source weighs as the square root of its characters."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of every document, and whether decoding the best one gives the text back."""
    encoded = tokenization.encode(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )
    return encoded.select(
        "doc_id",
        F.size("ids").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        "round_trip",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(_vec_id_divisible_by(100)), k=10
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty highest inner products, in steps of 1/64, of every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k.top_inner_products(
        embeddings, embeddings.filter(_vec_id_divisible_by(20)), k=20, scale=64.0
    )


def _vec_id_divisible_by(step: int) -> Column:
    return F.col("vec_id") % step == 0
