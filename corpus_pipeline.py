"""Preprocessing pipeline that turns raw documents into a shuffled mixture of token ids.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage except the last
preserves its input columns. Null and empty texts are filtered out during language identification; see each operator
for how it handles nulls in other columns, duplicate rows and extra columns. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import jaccard, mixing, tokenization
from rollbook.llm.carried import PassthroughColumns
from rollbook.llm.language import LanguageIdentifier
from rollbook.llm.quality import CompressionClassifier
from rollbook.llm.queries import load_vocabulary, read_table
from rollbook.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier fitted on the corpus labels."""
    model = CompressionClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return _filter_by_classifier(docs, model.classify, F.col("predicted") == 1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or whose language is ambiguous among the ``lang`` labels."""
    model = LanguageIdentifier.fit(docs)
    return _filter_by_classifier(docs, model.identify, ~F.col("ambiguous"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Documents may repeat."""
    return mixing.mix_sources(docs, annotate=False)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its n-best tokenizations and check that the best one decodes to the original text."""
    return (
        tokenization.encode(docs, load_vocabulary())
        .drop("text")
        .withColumn("n_pieces", F.size("ids"))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _filter_by_classifier(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the documents whose classifier output satisfies ``condition``, with only their original columns."""
    passthrough = PassthroughColumns(docs)
    return (
        classify(docs.select(*passthrough.hidden, "text"))
        .filter(condition)
        .select(passthrough.restored)
    )
