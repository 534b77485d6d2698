"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. Platt scaling converts the normalised difference between
the two compressed sizes into a probability. The calibration is cross-fitted: each labelled text is compressed with
out-of-fold dictionaries, so every label is used for both dictionary training and calibration.

A highly repetitive text compresses equally well with either dictionary, so the calibration also uses
the compression ratio as a feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import map_texts, sigmoid
from rollbook.llm.sampling import sample_by_hash

THRESHOLD = 0.3

_COMPRESSION_LEVEL = 1
_FRAME_OVERHEAD_BYTES = 9
# Added to the denominator of the size difference, as a few bytes saved on a short text are a weak signal.
_DAMPING_BYTES = 600
# Texts are compressed in chunks. Otherwise back-references within a long text would soon outweigh the dictionary.
_CHUNK_BYTES = 1024
_MIN_CHUNKS = 16
_FOLDS = 4
_RIDGE_PENALTY = 0.02


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier holding the two dictionaries and the calibration intercept and slopes."""

    bad: bytes
    good: bytes
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_size: int = 6000,
        sample_bytes: int = 24 << 20,
        dictionary_bytes: int = 8 << 10,
        chunks_per_text: int = 2,
    ) -> "CompressionClassifier":
        """Fit on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

        Uses at most ``sample_size`` labelled documents and ``sample_bytes`` of text in total, sampled by a hash
        of their ids. Null labels, null texts and ids with conflicting labels are ignored, and texts are
        deduplicated. With no training examples, every score is 0.5.

        Each dictionary is trained on at most ``chunks_per_text`` evenly spaced 1 KiB chunks per text, so that a few
        long texts cannot dominate it. The calibration is fitted on full texts.
        """
        examples = _sample_labelled_texts(documents, labels, sample_size, sample_bytes)
        bad_texts, good_texts = (
            [row.text for row in examples if row.quality == label] for label in (0, 1)
        )

        def train_dictionaries(held_out_fold: int | None = None) -> list[bytes]:
            train_sets = (
                [text for i, text in enumerate(texts) if i % _FOLDS != held_out_fold]
                for texts in (bad_texts, good_texts)
            )
            return [
                _train_dictionary(texts, dictionary_bytes, chunks_per_text)
                for texts in train_sets
            ]

        features, targets = [], []
        for fold in range(_FOLDS):
            held_out_bad = bad_texts[fold::_FOLDS]
            held_out_good = good_texts[fold::_FOLDS]
            features.append(
                _compute_compression_features(
                    held_out_bad + held_out_good, *train_dictionaries(fold)
                )
            )
            targets += [0.0] * len(held_out_bad) + [1.0] * len(held_out_good)
        return cls(
            *train_dictionaries(),
            _fit_platt_scaling(np.concatenate(features), np.array(targets))
        )

    def classify(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace ``score`` (the probability that ``text`` is good) and ``predicted`` (1 if score >= threshold).

        Each row is scored on its full text, with null treated as empty. Identical texts get identical scores.
        """
        score = map_texts(F.col("text"), self._scores, pa.float64())
        return documents.withColumn("score", score).withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _compute_compression_features(
            texts.fill_null(b"").to_pylist(), self.bad, self.good
        )
        return pa.array(
            sigmoid(
                self.coefficients[0] + (features * self.coefficients[1:]).sum(axis=1)
            )
        )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[Row]:
    """Collect a bounded sample of labelled texts. Ids are sampled first so that only the sampled texts are shuffled."""
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    consistent_labels = mean_labels.filter(F.col("quality").isin(0, 1))
    sampled_labels = sample_by_hash(
        consistent_labels.join(documents.select("doc_id").distinct(), "doc_id"),
        max_rows,
    )
    examples = documents.select("doc_id", F.col("text").cast("binary")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        examples.filter(F.length("text") <= max_bytes)
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.orderBy(F.xxhash64("text"), "text", "quality")
    )
    distinct_examples = (
        examples.select("text", "quality")
        .distinct()
        .withColumn("bytes", cumulative_bytes)
    )
    return sorted(
        distinct_examples.filter(F.col("bytes") <= max_bytes).collect(),
        key=lambda row: row.bytes,
    )


def _train_dictionary(texts: Sequence[bytes], size: int, chunks_per_text: int) -> bytes:
    """Train a dictionary, falling back to the raw sampled text if there is too little training data."""
    training_text = b"\n".join(_sample_chunks(text, chunks_per_text) for text in texts)
    chunks = _pieces(training_text)
    if len(chunks) < _MIN_CHUNKS:
        return b"\n" + training_text
    return zstandard.train_dictionary(
        size, chunks, k=32, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _sample_chunks(text: bytes, n_chunks: int) -> bytes:
    """Concatenate the middle chunk of each of ``n_chunks`` equal spans of a text. Shorter texts are returned whole."""
    chunks = _pieces(text)
    count = min(n_chunks, len(chunks))
    return b"".join(
        chunks[(2 * span + 1) * len(chunks) // (2 * count)] for span in range(count)
    )


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _compute_compression_features(
    texts: Sequence[bytes], bad_dict: bytes, good_dict: bytes
) -> np.ndarray:
    """Return the normalised size difference and the log of the better compression ratio for each text."""
    bad_sizes, good_sizes = (
        _compressed_sizes(texts, dictionary) for dictionary in (bad_dict, good_dict)
    )
    raw_sizes = np.fromiter(map(len, texts), float, len(texts)) + _FRAME_OVERHEAD_BYTES
    difference = (bad_sizes - good_sizes) / (bad_sizes + good_sizes + _DAMPING_BYTES)
    return np.column_stack(
        [difference, np.log(np.minimum(bad_sizes, good_sizes) / raw_sizes)]
    )


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    payload_sizes = [
        sum(
            len(compressor.compress(chunk)) - _FRAME_OVERHEAD_BYTES
            for chunk in _pieces(text)
        )
        for text in texts
    ]
    return np.array(payload_sizes, float) + _FRAME_OVERHEAD_BYTES


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by Newton's method. A small L2 penalty keeps the weights finite on separable data."""
    if not len(labels):
        return np.zeros(1 + features.shape[1])
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / std])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + _RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        predicted = sigmoid(design @ weights)
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (predicted - labels) + _RIDGE_PENALTY * weights
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    slopes = weights[1:] / std
    return np.concatenate([[weights[0] - slopes @ mean], slopes])
