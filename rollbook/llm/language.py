"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Every language has a codeword of signs, and one binary classifier over hashed byte n-grams predicts each sign.
Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): the distance to a codeword sums the loss of each
classifier's margin, weighted by how reliable that classifier is on that language. The nearest codeword gives the
prediction, which is flagged as ambiguous if the second nearest is almost as close.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.batches import decode_utf8, map_texts, sigmoid
from rollbook.llm.sampling import uniform

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
# Map non-letter ASCII characters to spaces, since they carry no language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_STEPS, _BATCH, _LEARNING_RATE = 600, 128, 0.5
_RESULT_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]
)
_EXAMPLE_TYPE = pa.struct(
    {"lang": pa.string(), "place": pa.int32(), "run": pa.int32(), "ngrams": pa.binary()}
)
# A hashed n-gram's feature index and value, as serialized to the driver for training.
_NGRAM_DTYPE = np.dtype([("at", "i2"), ("value", "f2")])

_Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    Attributes:
        languages: The languages seen in training, sorted.
        codewords: The +1/-1 code matrix, by language and bit.
        weights: The classifiers' weights, by feature and bit.
        reliability: The weight of each bit's loss, by language and bit. Rows sum to 1.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, sample_size: int = 3000) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang`` from at most ``sample_size`` rows, stratified equally by language.

        Rows with no language or no letters are ignored, and duplicate texts count once.
        """
        examples = _build_training_examples(documents, sample_size)
        languages = tuple(sorted({lang for lang, _ in examples}))
        labels = np.array([languages.index(lang) for lang, _ in examples], int)
        features = [(ngrams["at"], ngrams["value"]) for _, ngrams in examples]
        code_matrix = codewords(len(languages))
        weights = _train_binary_classifiers(features, code_matrix[labels])
        is_correct = np.sign(_compute_margins(features, weights)) == code_matrix[labels]
        correct_counts = np.ones(code_matrix.shape)
        np.add.at(correct_counts, labels, is_correct)
        return cls(
            languages,
            code_matrix,
            weights,
            correct_counts / correct_counts.sum(axis=1, keepdims=True),
        )

    def identify(self, documents: DataFrame, least_lead: float = 0.1) -> DataFrame:
        """Add or replace ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, based on the full ``text``.

        A prediction is ambiguous if its score exceeds the second best by less than ``least_lead``; ties go to the
        language that sorts first. A text that is null or has no letters is ``und``, with score 0 and ambiguous, as is
        every text if the model has no languages. Rows are scored independently, so duplicates get the same result.
        """
        prediction = map_texts(
            F.col("text"), lambda texts: self._verdicts(texts, least_lead), _RESULT_TYPE
        )
        scored = documents.withColumn("lang_pred", prediction)
        return scored.withColumns(
            {name: F.col("lang_pred")[name] for name in _RESULT_TYPE.names}
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins, by text and bit, to scores by text and language. Nearer codewords score higher."""
        pos_loss = np.logaddexp(0, -margins)[:, None, :]
        neg_loss = np.logaddexp(0, margins)[:, None, :]
        distances = (
            np.where(self.codewords > 0, pos_loss, neg_loss) * self.reliability
        ).sum(axis=2)
        # Two codewords differ in about half of their bits, so twice the difference in distance is a log-odds ratio.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)

    def _verdicts(self, texts: pa.Array, least_lead: float) -> pa.Array:
        predictions = []
        for text in decode_utf8(texts):
            if self.languages and any(map(str.isalpha, text)):
                scores = self.decode(
                    _compute_margins([_extract_ngram_features(text)], self.weights)
                )[0]
                second_best, best = [0.0, *sorted(scores.tolist())][-2:]
                predictions.append(
                    (
                        self.languages[scores.argmax()],
                        best,
                        best - second_best < least_lead,
                    )
                )
            else:
                predictions.append((UNDETERMINED, 0.0, True))
        return pa.array(predictions, _RESULT_TYPE)


def codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages; for more, pick the best separated of many balanced random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2.0 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.resize([1.0, -1.0], n_languages)[:, None].repeat(n_bits, axis=1)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T - 2 * n_bits * np.eye(n_languages)).max(),
    )


def _extract_ngram_features(text: str) -> _Features:
    """Return hashed byte n-gram indices and the square roots of their relative frequencies (unit L2 norm)."""
    letters = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY), np.uint8
    )
    keep_mask = letters != 32
    keep_mask[1:] |= letters[:-1] != 32
    keep_mask[0] = True
    letters = letters[keep_mask].astype(np.uint32)
    ngrams = [letters]
    for shift in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | letters[shift:])
    hashed = np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    counts = np.bincount(hashed)
    indices = (counts > 0).nonzero()[0]
    return indices, np.sqrt(counts[indices] / len(hashed)).astype(np.float32)


def _compute_margins(features: list[_Features], weights: np.ndarray) -> np.ndarray:
    margins = [values @ weights.take(indices, axis=0) for indices, values in features]
    return np.array(margins, float).reshape(len(features), weights.shape[1])


def _build_training_examples(
    documents: DataFrame, sample_size: int
) -> list[tuple[str, np.ndarray]]:
    """Featurize a stratified sample, split into chunks of 1, 3, 9, ... words so that training covers short texts."""
    labelled = documents.select(F.col("lang").cast("string"), "text").where(
        F.isnotnull("lang")
    )
    # Duplicates share one random draw, so counting rows could downsample a heavily duplicated language to nothing.
    distinct_count = F.approx_count_distinct("text").alias("count")
    lang_counts = (
        labelled.groupBy("lang").agg(distinct_count).limit(MAX_LANGUAGES + 1).toArrow()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"More than {MAX_LANGUAGES} languages: is the column 'lang' what it should be?"
        )
    quota = max(1, sample_size // max(1, len(lang_counts)))
    with_draws = labelled.withColumn("draw", uniform(F.col("text")))
    # Downsample to about twice the per-language quota first, so that only those texts are shuffled.
    with_counts = with_draws.join(
        F.broadcast(documents.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    downsampled = with_counts.where(
        F.col("draw") * F.col("count") < 2 * quota
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = downsampled.withColumn("place", rank).where(F.col("place") <= quota)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sampled = zip(
                batch["lang"].to_pylist(),
                batch["place"].to_pylist(),
                decode_utf8(batch["text"]),
            )
            rows = [
                (
                    lang,
                    rank,
                    chunk_index,
                    np.rec.fromarrays(
                        _extract_ngram_features(chunk), dtype=_NGRAM_DTYPE
                    ).tobytes(),
                )
                for lang, rank, text in sampled
                for chunk_index, chunk in enumerate(_split_growing_chunks(text))
                if any(map(str.isalpha, chunk))
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _EXAMPLE_TYPE))

    texts = sample.select("lang", "place", F.col("text").cast("binary"))
    examples = texts.mapInArrow(featurize, from_arrow_type(_EXAMPLE_TYPE))
    return [
        (row.lang, np.frombuffer(row.ngrams, _NGRAM_DTYPE))
        for row in sorted(examples.toLocalIterator())
    ]


def _split_growing_chunks(text: str) -> Iterator[str]:
    words, start, length = text.split(), 0, 1
    while start < len(words):
        yield " ".join(words[start : start + length])
        start, length = start + length, 3 * length


def _train_binary_classifiers(
    features: list[_Features], targets: np.ndarray
) -> np.ndarray:
    """Train one logistic regression per column of ``targets``, using AdaGrad on shared random mini-batches."""
    weights = np.zeros((_N_FEATURES, targets.shape[1]), np.float32)
    squared_grad_sum = np.full(weights.shape, 1e-3)
    rng = np.random.default_rng(0)
    for _ in range(_STEPS if features else 0):
        batch_indices = rng.integers(len(features), size=min(_BATCH, len(features)))
        batch = [features[index] for index in batch_indices]
        errors = sigmoid(_compute_margins(batch, weights)) - (
            targets[batch_indices] > 0
        )
        indices, values = (np.concatenate(parts) for parts in zip(*batch))
        indices, lengths = indices.astype(np.intp), [len(part) for part, _ in batch]
        gradient = np.column_stack(
            [
                np.bincount(indices, values * error.repeat(lengths), _N_FEATURES)
                for error in errors.T
            ]
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights
