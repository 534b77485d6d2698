"""SentencePiece N-best encoding and decoding.

Segmentations are ranked by the sum of the model's piece scores. For a unigram model this is their likelihood,
and the ranking matches SentencePiece's. A BPE model's scores are merge ranks: the best path then prefers fewer,
earlier-merged pieces and decodes to the same text, but may differ from the result of greedy merging.

Encoding is lossless. Control strings such as ``<s>`` are treated as ordinary text, and a literal whitespace
marker is encoded as bytes so that it does not decode to a space. Neither encoding nor decoding causes a shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import map_texts
from rollbook.llm.lattice import SEGMENTATION_TYPE, segment
from rollbook.llm.pieces import Vocabulary

N_BEST = 4
_ENCODING_TYPE = pa.struct([*SEGMENTATION_TYPE, ("round_trip", pa.bool_())])


def encode(
    documents: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST
) -> DataFrame:
    """Tokenize each ``text`` in full, adding or replacing ``ids``, ``score``, ``alternatives`` and ``round_trip``.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations, best first. Each has a ``score`` and a list
    of ``edits``, which replace the best ids from ``start`` up to ``stop`` with their own ``ids``. This avoids storing
    long texts N times. ``round_trip`` indicates whether the ids decode to the original text.

    A null or empty text has no ids, a score of 0 and no alternatives. Tie-breaking depends only on the text, so
    duplicate rows get identical encodings.
    """
    if n_best < 1:
        raise ValueError("At least the best segmentation must be asked for")

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        originals = texts.fill_null(b"").to_pylist()
        segmentations = segment(originals, vocabulary, n_best)
        round_trip_ok = [
            text == decoded
            for text, decoded in zip(
                originals, vocabulary.decode(segmentations.field("ids")).to_pylist()
            )
        ]
        return pa.StructArray.from_arrays(
            [*segmentations.flatten(), pa.array(round_trip_ok, pa.bool_())],
            fields=_ENCODING_TYPE,
        )

    encoded = documents.withColumn(
        "ids", map_texts(F.col("text"), encode_and_verify, _ENCODING_TYPE)
    )
    return encoded.withColumns(
        {name: F.col("ids")[name] for name in _ENCODING_TYPE.names}
    )


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative's token ids by applying its edits to the best segmentation's ids."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["stop"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, apply_edit)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, omitting control pieces.

    Returns null if the array is null or contains a null or unknown id. Invalid UTF-8 is replaced with U+FFFD.
    """

    def to_bytes(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return F.make_valid_utf8(F.arrow_udf(to_bytes, "binary")(ids).cast("string"))
