"""An array-backed SentencePiece vocabulary for piece lookup and decoding on executors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

NO_PIECE = -1
SPACE_MARK = "▁"
# As in SentencePiece, out-of-vocabulary text scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces stored as UTF-8 bytes, with the whitespace marker replaced by a space.

    Attributes:
        surfaces: The surface form of each id, as bytes; empty for control pieces.
        scores: The score of each id, followed by negative infinity for ``NO_PIECE``.
        byte_ids: The fallback piece id for each byte.
        prefix: The dummy prefix that the model prepends to non-empty text.
        joined: A mask of the byte bigrams that occur in any piece.
        longest: The maximum piece length in bytes.
        edges: The trie edges, one per non-root node, encoded as ``parent * 256 + byte``.
        piece_at: The id of the piece ending at each trie node, or ``NO_PIECE``.
    """

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes
    joined: np.ndarray
    longest: int
    edges: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a model that has byte fallback and does not normalise text. Only the driver needs the file."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        test_text = " A  ﬁ\n"
        if model.decode(model.encode(test_text)) != test_text:
            raise ValueError(
                f"{model_file} normalises text, so its encodings could not be decoded exactly"
            )
        ids = range(model.get_piece_size())
        is_special = [
            model.is_control(i)
            or model.is_unknown(i)
            or model.is_unused(i)
            or model.is_byte(i)
            for i in ids
        ]
        pieces = [None if is_special[i] else model.id_to_piece(i) for i in ids]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        has_prefix = model.encode("a", out_type=str)[0].startswith(SPACE_MARK)
        return cls.of(pieces, [model.get_score(i) for i in ids], byte_ids, has_prefix)

    @classmethod
    def of(
        cls,
        pieces: Sequence[str | None],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        has_prefix: bool = True,
    ) -> "Vocabulary":
        """Build a vocabulary from pieces and scores indexed by id. Special tokens have None as their piece."""
        surface_to_id = {
            piece.replace(SPACE_MARK, " ").encode(): i
            for i, piece in enumerate(pieces)
            if piece
        }
        surfaces = [b""] * len(pieces)
        for surface, i in [
            *surface_to_id.items(),
            *((bytes([byte]), i) for byte, i in enumerate(byte_ids)),
        ]:
            surfaces[i] = surface
        all_scores = np.array([*scores, -np.inf])
        all_scores[list(byte_ids)] = (
            all_scores[list(surface_to_id.values())].min() - _FALLBACK_PENALTY
        )

        prefixes = {
            surface[:end]
            for surface in surface_to_id
            for end in range(len(surface) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        bigram_mask = np.zeros((256, 256), bool)
        for prefix in prefixes:
            if len(prefix) > 1:
                bigram_mask[prefix[-2], prefix[-1]] = True
        return cls(
            surfaces=pa.array(surfaces, pa.binary()),
            scores=all_scores,
            byte_ids=np.array(byte_ids, np.int32),
            prefix=b" " if has_prefix else b"",
            joined=bigram_mask.ravel(),
            longest=max(map(len, surface_to_id)),
            edges=np.array(
                [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix],
                np.int32,
            ),
            piece_at=np.array(
                [surface_to_id.get(prefix, NO_PIECE) for prefix in nodes], np.int32
            ),
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning 0 (the root) where there is no matching edge."""
        edge_keys = pa.array(nodes << 8 | next_bytes)
        return pc.index_in(edge_keys, pa.array(self.edges)).fill_null(-1).to_numpy() + 1

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids to bytes. A list that is null or contains a null or out-of-range id decodes to null."""
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.surfaces))
        )
        surfaces = pa.ListArray.from_arrays(
            ids.offsets, self.surfaces.take(pc.if_else(in_range, ids.values, None))
        )
        decoded = pc.if_else(ids.is_valid(), pc.binary_join(surfaces, b""), None)
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), unprefixed, decoded)
