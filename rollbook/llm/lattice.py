"""N-best text segmentation using a forward Viterbi pass and a backward A* search (Nagata, 1994).

A segmentation's score is the sum of its piece scores. Every segmentation has a boundary between two bytes that no
piece spans, so a text splits into independent *units*, roughly its words. The forward pass runs once per distinct
unit in a batch, vectorized across units. A text's N best segmentations differ from its best one only in the N - 1
units with the smallest gap between best and second-best score, so the backward search covers only those units.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from rollbook.llm.batches import offsets
from rollbook.llm.pieces import NO_PIECE, Vocabulary

EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "stop": pa.int32(), "ids": pa.list_(pa.int32())}
)
ALTERNATIVE_TYPE = pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_TYPE)})
SEGMENTATION_TYPE = pa.struct(
    {
        "ids": pa.list_(pa.int32()),
        "score": pa.float64(),
        "alternatives": pa.list_(ALTERNATIVE_TYPE),
    }
)


def segment(
    texts: Sequence[bytes | None], vocabulary: Vocabulary, n_best: int
) -> pa.StructArray:
    """Return the ``ids`` and ``score`` of each text's best segmentation, with the next best encoded as edits to it."""
    units, bounds = _cut(texts, vocabulary)
    encoded = units.dictionary_encode()
    lattice = Lattice(encoded.dictionary, vocabulary)
    unit_ids = encoded.indices.to_numpy()
    paths = lattice.best_paths.take(encoded.indices)
    path_offsets = paths.offsets.to_numpy()
    unit_scores = lattice.unit_scores[unit_ids]
    gaps = lattice.gaps[unit_ids]

    scores, alternatives = [], []
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        scores.append(float(unit_scores[start:stop].sum()))
        candidates = start + _smallest_gap_indices(gaps[start:stop], n_best - 1)
        starts, stops = (
            (path_offsets[indices] - path_offsets[start]).tolist()
            for indices in (candidates, candidates + 1)
        )
        next_best = islice(lattice.search(unit_ids[candidates].tolist()), 1, n_best)
        alternatives.append(
            [
                (scores[-1] - loss, [(starts[i], stops[i], ids) for i, ids in changes])
                for loss, changes in next_best
            ]
        )
    columns = (
        pa.ListArray.from_arrays(path_offsets[bounds], paths.values),
        scores,
        alternatives,
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(column, field.type)
            for column, field in zip(columns, SEGMENTATION_TYPE)
        ],
        fields=SEGMENTATION_TYPE,
    )


class Lattice:
    """The piece lattice of many concatenated units, with scores from the forward pass.

    Attributes:
        unit_scores: The best score of each unit.
        gaps: Each unit's best score minus its second best; infinite if it has only one segmentation.
        best_paths: The piece ids of each unit's best segmentation. Ties prefer the shorter last piece.
    """

    def __init__(self, units: pa.Array, vocabulary: Vocabulary):
        _, offset_buffer, content = units.buffers()
        self._bounds = np.frombuffer(offset_buffer, np.int32, len(units) + 1)
        self._scores = vocabulary.scores
        self._pieces = _pieces_by_end(
            np.frombuffer(content, np.uint8, self._bounds[-1]), self._bounds, vocabulary
        )
        self._arcs: dict[int, list] = {}
        self._forward()
        self.best_paths = self._backtrack()

    def search(
        self, units: list[int]
    ) -> Iterator[tuple[float, list[tuple[int, list[int]]]]]:
        """Yield the segmentations of ``units``, best first, as the score loss and the (index, ids) of changed units.

        A hypothesis is a partial path from the end back to some byte. The forward score at that byte is an exact
        heuristic, so hypotheses are ranked by the loss of their best completion relative to the best path. No
        expansion is wasted, and ties are explored depth first.
        """
        arcs = [self._arcs_of(unit) for unit in units]
        heap = [(0.0, 0, len(units), 0, None)]
        tiebreaker = 0
        while heap:
            loss, _, unit_index, end, path = heapq.heappop(heap)
            while end or unit_index:
                if not end:
                    unit_index -= 1
                    end = len(arcs[unit_index])
                (_, length, piece), *alt_arcs = arcs[unit_index][end - 1]
                for arc_loss, alt_length, alt_piece in alt_arcs:
                    tiebreaker -= 1
                    alt_path = (unit_index, alt_piece, True, path)
                    heapq.heappush(
                        heap,
                        (
                            loss + arc_loss,
                            tiebreaker,
                            unit_index,
                            end - alt_length,
                            alt_path,
                        ),
                    )
                end = end - length
                path = (unit_index, piece, False, path)
            yield loss, _backtrack_changed_units(path)

    def _forward(self) -> None:
        """Compute the best and second-best score of every unit prefix, and the length of the best path's last piece."""
        lengths = np.diff(self._bounds)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = self._bounds[longest_first]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        self._best, second_best = np.empty(self._bounds[-1]), np.empty(self._bounds[-1])
        self._last_length = np.empty(self._bounds[-1], np.int32)
        # Sliding window of prefix scores, indexed by lookback distance in bytes and by unit.
        recent_best = np.zeros((1, len(starts)))
        recent_second = np.full((1, len(starts)), -np.inf)
        for position, count in enumerate(active_counts.tolist()):
            byte_indices = starts[:count] + position
            unit_indices = np.arange(count)
            window = np.s_[: len(self._pieces), :count]
            recent_best = recent_best[window]
            recent_second = recent_second[window]
            piece_scores = self._scores[self._pieces[: len(recent_best), byte_indices]]
            totals = recent_best + piece_scores
            best_arc = totals.argmax(axis=0)
            self._best[byte_indices], self._last_length[byte_indices] = (
                totals[best_arc, unit_indices],
                best_arc + 1,
            )
            totals[best_arc, unit_indices] = (
                recent_second[best_arc, unit_indices]
                + piece_scores[best_arc, unit_indices]
            )
            second_best[byte_indices] = totals.max(axis=0)
            recent_best = np.concatenate([self._best[None, byte_indices], recent_best])
            recent_second = np.concatenate(
                [second_best[None, byte_indices], recent_second]
            )
        last = self._bounds[1:] - 1
        self.unit_scores, self.gaps = (
            self._best[last],
            self._best[last] - second_best[last],
        )

    def _backtrack(self) -> pa.ListArray:
        on_path = np.zeros(self._bounds[-1], bool)
        starts = self._bounds[:-1]
        positions = self._bounds[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self._last_length[positions]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        ends = on_path.nonzero()[0]
        ids = self._pieces[self._last_length[ends] - 1, ends]
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, self._bounds).astype(np.int32), ids
        )

    def _arcs_of(self, unit: int) -> list[list[tuple[float, int, int]]]:
        """Return the (loss, length, id) of the pieces ending at each byte of a unit, with the Viterbi choice first."""
        if unit not in self._arcs:
            start, stop = self._bounds[unit : unit + 2].tolist()
            forward = [0.0, *self._best[start:stop].tolist()]
            lookbacks, ends = (self._pieces[:, start:stop] != NO_PIECE).nonzero()
            pieces = self._pieces[lookbacks, start + ends]
            arcs = [[] for _ in range(start, stop)]
            matches = zip(
                lookbacks.tolist(),
                ends.tolist(),
                pieces.tolist(),
                self._scores[pieces].tolist(),
            )
            for lookback, end, piece, score in matches:
                if forward[end - lookback] > -np.inf:
                    arcs[end].append(
                        (
                            forward[end + 1] - (forward[end - lookback] + score),
                            lookback + 1,
                            piece,
                        )
                    )
            self._arcs[unit] = [sorted(incoming) for incoming in arcs]
        return self._arcs[unit]


def _cut(
    texts: Sequence[bytes | None], vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into units, returning all units in order and each text's offset into them."""
    prefixed = [vocabulary.prefix + text if text else b"" for text in texts]
    content = b"".join(prefixed)
    text_bounds = offsets([len(text) for text in prefixed])
    values = np.frombuffer(content, np.uint8)
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined.take(
        values[:-1].astype(np.uint16) << 8 | values[1:]
    )
    is_boundary[text_bounds] = True
    unit_bounds = is_boundary.nonzero()[0].astype(np.int32)
    units = pa.Array.from_buffers(
        pa.binary(),
        len(unit_bounds) - 1,
        [None, pa.py_buffer(unit_bounds), pa.py_buffer(content)],
    )
    return units, np.searchsorted(unit_bounds, text_bounds)


def _pieces_by_end(
    content: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return piece ids indexed by (length - 1, end position), using byte fallback where no piece starts."""
    pieces = np.full(
        (vocabulary.longest, len(content)),
        NO_PIECE,
        np.min_scalar_type(-len(vocabulary.scores)),
    )
    has_next = np.ones(len(content), bool)
    starts_piece = np.zeros(len(content), bool)
    has_next[bounds[1:] - 1] = False
    positions = np.arange(len(content))
    nodes = np.zeros(len(content), np.int32)
    for lookback, row in enumerate(pieces):
        if not len(positions):
            break
        nodes = vocabulary.step(nodes, content[positions])
        row[positions] = matches = vocabulary.piece_at.take(nodes)
        starts_piece[positions[matches != NO_PIECE] - lookback] = True
        active = ((nodes > 0) & has_next[positions]).nonzero()[0]
        positions = positions[active] + 1
        nodes = nodes[active]
    pieces[0, ~starts_piece] = vocabulary.byte_ids[content[~starts_piece]]
    return pieces


def _smallest_gap_indices(gaps: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of up to ``count`` smallest finite gaps. Ties prefer the lower index."""
    gaps, indices = gaps.copy(), []
    for _ in range(min(count, len(gaps))):
        index = gaps.argmin()
        if gaps[index] == np.inf:
            break
        indices.append(index)
        gaps[index] = np.inf
    return np.array(sorted(indices), int)


def _backtrack_changed_units(path: tuple | None) -> list[tuple[int, list[int]]]:
    """Return the units that differ from the best path, given a linked list of (unit index, id, is_alternative, next)."""
    ids_by_unit, changed = {}, set()
    while path:
        unit_index, piece, is_alternative, path = path
        ids_by_unit.setdefault(unit_index, []).append(piece)
        if is_alternative:
            changed.add(unit_index)
    return [(unit_index, ids_by_unit[unit_index]) for unit_index in sorted(changed)]
