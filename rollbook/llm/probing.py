"""Probe allocation and candidate generation: the Jaccard join stages between indexing and verification."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.bloom import BloomFilter
from rollbook.llm.shingles import DEEP_SUBSET, DELETION, GUEST, SimilarityConfig
from rollbook.llm.tiles import plan_tile_grid, cogroup_tiles
from rollbook.operators.joins import join_dimension
from rollbook.sources.scratch import materialize, materialize_measured

_POSTINGS_PER_CELL = 200_000
_NODES_PER_TILE = 2048
_BYTES_PER_TILE = 16 << 20
_PAIR_COLUMNS = ["node", "other", "component", "other_component"]


def allocate_probes(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's probes: the posting ``list``, its match count (``found``) and a ``suggested`` node of its key.

    A segment's first test looks up its subset among subsets. Its second test looks up the subset among deletions
    and its deletions among subsets. The second is only valid together with the first, so its cost includes both and
    it is never selected alone. Each node skips its ``spare_tests`` most expensive tests. Tests with no matches
    produce no rows: they cost nothing and pass without a probe.
    """
    is_deletion = F.col("kind") == DELETION
    key_stats = postings.groupBy("key").agg(
        F.count_if(~is_deletion).alias("subsets"),
        F.count_if(is_deletion).alias("deletions"),
        F.min("node").alias("least"),
        F.max("node").alias("greatest"),
    )
    probe_postings = join_dimension(
        postings.filter(F.col("segment") != GUEST),
        key_stats.filter(F.col("subsets") > 0),
        ["key"],
    )
    suggested = F.when(F.col("least") == F.col("node"), F.col("greatest")).otherwise(
        F.col("least")
    )
    probe_postings = probe_postings.withColumn("suggested", suggested).join(
        nodes.select("node", "spare_tests"), "node"
    )

    first_test, second_test = F.lit(1), F.lit(2)
    tests = F.when(is_deletion, F.array(second_test)).when(
        F.col("kind") == DEEP_SUBSET, F.array(first_test, second_test)
    )
    is_deletion_list = ~is_deletion & (F.col("test") == second_test)
    n_other_subsets = F.col("subsets") - (~is_deletion).cast("long")
    lookups = probe_postings.withColumn(
        "test", F.explode(tests.otherwise(F.array(first_test)))
    ).withColumns(
        {
            "found": F.when(is_deletion_list, F.col("deletions")).otherwise(
                n_other_subsets
            ),
            "charge": n_other_subsets
            + F.when(is_deletion_list, F.col("deletions")).otherwise(0),
        }
    )
    cost = F.sum("charge").over(Window.partitionBy("node", "segment", "test"))
    cost_desc_window = Window.partitionBy("node").orderBy(
        F.desc("cost"), F.desc("test"), "segment"
    )
    ranked = lookups.filter(F.col("charge") > 0).withColumn("cost", cost)
    ranked = ranked.withColumn("place", F.dense_rank().over(cost_desc_window))
    selected = ranked.filter(
        (F.col("place") > F.col("spare_tests")) & (F.col("found") > 0)
    )
    return selected.select(
        "node", _posting_list_id(is_deletion_list), "found", "suggested"
    )


def select_best_candidates(
    probes: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select at most one candidate (``other``) per ``node``: the centre of the group most of its probes point to.

    Nodes with the same suggested node form a group. Its centre is the member with the most probe matches per shingle.
    In a cluster of near-duplicates this is the one closest to the original, which matches the most other members.
    """
    sizes = nodes.select("node", "n_shingles")
    votes = probes.groupBy("node", "suggested").agg(
        F.count("*").alias("votes"), F.sum("found").alias("found")
    )
    centrality = F.sum("found").over(Window.partitionBy("node")) / F.col("n_shingles")
    votes = materialize(votes.join(sizes, "node").withColumn("centrality", centrality))
    centres = votes.groupBy("suggested").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("centre")
    )
    candidate = F.when(F.col("centre") == F.col("node"), F.col("suggested")).otherwise(
        F.col("centre")
    )
    votes_by_node = join_dimension(votes, centres, ["suggested"]).groupBy(
        "node", "n_shingles"
    )
    best_pairs = votes_by_node.agg(
        F.max(F.struct("votes", candidate.alias("partner")))["partner"].alias("other")
    )
    pairs_with_sizes = best_pairs.join(sizes.toDF("other", "other_size"), "other")
    size = F.col("n_shingles")
    other_size = F.col("other_size")
    filtered_pairs = pairs_with_sizes.filter(
        similarity.allows(F.abs(size - other_size), size + other_size)
    )
    return (
        filtered_pairs.select(F.greatest("node", "other"), F.least("node", "other"))
        .toDF("node", "other")
        .distinct()
    )


def candidates_between(
    postings: DataFrame,
    probes: DataFrame,
    node_components: DataFrame,
    get_bitmaps: Callable[[DataFrame, int], DataFrame],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return all cross-component candidate pairs found by the probes, as a ``node`` and a smaller ``other``.

    A posting list's members include both its indexed nodes and its probing nodes, because a one-deletion probe is not
    on the list it looks up. A list is skipped only if all its members belong to one component.

    Probes from a list's *dominant* (most frequent) component are compared only with members of other components, so an
    already connected group generates no pairs. Lists with the same minimum node share most of their members, so they
    are co-located in one cell, where a pair is emitted once regardless of how many of those lists contain it.

    Args:
        node_components: The ``component`` and ``n_shingles`` of every ``node``.
        get_bitmaps: Takes nodes and an upper bound on their count, and returns each node's parity ``bitmap``.
    """
    index_entries = postings.select(
        _posting_list_id(F.col("kind") == DELETION), "node", F.lit(False).alias("asks")
    )
    probe_entries = probes.select("list", "node", F.lit(True).alias("asks"))
    matched_entries = join_dimension(
        index_entries, probes.select("list").distinct(), ["list"], "left_semi"
    )
    by_component = (
        probe_entries.union(matched_entries)
        .join(node_components.select("node", "component"), "node")
        .groupBy("list", "component")
    )
    component_stats = by_component.agg(
        F.count("*").alias("size"),
        F.count_if(~F.col("asks")).alias("postings"),
        F.min("node").alias("least"),
    )
    list_stats = component_stats.groupBy("list").agg(
        F.max_by("component", "size").alias("major"),
        F.min("least").alias("least"),
        F.sum("postings").alias("postings"),
        F.count("*").alias("components"),
    )
    cross_component_lists, metrics = materialize_measured(
        list_stats.filter(F.col("components") > 1),
        lists=F.count("*"),
        postings=F.zeroifnull(F.sum("postings")),
    )
    n_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(
        F.xxhash64("least"),
        F.lit(max(n_partitions, metrics["postings"] // _POSTINGS_PER_CELL)),
    )

    all_entries = probe_entries.union(index_entries)
    filtered_entries = (
        BloomFilter.of(cross_component_lists, "list", metrics["lists"])
        .possible_hits(all_entries, "list")
        .join(cross_component_lists, "list")
    )
    # Each bucket has two cells: one for probes from minority components and one for probes from the dominant component.
    is_dominant = F.col("component") == F.col("major")
    minority_cell = 2 * bucket
    dominant_cell = 2 * bucket + 1
    probe_cells = F.array(F.when(is_dominant, dominant_cell).otherwise(minority_cell))
    index_cells = F.when(is_dominant, F.array(minority_cell)).otherwise(
        F.array(minority_cell, dominant_cell)
    )
    cell_entries = filtered_entries.join(
        node_components.select("node", "component", "n_shingles"), "node"
    )
    cell_entries = cell_entries.withColumn(
        "cell", F.explode(F.when(F.col("asks"), probe_cells).otherwise(index_cells))
    )
    by_member = cell_entries.groupBy("node", "component", "n_shingles", "cell", "asks")
    members, metrics = materialize_measured(
        by_member.agg(F.collect_list("list").alias("lists")), rows=F.count("*")
    )

    def split_join_sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return rows.filter(~F.col("asks")), rows.filter("asks")

    n_bytes = F.sum(8 * F.size("lists") + 2 * F.col("n_shingles"))
    n_splits = F.greatest(F.count("*") / _NODES_PER_TILE, n_bytes / _BYTES_PER_TILE)
    with_bitmaps = members.join(
        materialize(get_bitmaps(members, metrics["rows"])), "node"
    )
    tiles = cogroup_tiles(
        *split_join_sides(with_bitmaps),
        plan_tile_grid(*split_join_sides(members), n_splits, n_splits),
        F.xxhash64("node"),
    )

    def search(index_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        return _search_tile(index_side, probe_side, similarity)

    return tiles.applyInArrow(
        search, ", ".join(f"{name} long" for name in _PAIR_COLUMNS)
    ).distinct()


def _search_tile(
    index_side: pa.Table, probe_side: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Look up each probing node's posting lists and return the pairs that pass the size and bitmap filters."""
    nodes, components, sizes = (
        index_side[name].to_numpy() for name in ("node", "component", "n_shingles")
    )
    node_lists = index_side["lists"].combine_chunks()
    list_order = np.argsort(node_lists.flatten().to_numpy())
    list_ids = node_lists.flatten().to_numpy()[list_order]
    parent_rows = node_lists.value_parent_indices().to_numpy()[list_order]
    bitmaps = _Bitmaps(index_side["bitmap"].to_pylist())
    pairs = [np.empty((len(_PAIR_COLUMNS), 0), np.int64)]
    for probe, probed_lists in zip(
        probe_side.drop_columns("lists").to_pylist(), probe_side["lists"]
    ):
        node = probe["node"]
        component = probe["component"]
        size = probe["n_shingles"]
        is_match = np.zeros(len(nodes), bool)
        for start, stop in zip(
            *(
                list_ids.searchsorted(probed_lists.values.to_numpy(), side)
                for side in ("left", "right")
            )
        ):
            is_match[parent_rows[start:stop]] = True
        is_smaller = (sizes < size) | ((sizes == size) & (nodes < node))
        rows = np.flatnonzero(
            is_match
            & is_smaller
            & (components != component)
            & similarity.allows(size - sizes, size + sizes)
        )
        rows = rows[
            similarity.allows(
                bitmaps.differences(probe["bitmap"], rows), size + sizes[rows]
            )
        ]
        if len(rows):
            pairs.append(
                np.stack(
                    np.broadcast_arrays(node, nodes[rows], component, components[rows])
                )
            )
    return pa.table(dict(zip(_PAIR_COLUMNS, np.concatenate(pairs, axis=1))))


class _Bitmaps:
    """Parity bitmaps, stored as one matrix per bitmap length."""

    def __init__(self, bitmaps: list[bytes]):
        self._words = np.array([len(bitmap) // 8 for bitmap in bitmaps], int)
        self._places = np.empty(len(bitmaps), int)
        self._stacks = {}
        for n_words in set(self._words.tolist()):
            rows = np.flatnonzero(self._words == n_words)
            self._places[rows] = np.arange(len(rows))
            self._stacks[n_words] = np.frombuffer(
                b"".join(bitmaps[row] for row in rows), np.uint64
            ).reshape(-1, n_words)

    def differences(self, bitmap: bytes, rows: np.ndarray) -> np.ndarray:
        """Return each row's Hamming distance to ``bitmap``, which must be at least as long and is XOR-folded to fit."""
        distances = np.empty(len(rows), np.int64)
        lengths = self._words[rows]
        for n_words in set(lengths.tolist()):
            folded = np.bitwise_xor.reduce(
                np.frombuffer(bitmap, np.uint64).reshape(-1, n_words)
            )
            row_bitmaps = self._stacks[n_words][self._places[rows[lengths == n_words]]]
            distances[lengths == n_words] = np.bitwise_count(row_bitmaps ^ folded).sum(
                axis=1
            )
        return distances


def _posting_list_id(is_deletion_list: Column) -> Column:
    """Return the posting list id. Each key has two lists: one for subsets and one for deletions."""
    return (F.col("key") * 2 + is_deletion_list.cast("long")).alias("list")
