"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering of the matching pairs.

Exact duplicates are collapsed into one *node*. Each node is indexed by its signatures (see ``shingles``), looks
up their posting list lengths, and probes the cheapest lists that still guarantee finding every similar set.
Candidate pairs are verified against the original text.

Clustering needs only enough edges to connect each component. Each node's best candidate is verified first, which
connects most of a large cluster in linear work. Then all remaining candidates *between* clusters are verified.

The input has ``doc_id`` (long) and ``text``. Words are split on ASCII whitespace, and A to Z are lowercased.
A text that is null or has no words has an empty shingle set and no matches. Every row is a document, even if its
id is null or repeated; repeated rows are exact duplicates. Texts are never truncated. Other columns are ignored.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import probing
from rollbook.llm.batches import map_texts, use_small_batches
from rollbook.llm.bloom import BloomFilter
from rollbook.llm.carried import PassthroughColumns
from rollbook.llm.postings import build_shared_postings
from rollbook.llm.shingles import SignatureGenerator, SimilarityConfig, parity_bitmap
from rollbook.operators.components import connected_components
from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import compute_once
from rollbook.sources.scratch import materialize, materialize_measured

_WORD_CHAR = r"[^\x20\x09-\x0D]"


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, and the minimum id in its cluster as ``component_id``.

    The cluster includes the row itself. ``component_id`` is null only if every id in the cluster is null.
    """
    index = _SimilarityIndex(documents, similarity)
    clusters = index.classes().select("digest", "component_id")
    rows = join_dimension(
        index.rows.select("doc_id", "n_shingles", "digest"),
        clusters,
        ["digest"],
        "left",
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return each similar pair of distinct texts once (``node``, ``other``), and a ``doc_id`` to ``node`` mapping.

    The pair count is quadratic in the cluster size. Use ``cluster_near_duplicates`` unless every pair is needed.
    """
    index = _SimilarityIndex(documents, similarity)
    singletons = index.nodes.withColumn("component", F.col("node"))
    members = join_dimension(
        index.rows, index.nodes.select("digest", "node"), ["digest"], "left"
    )
    return index.verified(index.candidates_between(singletons)), members.select(
        "doc_id", "node"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, with all its columns. Rows without words are always kept."""
    clusters, metrics = materialize_measured(
        _SimilarityIndex(documents, similarity).classes(), texts=F.count("*")
    )
    clustered_filter = BloomFilter.of(clusters, "digest", metrics["texts"])
    passthrough = PassthroughColumns(documents)
    texts = documents.select(*passthrough.hidden, "doc_id", "text")
    rows = compute_once(
        texts, digest=F.when(F.col("text").rlike(_WORD_CHAR), _digest(F.col("text")))
    )
    id_nulls_last = F.struct(F.isnull("doc_id"), "doc_id")
    first_rows = clustered_filter.possible_hits(rows, "digest").groupBy("digest")
    first_rows = first_rows.agg(
        F.min_by(F.struct(passthrough.names), id_nulls_last).alias("row")
    )
    deduplicated = first_rows.join(
        clusters.filter(~F.col("leads")), "digest", "left_anti"
    ).select("row.*")
    singletons = clustered_filter.certain_misses(rows, "digest").select(
        passthrough.names
    )
    return singletons.union(deduplicated).select(passthrough.restored)


class _SimilarityIndex:
    """The materialized tables for one similarity join.

    Attributes:
        rows: The ``doc_id``, text ``digest``, ``n_shingles`` and ``spare_tests`` of each input row.
        nodes: The ``digest``, ``node``, ``first_id``, ``copies`` and shingle stats of each distinct text with words.
        postings: The inverted index of signatures that may match.
        probes: The posting lists selected for each node to probe.
    """

    def __init__(self, documents: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        generator = SignatureGenerator(similarity)
        use_small_batches(documents.sparkSession)
        texts = documents.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary")
        )
        texts = texts.toDF("doc_id", "text")
        self._texts = compute_once(texts, digest=_digest(F.col("text")))
        self.rows = materialize(_compute_shingle_stats(self._texts, generator))
        needs_lookup = (F.col("copies") > 1) | ~F.col("node").eqNullSafe(
            F.col("first_id")
        )
        self.nodes, metrics = materialize_measured(
            _assign_node_ids(self.rows),
            irregular=F.count_if(needs_lookup),
            shingles=F.coalesce(F.sum("n_shingles"), F.lit(0)),
        )
        # Most rows have a unique text and use their doc_id as the node id, so they need no shuffle.
        lookup_filter = BloomFilter.of(
            self.nodes.filter(needs_lookup), "digest", metrics["irregular"]
        )
        unique_texts = lookup_filter.certain_misses(self._texts, "digest").select(
            F.col("doc_id").alias("node"), "text"
        )
        node_texts = unique_texts.union(self._bodies(lookup_filter))
        self.postings = materialize(
            build_shared_postings(node_texts, generator, metrics["shingles"])
        )
        self.probes = materialize(probing.allocate_probes(self.postings, self.nodes))

    def classes(self) -> DataFrame:
        """Return ``digest`` and ``component_id`` of texts with exact or near duplicates; ``leads`` marks representatives."""
        best_candidates = probing.select_best_candidates(
            self.probes, self.nodes, self.similarity
        )
        initial_components = connected_components(
            self.verified(best_candidates), "node", "other"
        )
        labelled = materialize(
            _relabel_components(
                self.nodes.withColumn("component", F.col("node")), initial_components
            )
        )
        cross_edges = self.verified(self.candidates_between(labelled))
        merged = _relabel_components(
            labelled, connected_components(cross_edges, "component", "other_component")
        )
        members = merged.select("digest", "component", "first_id", "copies")
        representatives = members.groupBy("component").agg(
            F.min("first_id").alias("component_id"),
            F.min_by(
                "digest", F.struct(F.isnull("first_id"), "first_id", "digest")
            ).alias("leader"),
            F.sum("copies").alias("size"),
        )
        clustered = join_dimension(
            members, representatives.filter(F.col("size") > 1), ["component"]
        )
        return clustered.select(
            "digest",
            "component_id",
            (F.col("digest") == F.col("leader")).alias("leads"),
        )

    def candidates_between(self, labelled: DataFrame) -> DataFrame:
        """Return the candidate pairs whose nodes are labelled with different components."""
        return probing.candidates_between(
            self.postings, self.probes, labelled, self._bitmaps, self.similarity
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to those whose ``node`` and ``other`` are similar, comparing the original texts."""
        similarity = self.similarity
        pairs, metrics = materialize_measured(pairs, pairs=F.count("*"))
        if not metrics["pairs"]:
            return pairs
        endpoints = pairs.select(F.explode(F.array("node", "other")).alias("node"))
        node_texts = self._bodies(self._digests(endpoints, 2 * metrics["pairs"]))
        with_texts = pairs.join(node_texts, "node").join(
            node_texts.toDF("other", "other_text"), "other"
        )
        columns = pairs.columns

        def filter_similar_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shingles = lru_cache(maxsize=4)(similarity.shingles)
            for batch in batches:
                texts = zip(batch["text"], batch["other_text"])
                is_similar = [
                    similarity.links(shingles(left.as_py()), shingles(right.as_py()))
                    for left, right in texts
                ]
                yield batch.select(columns).filter(pa.array(is_similar, pa.bool_()))

        return with_texts.mapInArrow(filter_similar_pairs, pairs.schema)

    def _bodies(self, digest_filter: BloomFilter) -> DataFrame:
        """Return one ``node`` and ``text`` row for each node that passes the Bloom filter."""
        texts = (
            digest_filter.possible_hits(self._texts, "digest")
            .groupBy("digest")
            .agg(F.first("text").alias("text"))
        )
        return texts.join(self.nodes, "digest").select("node", "text")

    def _bitmaps(self, node_ids: DataFrame, max_nodes: int) -> DataFrame:
        """Compute the parity ``bitmap`` of each requested ``node`` without shuffling the texts."""
        hashes = self.similarity.hashes

        def compute_bitmaps(texts: pa.Array) -> pa.Array:
            return pa.array(
                [parity_bitmap(hashes(text)) for text in texts.to_pylist()], pa.binary()
            )

        texts = self._digests(node_ids, max_nodes).possible_hits(self._texts, "digest")
        bitmaps = texts.select(
            "digest",
            map_texts(F.col("text"), compute_bitmaps, pa.binary()).alias("bitmap"),
        )
        return bitmaps.distinct().join(self.nodes, "digest").select("node", "bitmap")

    def _digests(self, node_ids: DataFrame, max_nodes: int) -> BloomFilter:
        return BloomFilter.of(
            self.nodes.join(node_ids.select("node").distinct(), "node"),
            "digest",
            max_nodes,
        )


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _compute_shingle_stats(
    texts: DataFrame, generator: SignatureGenerator
) -> DataFrame:
    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_sets = (
                generator.similarity.hashes(text.as_py()) for text in batch["text"]
            )
            sizes, spare_tests = zip(
                *((len(hashes), generator.spare_tests(hashes)) for hashes in hash_sets)
            )
            yield batch.drop_columns("text").append_column(
                "n_shingles", sizes
            ).append_column("spare_tests", spare_tests)

    return texts.mapInArrow(
        compute_batch_stats,
        "doc_id long, digest binary, n_shingles long, spare_tests long",
    )


def _assign_node_ids(rows: DataFrame) -> DataFrame:
    """Use each text's minimum ``doc_id`` as its node id, since ids compress well, or a hash if it is null or not unique."""
    shingle_stats = (F.max(name).alias(name) for name in ("n_shingles", "spare_tests"))
    texts = rows.filter(F.col("n_shingles") > 0).groupBy("digest")
    texts = texts.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), *shingle_stats
    )
    duplicate_ids = (
        rows.groupBy(F.col("doc_id").alias("first_id"))
        .count()
        .filter(F.col("count") > 1)
    )
    node_id = F.coalesce(
        F.when(F.isnull("count"), F.col("first_id")), F.xxhash64("digest")
    )
    return (
        join_dimension(texts, duplicate_ids, ["first_id"], "left")
        .withColumn("node", node_id)
        .drop("count")
    )


def _relabel_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each node's ``component`` with the one that it was merged into."""
    merges = components.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    joined = join_dimension(nodes, merges, ["component"], "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
