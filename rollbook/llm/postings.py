"""The inverted index for the Jaccard join, pruned of signatures that cannot match.

There are nearly as many signatures as words, and almost all of them are unique. They are therefore shuffled
in compressed blocks (``parcels``), one per hash bucket, and only shared signatures are expanded into rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from rollbook.llm.batches import find_runs, splitmix64
from rollbook.llm.shingles import DELETION, GUEST, SignatureGenerator

_SHINGLES_PER_BUCKET = 600_000
_ENTRIES_PER_BATCH = 600_000
# A key with this many entries is always kept, so its remaining entries need not be shuffled to its bucket.
_HOT_KEY_THRESHOLD = 6
# A key is a bucket number followed by 32 low bits. Hash collisions only add candidates.
_ENTRY_DTYPE = np.dtype(
    [("rest", "u4"), ("node", "i8"), ("segment", "i4"), ("kind", "i1")]
)


def build_shared_postings(
    texts: DataFrame, generator: SignatureGenerator, n_shingles: int
) -> DataFrame:
    """Return the ``key``, ``node``, ``segment`` and ``kind`` of every signature that may match another.

    Args:
        texts: Rows of binary ``text`` with a ``node`` id that is unique among the texts containing words.
        n_shingles: The sum of their shingle set sizes. The bucket count scales with it to keep buckets small.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(2 * n_partitions, n_shingles // _SHINGLES_PER_BUCKET)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for signatures in _iter_signature_batches(batches, generator):
            yield _partition_postings(signatures, n_buckets)

    # Routing of hot-key entries depends on row order, so sort to keep task retries deterministic.
    blocks = texts.sortWithinPartitions("node").mapInArrow(
        partition_batches, "lane long, bucket long, entries binary"
    )
    return blocks.groupBy("lane").applyInArrow(
        _filter_shared_postings, "key long, node long, segment int, kind byte"
    )


def _iter_signature_batches(
    batches: Iterator[pa.RecordBatch], generator: SignatureGenerator
) -> Iterator[list[tuple]]:
    """Yield lists of (node, keys, segments, kinds), each with a bounded number of entries."""
    signatures, n_entries = [], 0
    for batch in batches:
        for node, text in zip(batch["node"].to_pylist(), batch["text"]):
            for keys, segments, kinds in generator.signatures(
                generator.similarity.hashes(text.as_py())
            ):
                signatures.append((node, keys, segments, kinds))
                n_entries += len(keys)
            if n_entries >= _ENTRIES_PER_BATCH:
                yield signatures
                signatures, n_entries = [], 0
    if signatures:
        yield signatures


def _partition_postings(signatures: list[tuple], n_buckets: int) -> pa.RecordBatch:
    """Pack postings into blocks by bucket. Hot-key overflow gets a per-batch shuffle key (``lane``) to avoid skew."""
    nodes, keys, segments, kinds = zip(*signatures)
    hashes = (splitmix64(np.concatenate(keys)) % (n_buckets << 32)).view(np.int64)
    entries = np.empty(len(hashes), _ENTRY_DTYPE)
    entries["rest"] = hashes & 0xFFFFFFFF
    entries["node"] = np.repeat(nodes, [len(part) for part in keys])
    entries["segment"] = np.concatenate(segments)
    entries["kind"] = np.concatenate(kinds)

    key_order = np.argsort(hashes)
    sorted_hashes = hashes[key_order]
    is_overflow = np.zeros(len(hashes), bool)
    is_overflow[key_order[_HOT_KEY_THRESHOLD:]] = (
        sorted_hashes[_HOT_KEY_THRESHOLD:] == sorted_hashes[:-_HOT_KEY_THRESHOLD]
    )
    block_ids = ((hashes >> 32) * 2 + is_overflow).astype(
        np.min_scalar_type(2 * n_buckets)
    )
    block_order = np.argsort(block_ids, kind="stable")
    starts, _ = find_runs(block_ids[block_order])
    buckets, is_overflow_block = np.divmod(
        block_ids[block_order[starts]].astype(np.int64), 2
    )
    packed = [_pack(part) for part in np.split(entries.take(block_order), starts[1:])]
    overflow_key = -1 - nodes[0] % (1 << 62)
    return pa.record_batch(
        {
            "lane": np.where(is_overflow_block, overflow_key, buckets),
            "bucket": buckets,
            "entries": packed,
        }
    )


def _filter_shared_postings(parcels: pa.Table) -> pa.Table:
    """Keep a shuffle group's entries whose key is hot, or is shared and has both a subset entry and a probing node."""
    parts = [_unpack(packed) for packed in parcels["entries"].to_pylist()]
    entries = np.concatenate(parts)
    keys = (
        np.repeat(parcels["bucket"].to_numpy() << 32, [len(part) for part in parts])
        | entries["rest"]
    )
    indices = np.argsort(keys)
    if parcels["lane"][0].as_py() >= 0:
        starts, lengths = find_runs(keys[indices])
        has_subset = np.logical_or.reduceat(
            (entries["kind"] != DELETION)[indices], starts
        )
        has_probe = np.logical_or.reduceat(
            (entries["segment"] != GUEST)[indices], starts
        )
        indices = indices[
            np.repeat(
                (lengths >= _HOT_KEY_THRESHOLD)
                | ((lengths > 1) & has_subset & has_probe),
                lengths,
            )
        ]
    return pa.table(
        {"key": keys[indices]}
        | {name: entries[name][indices] for name in ("node", "segment", "kind")}
    )


def _pack(entries: np.ndarray) -> bytes:
    """Byte-shuffle and compress entries, so the high bytes of ids and segments compress to almost nothing."""
    return zstandard.compress(
        entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _ENTRY_DTYPE.itemsize, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), _ENTRY_DTYPE)
