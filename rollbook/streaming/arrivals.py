"""Shared streaming helpers for deduplicating events and writing micro-batches to tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.rows import aggregate, select_columns
from rollbook.sources import files
from rollbook.sources.stored import StoredTable, build_partition_filter

# Deduplication state never expires, so keep it on disk and checkpoint it incrementally.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def aggregate_with_new_flag(
    events: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate a stream over its full history, flagging groups first seen in the current batch as ``is_new``.

    There is no watermark because a duplicate may arrive months after the original. An aggregation is
    used instead of ``dropDuplicates`` because it combines duplicates before the shuffle, so a heavily
    duplicated event does not cause skew. In a stream, ``current_timestamp`` is the batch timestamp,
    which stays the same on replay.
    """
    timestamped = events.withColumn("arrival", F.current_timestamp())
    return aggregate(
        timestamped, keys, is_new=F.expr("min(arrival) = max(arrival)"), **aggregates
    )


def deduplicate_stream(events: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives."""
    return (
        aggregate_with_new_flag(events, events.columns).filter("is_new").drop("is_new")
    )


def start_stream(
    changes: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` with each micro-batch's changed rows and batch ID.

    After a restart, the last batch may be replayed with the same rows and batch ID.

    Args:
        folder: The parent of the ``checkpoint`` directory that holds the query's offsets and state.
        interval: The processing-time trigger interval, such as '5 minutes'. If omitted, the query
            processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .trigger(**trigger)
    )
    with _apply_default_settings(changes.sparkSession, _STATE_STORE_SETTINGS):
        return writer.option(
            "checkpointLocation", files.join(folder, "checkpoint")
        ).start()


def with_previous_values(
    table: StoredTable, rows: DataFrame, batch_id: int
) -> DataFrame:
    """Add a ``previous`` struct with each key's stored values before this batch, or null for new keys.

    Only the partitions present in ``rows`` are read.
    """
    partition_filter = (
        build_partition_filter(rows, table.partitions)
        if table.partitions and batch_id
        else "true"
    )
    previous_rows = table.read(before=batch_id, within=partition_filter)
    value_struct = F.struct(
        *(name for name in previous_rows.columns if name not in table.key)
    )
    matched_rows = previous_rows.join(rows, list(table.key), "left_semi")
    return rows.join(
        select_columns(matched_rows, *table.key, previous=value_struct),
        list(table.key),
        "left",
    )


def compute_running_totals(
    table: StoredTable,
    increments: DataFrame,
    batch_id: int,
    cumulative: Sequence[str] = (),
) -> DataFrame:
    """Add ``increments`` to the stored totals for their keys, returning the new totals and the ``previous`` struct.

    Args:
        cumulative: Columns that are already cumulative. These take the greater of the two values instead of the sum.
    """
    totals = {}
    for name, dtype in increments.dtypes:
        if name not in table.key:
            current = F.zeroifnull(name)
            previous = F.zeroifnull(f"previous.{name}")
            totals[name] = (
                F.greatest(current, previous)
                if name in cumulative
                else current + previous
            ).cast(dtype)
    return with_previous_values(table, increments, batch_id).withColumns(totals)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
