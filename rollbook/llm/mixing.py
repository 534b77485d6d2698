"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

A source's *rate* is the number of times its documents must appear on average for it to reach its weight. Each
document's copy count is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a
hash of the document. Sampling therefore needs no coordination and is deterministic across runs and partitionings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.carried import PassthroughColumns
from rollbook.llm.sampling import uniform
from rollbook.operators.rows import compute_once
from rollbook.sources.scratch import materialize, materialize_measured

# Counts further from the mean than this multiple of (stddev + 1) have a probability below the hash resolution.
_POISSON_TAIL_WIDTH = 12
_COPIES_PER_ARRAY = 1024


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Upsample and downsample rows with ``doc_id``, ``source`` and ``text`` to the target source proportions.

    The result has the input's columns and is globally sorted by a hash of each copy.

    Null is treated as its own source. Null and empty texts add no size but are sampled like the rest of their
    source, and a source with no total size is dropped. Rows with the same id, source and text each get the same
    number of copies. An empty input gives an empty result.

    Args:
        weights: Relative source weights, normalized to sum to 1 over the sources present. Unlisted sources
            are dropped.
        exponent: Without ``weights``, a source's weight is its size to this power: 1 is proportional, 0 is uniform.
        epochs: The expected size of the result as a multiple of the input's.
        size: The size of a row, such as its token count. Defaults to its character count.
        seed: The sampling seed. Different seeds give independent mixtures.
        annotate: Whether to add or replace the source's ``target_weight`` and ``rate``, the zero-based ``copy``
            number, and the ``shuffle_key`` that orders the result.
    """
    rates = materialize(
        _with_poisson_cdf(
            compute_source_rates(documents, weights, exponent, epochs, size)
        )
    )
    added_columns = ["target_weight", "rate", "copy", "shuffle_key"] if annotate else []
    passthrough = PassthroughColumns(documents, added_columns)
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("identity")
    rows = documents.select(
        *passthrough.hidden, row_hash, F.col("source").alias("origin")
    )
    rows = rows.join(rates, F.col("origin").eqNullSafe(F.col("source")))
    n_copies = F.col("least") + F.size(
        F.filter("cumulative", lambda prob: prob <= uniform(F.col("identity")))
    )
    sampled = compute_once(rows, count=n_copies).filter(F.col("count") > 0)

    # Explode in two steps to keep arrays bounded regardless of the copy count.
    last_index = F.col("count") - 1
    chunks = sampled.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_ARRAY)))
    )
    copy_index = F.explode(
        F.sequence("start", F.least(last_index, F.col("start") + _COPIES_PER_ARRAY - 1))
    )
    copies = chunks.withColumn("copy", copy_index).withColumn(
        "shuffle_key", F.xxhash64("identity", "copy")
    )
    return copies.orderBy("shuffle_key").select(*passthrough.restored, *added_columns)


def compute_source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_weight`` and sampling ``rate`` of each ``source`` used by ``mix_sources``."""
    if (
        epochs <= 0
        or not 0 <= exponent <= 1
        or any(weight < 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The epochs must be positive, the exponent from 0 to 1, and no weight may be negative"
        )
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    sizes = documents.groupBy("source").agg(
        F.sum(F.length("text") if size is None else size).alias("size")
    )
    # Decimal sums are order-independent, so the rates do not depend on the partitioning.
    weighted = sizes.filter(F.col("size") > 0).withColumn(
        "weight", weight.cast("decimal(36,18)")
    )
    sources, totals = materialize_measured(
        weighted, size=F.sum("size"), weight=F.sum("weight")
    )
    target_weight = F.col("weight").cast("double") / F.lit(totals["weight"]).cast(
        "double"
    )
    rate = target_weight * F.lit(totals["size"]) * epochs / F.col("size")
    included_sources = sources.filter(F.col("weight") > 0)
    return included_sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.create_map(
        *(F.lit(part) for entry in named_weights.items() for part in entry)
    ).cast("map<string, double>")
    source_weight = F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add each source's Poisson CDF as ``cumulative``, starting at the count ``least``.

    Probabilities follow p(k) = p(k - 1) * rate / k, accumulated in log space to stay stable for large rates.
    """
    half_width = _POISSON_TAIL_WIDTH * (F.sqrt("rate") + 1)
    min_count = F.greatest(F.lit(0), F.floor(F.col("rate") - half_width))
    counts = rates.withColumn(
        "k", F.explode(F.sequence(min_count, F.ceil(F.col("rate") + half_width)))
    )
    running_window = Window.partitionBy("source").orderBy("k")
    log_ratio = F.when(
        F.col("k") > min_count, F.log(F.col("rate") / F.col("k"))
    ).otherwise(0.0)
    masses = counts.withColumn("mass", F.exp(F.sum(log_ratio).over(running_window)))
    cdf = masses.withColumn(
        "share",
        F.sum("mass").over(running_window)
        / F.sum("mass").over(Window.partitionBy("source")),
    )
    cumulative = F.sort_array(F.collect_list("share")).alias("cumulative")
    return cdf.groupBy("source", "target_weight", "rate").agg(
        F.min("k").alias("least"), cumulative
    )
