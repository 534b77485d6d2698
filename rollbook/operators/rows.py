"""DataFrame helpers for projection, aggregation, deduplication and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *names: str, **computed: Column) -> DataFrame:
    """Select columns by name, followed by computed ones. List a computed column in ``names`` to set its position."""
    extended_df = df.withColumns(computed) if computed else df
    return extended_df.selectExpr(
        *(f"`{name}`" for name in dict.fromkeys([*names, *computed]))
    )


def aggregate(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Group by ``keys`` and compute named aggregates. Returns exactly one row if ``keys`` is empty."""
    return df.groupBy(*keys).agg(*aggregates.values()).toDF(*keys, *aggregates)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects named metrics while the DataFrame is written.

    Call this after the last shuffle. Before a shuffle, rows would be double-counted whenever
    tasks are rerun after an executor is lost.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip would."""
    return df.selectExpr(
        *(
            f"nullif(`{name}`, '') AS `{name}`" if dtype == "string" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression once per row.

    Catalyst inlines a column's expression into every filter on that column, including the
    not-null filters it infers from joins. For columns parsed with regular expressions that multiplies
    the work. Passing the columns through a generator blocks this predicate pushdown.
    """
    names = ", ".join(f"`{name}`" for name in columns)
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({names})", f"inline(array(struct({names})))"
    )


def with_required_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns and drop rows where any of them is null."""
    return compute_once(df, **columns).filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
    )


def min_row(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the group's first row as a struct, ordered by ``columns`` with nulls last.

    Unlike ``dropDuplicates`` it is deterministic, and unlike a window it partially aggregates
    before the shuffle, so it tolerates skewed keys.
    """
    fields = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(f"min(struct({fields}))")


def deduplicate_by_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key, sorted ascending by the ``order_by`` columns. Other columns are dropped."""
    return aggregate(df, [key], survivor=min_row(order_by)).selectExpr(
        key, *(f"survivor.{name}" for name in order_by)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding a leading column with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{name!r} AS `{label_col}`", "*") for name, df in dfs.items()
    )


def row_counts(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each named DataFrame, computed in a single query plan."""
    return union_labelled(
        label_col,
        {name: df.selectExpr("count(*) AS row_count") for name, df in dfs.items()},
    )


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the ``row_count`` of each combination of values, excluding combinations with a null."""
    return aggregate(df.dropna(subset=columns), columns, row_count=F.count("*"))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column that emits one row per mapping. Values are input columns or literals."""
    structs = (
        F.named_struct(*(F.lit(part) for field in row.items() for part in field))
        for row in rows
    )
    return F.inline(F.array(*structs))


def aggregate_to_rows(
    df: DataFrame, label_col: str, value_col: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute global aggregates in one pass and unpivot them to one row each. A sum over no rows is 0."""
    return (
        aggregate(df, [], **aggregates)
        .unpivot([], None, label_col, value_col)
        .fillna({value_col: 0})
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and integers. Unlike ``createDataFrame`` this starts no Python workers."""
    structs = ", ".join(f"struct({', '.join(map(repr, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(cast(array({structs}) AS array<struct<{schema}>>))"
    )
