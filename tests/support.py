"""Test helpers for building small inputs and comparing results."""

import csv
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook import RawTables, Records
from rollbook.queries import sql
from rollbook.sources.schemas import (
    CSV_HEADERS,
    SEQUENCE_ID_COLUMNS,
    raw_columns,
    raw_schema,
)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(
        _make_arrow_table(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def make_raw_tables(spark: SparkSession, **tables: Iterable[Sequence]) -> RawTables:
    """Create raw tables from the given rows. Omitted tables are empty."""
    return RawTables.from_frames(
        {
            name: make_df(spark, tables.get(name, []), raw_schema(name))
            for name in CSV_HEADERS
        }
    )


def make_records(spark: SparkSession, **tables: Iterable[Sequence]) -> Records:
    """Create the cleaned ``Records`` view of the given raw rows."""
    return Records(make_raw_tables(spark, **tables))


def add_sequence_ids(rows: Iterable[Sequence], start: int = 1) -> list[tuple]:
    """Prepend a sequential ID to each row."""
    return [(sequence_id, *row) for sequence_id, row in enumerate(rows, start)]


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each raw table in ``data_dir``. Omitted tables get an empty file."""
    for name in CSV_HEADERS:
        fields = [
            (column, pa.int64() if column in SEQUENCE_ID_COLUMNS else pa.string())
            for column in raw_columns(name)
        ]
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(_make_arrow_table(tables.get(name, []), pa.schema(fields)), path)
    return str(data_dir)


def run_duckdb_query(query_name: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    """Run the named query's SQL in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in CSV_HEADERS:
        path = Path(data_dir, f"{table}.parquet")
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql.build_statement(query_name))


def fetch_duckdb_rows(
    query_name: str, data_dir: str | Path, *columns: str
) -> list[tuple]:
    """Return the rows from ``run_duckdb_query``, optionally selecting only the given columns."""
    result = run_duckdb_query(query_name, data_dir)
    positions = [result.columns.index(column) for column in columns or result.columns]
    return [tuple(row[position] for position in positions) for row in result.fetchall()]


def read_csv_rows(csv_dir: Path) -> list[list[str]]:
    """Read all CSV files in a directory in filename order, skipping header rows."""
    rows = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[1:]
    return rows


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def corrupt_other_term_partitions(data_dir: Path, year: int, term_name: str) -> int:
    """Corrupt the Parquet files in all other term partitions so that reading them fails. Return the file count."""
    all_files = set(data_dir.rglob("year=*/term_name=*/*.parquet"))
    other_term_files = all_files - set(
        data_dir.rglob(f"year={year}/term_name={term_name}/*.parquet")
    )
    for path in other_term_files:
        path.write_bytes(b"made-up damage")
    return len(other_term_files)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override Spark session config values for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Create an Arrow table, padding short rows with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
