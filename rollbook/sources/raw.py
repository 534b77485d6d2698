"""Load raw tables from Parquet, CSV, existing DataFrames or file streams."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.parsing import whole_number
from rollbook.operators.rows import empty_as_null, select_columns
from rollbook.sources import csv_folders, files
from rollbook.sources.schemas import (
    CSV_HEADERS,
    SEQUENCE_ID_COLUMNS,
    raw_columns,
    raw_schema,
)

# Event sequence IDs are optional because cleaning never reads them.
_EVENT_ID_COLUMNS = ("gradeid", "attendanceid")


class RawTables:
    """A dataset's raw tables, accessed by name, as in ``raw["grades"]``.

    Tables are loaded lazily on first access. Empty strings are normalized to null because CSV cannot
    distinguish the two; all downstream code relies on this.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    def __getitem__(self, table: str) -> DataFrame:
        frame = self.as_delivered(table)
        for name, dtype in frame.dtypes:
            if name in SEQUENCE_ID_COLUMNS and dtype == "string":
                frame = frame.withColumn(name, whole_number(name))
        return empty_as_null(frame)

    def as_delivered(self, table: str) -> DataFrame:
        """Return a table without normalization, for jobs that pass rows through unchanged."""
        return self._open_table(table)

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Self:
        """Wrap DataFrames that use the raw column names, such as catalog tables."""
        return cls(frames.__getitem__)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read ``<table>.parquet`` from a folder, falling back to ``<table>.csv``. Either may be a file or a folder.

        Loading a table raises ``ValueError`` if a required column is missing.
        """
        csv_tables = cls.from_csv(spark, folder)

        def load_table(table: str) -> DataFrame:
            if _is_csv(spark, folder, table):
                return csv_tables.as_delivered(table)
            _require_parquet_columns(spark, folder, table)
            return spark.read.schema(raw_schema(table)).parquet(
                _parquet_path(folder, table)
            )

        return cls(load_table)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str,
        optional: Iterable[str] = (),
        multiline: bool = True,
    ) -> Self:
        """Read ``<table>.csv`` from a folder, matching columns by header name regardless of order or case.

        Loading a table raises ``ValueError`` if a required column is missing. Extra columns are ignored.

        Args:
            optional: Columns to fill with null if they are missing from a table.
            multiline: See ``csv_folders.read_text_columns``.
        """
        optional = tuple(optional)
        return cls(
            lambda table: _read_csv(
                spark, csv_path(folder, table), table, optional, multiline
            )
        )

    @classmethod
    def follow_folder(
        cls,
        spark: SparkSession,
        folder: str,
        bytes_per_batch: int = 64 * 2**30,
        multiline: bool = True,
    ) -> Self:
        """Read a folder's tables as streams that ingest each new file once.

        CSV headers must exactly match ``CSV_HEADERS``.

        Args:
            bytes_per_batch: Micro-batch size limit, so that a backlog is processed incrementally.
            multiline: See ``csv_folders.stream_text_columns``.
        """

        def load_stream(table: str) -> DataFrame:
            # The default maxFileAge would skip files more than a week older than the newest one.
            reader = spark.readStream.options(
                maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
            )
            # The file stream source requires a folder or a glob. This glob also matches a single file.
            pattern = f"{{{table}}}"
            if not _is_csv(spark, folder, table):
                _require_parquet_columns(spark, folder, table)
                return reader.schema(raw_schema(table)).parquet(
                    _parquet_path(folder, pattern)
                )
            stream_df = csv_folders.stream_text_columns(
                reader, csv_path(folder, pattern), CSV_HEADERS[table], multiline
            )
            return stream_df.toDF(*raw_columns(table))

        return cls(load_stream)


def csv_path(folder: str, table: str) -> str:
    """Return the path of a raw table's CSV dataset within a folder."""
    return files.join(folder, f"{table}.csv")


def write_csv(
    frame: DataFrame, folder: str, table: str, compressed: bool = False
) -> int:
    """Overwrite a raw CSV dataset using its standard headers and return the record count."""
    headers = raw_columns(table)
    renamed_df = select_columns(frame, *headers).toDF(*headers.values())
    return csv_folders.write_folder(
        renamed_df, csv_path(folder, table), compressed=compressed
    )


def locate_columns(
    csv_columns: Sequence[str], table: str, path: str, optional: Iterable[str] = ()
) -> dict[str, int | None]:
    """Map each raw column to its index in a CSV header. Raise ``ValueError`` listing any missing required columns."""
    header_indices = {column.lower(): index for index, column in enumerate(csv_columns)}
    headers = raw_columns(table)
    column_indices = {
        name: header_indices.get(header.lower(), header_indices.get(name))
        for name, header in headers.items()
    }
    _raise_on_missing_columns(
        path,
        {
            name: headers[name]
            for name, index in column_indices.items()
            if index is None
        },
        optional,
    )
    return column_indices


def _require_parquet_columns(spark: SparkSession, folder: str, table: str) -> None:
    """Fail fast if a Parquet table is missing required columns.

    With an explicit schema, Spark would read a missing column as null and cleaning would drop every row.
    """
    path = _parquet_path(folder, table)
    files.require_paths(spark, [path])
    if parquet_columns := files.read_parquet_columns(spark, path):
        _raise_on_missing_columns(
            path,
            {
                name: name
                for name in raw_columns(table)
                if name not in map(str.lower, parquet_columns)
            },
        )


def _raise_on_missing_columns(
    path: str, missing_columns: Mapping[str, str], optional: Iterable[str] = ()
) -> None:
    missing_required = [
        label
        for name, label in missing_columns.items()
        if name not in (*_EVENT_ID_COLUMNS, *optional)
    ]
    if missing_required:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_required)}")


def _parquet_path(folder: str, table: str) -> str:
    return files.join(folder, f"{table}.parquet")


def _is_csv(spark: SparkSession, folder: str, table: str) -> bool:
    return not files.exists(spark, _parquet_path(folder, table)) and files.exists(
        spark, csv_path(folder, table)
    )


def _read_csv(
    spark: SparkSession, path: str, table: str, optional: Sequence[str], multiline: bool
) -> DataFrame:
    frame = csv_folders.read_text_columns(spark, path, multiline)
    column_indices = locate_columns(frame.columns, table, path, optional)
    source_exprs = {
        name: "string(NULL)" if index is None else frame.columns[index]
        for name, index in column_indices.items()
    }
    return frame.selectExpr(
        *(f"{expr} AS {name}" for name, expr in source_exprs.items())
    )
