"""Read and write CSV files and folders with headers, so that strings round-trip unchanged."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rollbook.functions.parsing import decimal_number, iso_date, whole_number
from rollbook.operators.rows import compute_once, create_literal_df, observe_metrics
from rollbook.sources import csv_records, files
from rollbook.sources.schemas import COLUMN_TYPES
from rollbook.sources.scratch import temporary_folder

# Streaming reads load whole files, so limiting the file size bounds the size of a read task.
ROWS_PER_FILE = 1_000_000

# Gzip files are not splittable and Spark packs files into partitions by on-disk size, so use a lower row limit.
_ROWS_PER_COMPRESSED_FILE = 200_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TYPE_PARSERS = {
    "bigint": whole_number,
    "int": whole_number,
    "double": decimal_number,
    "date": iso_date,
}


def read_text_columns(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or folder with all columns as strings and empty fields as null.

    Large files are split across tasks, line endings may be mixed, and an unclosed quote corrupts only its own line.
    Files whose names start with '_' or '.' are ignored.

    Args:
        multiline: Whether quoted fields may contain line breaks. If so, the files are scanned for them first.
    """
    if not files.has_matching_file(spark, path, "*"):
        raise FileNotFoundError(f"No CSV file in {path}")
    single_line_df = spark.read.options(**_DIALECT_OPTIONS).csv(
        str(path), header=True, enforceSchema=False
    )
    lines = spark.read.text(str(path), lineSep="\n")
    multiline_files = csv_records.find_multiline_files(lines) if multiline else []
    if not multiline_files:
        return single_line_df
    is_multiline_file = F.col("_metadata.file_path").isin(multiline_files)
    records = csv_records.assemble_records(
        lines.filter(is_multiline_file), len(single_line_df.columns)
    )
    return single_line_df.filter(~is_multiline_file).union(
        _parse_records(records, single_line_df.columns)
    )


def stream_text_columns(
    reader: DataStreamReader, path: str, header: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Stream CSV files like ``read_text_columns``. Every file must have exactly the given header.

    Args:
        multiline: Whether quoted fields may contain line breaks. A stream cannot pre-scan its files, so each is then
            read whole and must fit in task memory. Disable this to split very large files with one record per line.
    """
    if not multiline:
        return reader.options(**_DIALECT_OPTIONS).csv(
            path, _build_string_schema(header), header=True, enforceSchema=False
        )
    exploded_records = F.posexplode(
        csv_records.split_records(F.col("value"), len(header))
    ).alias("place", "record")
    records = reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), exploded_records
    )
    return _parse_records(records.withColumn("is_header", F.col("place") == 0), header)


def restore_types(
    frame: DataFrame, types: Mapping[str, str] = COLUMN_TYPES
) -> DataFrame:
    """Cast string columns to the given types by name. Invalid values become null; missing columns are skipped."""
    typed_columns = {
        name: _TYPE_PARSERS.get(types[name], F.col)(name).try_cast(types[name])
        for name in frame.columns
        if name in types
    }
    return frame.withColumns(typed_columns)


def read_typed(
    spark: SparkSession, path: str, types: Mapping[str, str] = COLUMN_TYPES
) -> DataFrame:
    """Read a cleaned table or report and restore its column types."""
    return restore_types(read_text_columns(spark, path), types)


def read_in_order(
    spark: SparkSession, path: str, types: Mapping[str, str]
) -> DataFrame:
    """Read a file just written with these columns in a single task, preserving row order.

    Intended for small tables or the first rows of a larger one.
    """
    reader = spark.read.options(**_DIALECT_OPTIONS).schema(_build_string_schema(types))
    return restore_types(
        reader.csv(str(path), header=True, multiLine=True, lineSep="\n"), types
    )


def write_folder(
    frame: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    compressed: bool = False,
) -> int:
    """Overwrite a CSV folder and return the record count observed during the write.

    Args:
        compressed: Write ``.csv.gz`` files, which this module's readers decompress transparently.
    """
    files.require_safe_overwrite(frame.sparkSession, path)
    observed_df, observation = observe_metrics(frame, records=F.count("*"))
    writer = observed_df.write.options(
        **_DIALECT_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    if compressed:
        writer = writer.options(
            **_GZIP_OPTIONS,
            maxRecordsPerFile=min(rows_per_file, _ROWS_PER_COMPRESSED_FILE),
        )
    writer.csv(str(path), mode="overwrite", header=True)
    return observation.get["records"]


def write_sorted(frame: DataFrame, order: Sequence[Column], path: str) -> int:
    """Overwrite a folder with a single sorted CSV file of any size and return the record count.

    Range partitions are sorted and formatted in parallel. Only the concatenation of the part files is serial.
    """
    spark = frame.sparkSession
    files.require_safe_overwrite(spark, path)
    options = _DIALECT_OPTIONS | {
        "compression": "none",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    with temporary_folder(spark) as staging_dir:
        observed_df, observation = observe_metrics(
            frame.orderBy(*order), records=F.count("*")
        )
        observed_df.write.options(**options).csv(staging_dir, mode="append")
        empty_df = create_literal_df(spark, [], _build_string_schema(frame.columns))
        empty_df.write.options(**options).csv(str(path), mode="overwrite", header=True)
        output_file = files.join(path, *files.list_part_files(spark, path))
        files.join_parts(
            spark, files.read_text(spark, output_file), staging_dir, output_file
        )
    files.write_text(spark, files.join(path, "_SUCCESS"), "")
    return observation.get["records"]


def write_single_csv(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Write a small set of rows from the driver as a single CSV file instead of a folder."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    files.write_text(spark, path, buffer.getvalue())


def _parse_records(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse each ``record`` into string columns. The query fails if a file's header does not match."""
    field_names = [f"field_{index}" for index in range(len(header))]
    record = F.when(F.col("is_header"), F.ltrim("record", F.lit("\ufeff"))).otherwise(
        F.col("record")
    )
    parsed_df = compute_once(
        records,
        fields=F.from_csv(record, _build_string_schema(field_names), _DIALECT_OPTIONS),
    )
    # Match by prefix because Spark generates names for empty headers and adds numeric suffixes to duplicates.
    header_matches = (
        F.lit(name.lower()).startswith(F.lower(f"fields.{field}"))
        for name, field in zip(header, field_names)
    )
    header_error = F.raise_error(
        F.concat("file", F.lit(f" does not start with the header {','.join(header)}"))
    )
    is_data = F.when(~F.col("is_header"), F.trim("record") != "").when(
        F.array_min(F.array(*header_matches)), False
    )
    return (
        parsed_df.filter(is_data.otherwise(header_error))
        .select("fields.*")
        .toDF(*header)
    )


def _build_string_schema(names: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)
