"""Ingestion job: load line-delimited exports into a raw dataset and quarantine malformed lines.

Lines are parsed independently, so a large file can be split across tasks and a malformed line affects no other record.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs.stages import run_concurrently, writing
from rollbook.operators.rows import (
    compute_once,
    create_literal_df,
    empty_as_null,
    observe_metrics,
)
from rollbook.sources import files, raw
from rollbook.sources.csv_records import split_fields, unquoted
from rollbook.sources.schemas import CORE_TABLES


def quarantine_path(raw_dir: str, table: str) -> str:
    """Return the path of a table's malformed lines, stored as Parquet with ``file_name`` and ``line`` columns."""
    return files.join(raw_dir, "quarantine", table)


def run(spark: SparkSession, exports_dir: str, raw_dir: str) -> DataFrame:
    """Ingest five exports and return the loaded, quarantined and non-null counts and total text length per column.

    Blank lines and repeated headers are skipped. Short rows are padded with nulls, and extra fields are ignored.

    Args:
        exports_dir: Contains ``<table>.csv`` or ``<table>.parquet``. Columns are matched by name, ignoring case.
        raw_dir: Output directory for ``quarantine`` and the cleaning job's five CSV inputs. These are overwritten.

    Raises:
        ValueError: If a table is missing columns. Names the table and columns, and is raised before any write.
    """
    if files.is_same_location(spark, exports_dir, raw_dir):
        raise ValueError(f"Loading into {raw_dir} would overwrite the exports")
    exports = run_concurrently(
        spark,
        {
            table: partial(_read_export, spark, exports_dir, table)
            for table in CORE_TABLES
        },
    )
    output_paths = [
        get_path(raw_dir, table)
        for table in CORE_TABLES
        for get_path in (raw.csv_path, quarantine_path)
    ]
    with writing(spark, raw_dir, output_paths):
        profiles = run_concurrently(
            spark,
            {
                table: partial(_write_raw_table, *exports[table], raw_dir, table)
                for table in CORE_TABLES
            },
        )
    metrics_schema = ", ".join(
        f"{name} bigint"
        for name in ("record_count", "broken_count", "filled_count", "text_length")
    )
    rows = [row for profile in profiles.values() for row in profile]
    return create_literal_df(
        spark, rows, f"table_name string, column_name string, {metrics_schema}"
    )


def _read_export(
    spark: SparkSession, folder: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Read an export and return its parsed records, using the raw column names, and its malformed lines."""
    path = raw.csv_path(folder, table)
    if not files.exists(spark, path):
        records = empty_as_null(
            raw.RawTables.from_folder(spark, folder).as_delivered(table)
        )
        return records, create_literal_df(spark, [], "file_name string, line string")
    line = F.col("line")
    lines_df = (
        spark.read.text(path)
        .selectExpr("_metadata.file_name", "value AS line")
        .filter(F.trim(line) != "")
    )
    header, column_names = lines_df.select(
        line, F.transform(split_fields(line), unquoted)
    ).first() or ("", [])
    column_indices = raw.locate_columns(
        [name or "" for name in column_names or []], table, path
    )
    parsed_df = compute_once(lines_df.filter(line != header), fields=split_fields(line))
    columns = (
        unquoted(F.get("fields", F.lit(index).cast("int"))).alias(name)
        for name, index in column_indices.items()
    )
    malformed_df = lines_df.filter(line.contains('"') & F.isnull(split_fields(line)))
    return parsed_df.filter("fields IS NOT NULL").select(*columns), malformed_df


def _write_raw_table(
    records: DataFrame, broken: DataFrame, raw_dir: str, table: str
) -> list[tuple]:
    lengths = {
        f"{name}_length": F.zeroifnull(F.sum(F.length(name)))
        for name in records.columns
    }
    non_null_counts = {name: F.count(name) for name in records.columns}
    observed_df, records_observation = observe_metrics(
        records, rows=F.count("*"), **non_null_counts, **lengths
    )
    raw.write_csv(observed_df, raw_dir, table)
    broken, quarantine_observation = observe_metrics(broken, rows=F.count("*"))
    broken.write.parquet(quarantine_path(raw_dir, table), mode="overwrite")
    metrics = records_observation.get
    malformed_count = quarantine_observation.get["rows"]
    return [
        (
            table,
            name,
            metrics["rows"],
            malformed_count,
            metrics[name],
            metrics[f"{name}_length"],
        )
        for name in non_null_counts
    ]
