"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from collections.abc import Iterable, Iterator
from contextlib import closing
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Spark ignores files whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` listing any paths that do not exist."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing inputs: {', '.join(missing)}")


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a folder's entry names, a file's own name, or nothing if the path does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        yield from (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if overwriting the path would delete anything other than previous Spark output."""
    for name in list_names(spark, path):
        if not name.startswith(("part-", *_HIDDEN_PREFIXES)):
            raise FileExistsError(
                f"Not overwriting {path}: {name} was not written by Spark"
            )


def has_matching_file(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether the path is or contains a non-hidden file whose lowercased name matches the glob pattern."""
    return any(
        fnmatchcase(name.lower(), pattern)
        for name in list_names(spark, path)
        if not name.startswith(_HIDDEN_PREFIXES)
    )


def is_same_location(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = (resolve_hadoop_path(spark, path) for path in (first, second))
    first_qualified, second_qualified = (
        file_system.makeQualified(hadoop_path) for file_system, hadoop_path in resolved
    )
    return first_qualified.equals(second_qualified)


def compute_fingerprint(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """Hash file metadata to detect added, removed or rewritten data files without reading their contents."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return None
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, returning None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List the part file names from a single Spark write, in partition order."""
    names = (name for name in list_names(spark, folder) if name.startswith("part-"))
    return sorted(names, key=lambda name: (int(name.split("-")[1]), len(name), name))


def join_parts(spark: SparkSession, header: str, folder: str, path: str) -> None:
    """Concatenate a header and a folder's part files into one file, streaming the bytes through a small buffer."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as output_stream:
        output_stream.write(header.encode())
        for name in list_part_files(spark, folder):
            part_file_system, part_path = resolve_hadoop_path(spark, join(folder, name))
            with closing(part_file_system.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)


def read_parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the data and partition column names of the first Parquet file at or under a path, or None if none exists.

    Reads the footer directly. Spark's schema inference also uses a single file, but launches a job to do so.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if name.startswith(_HIDDEN_PREFIXES):
            continue
        if status.isFile():
            parquet = spark._jvm.org.apache.parquet.hadoop
            input_file = parquet.util.HadoopInputFile.fromStatus(
                status, spark._jsc.hadoopConfiguration()
            )
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                return [
                    field.getName()
                    for field in reader.getFileMetaData()
                    .getSchema()
                    .getFields()
                    .toArray()
                ]
        if columns := read_parquet_columns(spark, join(path, name)):
            return [*columns, name.partition("=")[0]]
    return None


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
