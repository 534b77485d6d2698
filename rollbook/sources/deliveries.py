"""Read and parse late-arriving grade CSV files, which may contain malformed lines.

Spark's CSV reader silently repairs stray quotes and cannot distinguish missing fields from trailing
empty fields, so lines are validated directly against the CSV grammar.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import first_true_label
from rollbook.operators.rows import compute_once
from rollbook.sources.csv_records import split_fields, unquoted
from rollbook.sources.schemas import CSV_HEADERS, raw_columns

_COLUMNS = list(raw_columns("grades"))
_HEADER = ",".join(CSV_HEADERS["grades"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of an incoming file or folder as a ``grade_file_lines`` table."""
    return spark.read.text(str(path)).select(
        F.monotonically_increasing_id().alias("lineid"),
        F.col("_metadata.file_name").alias("filename"),
        F.col("value").alias("linetext"),
    )


def parse_grade_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the six string columns of the raw grades table, skipping headers and blank lines.

    ``shape`` is 'ok', 'short' or 'long' depending on the field count, or 'broken' if the quoting is
    malformed, in which case all six columns are null.
    """
    line_text = F.col("linetext")
    records = lines.filter((F.trim(line_text) != "") & (line_text != _HEADER))
    field_count = F.array_size("fields")
    shape_conditions = {
        "broken": field_count.isNull(),
        "short": field_count < len(_COLUMNS),
        "long": field_count > len(_COLUMNS),
    }
    return compute_once(records, fields=split_fields(line_text)).select(
        F.col("lineid").alias("line_id"),
        F.col("filename").alias("file_name"),
        *(
            unquoted(F.get("fields", index)).alias(name)
            for index, name in enumerate(_COLUMNS)
        ),
        first_true_label(shape_conditions, otherwise="ok").alias("shape"),
    )


def extract_raw_grades(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines as rows of the raw grades table."""
    return parse_grade_lines(lines).filter(F.col("shape") == "ok").select(_COLUMNS)
