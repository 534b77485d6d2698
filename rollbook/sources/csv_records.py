"""CSV grammar and helpers for assembling text lines into records.

Spark's CSV reader either treats each line as a record, or parses a whole file in one task, where an unclosed
quote consumes the rest of the file. This module merges lines only if they form a complete, well-formed record.
That preserves quoted line breaks, isolates malformed lines and supports mixed line endings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import join_dimension
from rollbook.sources.scratch import materialize, materialize_measured

# Validate spans of this many lines before merging, or two malformed lines could collect a whole file into one value.
_LONG_SPAN_THRESHOLD = 100_000
_CHAIN_LINKS = 64

# All quantifiers are possessive, so matching takes linear time and constant stack space for any line length.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_RECORD_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_OPENS_QUOTE_PATTERN = (
    rf'\A(?:{_RECORD_FIELD_PATTERN}[,\r])*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_CLOSES_QUOTE_PATTERN = (
    rf'\A{_QUOTED_CONTENT_PATTERN}"(?:[,\r]{_RECORD_FIELD_PATTERN})*+\z'
)


def split_fields(line: Column) -> Column:
    """Split a line into raw fields with quotes intact, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), raw_fields
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a raw CSV field, returning null if it is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def split_records(text: Column, n_fields: int) -> Column:
    """Split text into CSV records.

    A non-empty line that does not start a well-formed record of ``n_fields`` fields becomes its own record.
    """
    record_pattern = rf"{_RECORD_FIELD_PATTERN}(?:,{_RECORD_FIELD_PATTERN}){{{n_fields - 1}}}+(?=[\r\n]|\z)"
    return F.regexp_extract_all(
        text, F.lit(rf"(?![\r\n]|\z)(?:{record_pattern}|[^\r\n]++)"), 0
    )


def find_multiline_files(lines: DataFrame) -> list[str]:
    """Return the paths of text files in which one line leaves a quote open and another could close it."""
    line = F.col("value")
    quoted_lines = lines.filter(line.contains('"'))
    quote_flags = quoted_lines.select(
        "_metadata.file_path",
        line.rlike(_OPENS_QUOTE_PATTERN).alias("opens"),
        line.rlike(_CLOSES_QUOTE_PATTERN).alias("closes"),
    )
    has_quote_pair = F.bool_or("opens") & F.bool_or("closes") & (F.count("*") > 1)
    file_flags = (
        quote_flags.filter("opens OR closes")
        .groupBy("file_path")
        .agg(has_quote_pair.alias("both"))
    )
    return [row.file_path for row in file_flags.filter("both").collect()]


def assemble_records(lines: DataFrame, n_fields: int) -> DataFrame:
    """Assemble LF-delimited text lines into records, returning ``file``, ``record`` and ``is_header`` columns.

    Only lines that open or close a quote are sorted per file, so large files stay distributed across tasks.
    """
    numbered_lines = _with_line_numbers(lines)
    lines_with_spans = join_dimension(
        numbered_lines,
        _find_multiline_spans(numbered_lines, n_fields),
        ["file", "number"],
        "left",
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("number", "value")))["value"]
    merged_spans = (
        lines_with_spans.dropna(subset="start")
        .groupBy("file", "start")
        .agg(F.array_join(sorted_values, "\n"))
    )
    chunks = (
        lines_with_spans.filter("start IS NULL")
        .select("file", "number", "value")
        .union(merged_spans)
    )
    records = chunks.select(
        "file", "number", F.posexplode(split_records(F.col("value"), n_fields))
    )
    return records.selectExpr(
        "file", "col AS record", "number = 0 AND pos = 0 AS is_header"
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``file`` and ``number``: its index within its block plus the line count of preceding blocks."""
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )
    lines_with_ids = materialize(
        lines.selectExpr(
            "value", *metadata_exprs, "monotonically_increasing_id() AS id"
        )
    )
    block_stats = lines_with_ids.groupBy("file", "block").agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    preceding_count = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - F.col("lines")
    offsets = materialize(
        block_stats.select(
            "file", "block", (preceding_count - F.col("first_id")).alias("shift")
        )
    )
    return lines_with_ids.join(offsets, ["file", "block"]).selectExpr(
        "file", "id + shift AS number", "value"
    )


def _find_multiline_spans(numbered_lines: DataFrame, n_fields: int) -> DataFrame:
    """Map each line from an opening quote through its closing quote to the span's ``start`` line number.

    A line such as '",' can both close and open a quote, chaining spans together. Only the field count identifies
    the records in a chain, so its spans stay in one group. Long chains are split at points that are record
    boundaries in a well-formed file.
    """
    line = F.col("value")
    file_window = Window.partitionBy("file").orderBy("number")
    quote_flags = {
        "opens": line.rlike(_OPENS_QUOTE_PATTERN),
        "closes": line.rlike(_CLOSES_QUOTE_PATTERN),
    }
    quoted_lines = numbered_lines.filter(line.contains('"'))
    boundaries = (
        quoted_lines.withColumns(quote_flags).filter("opens OR closes").drop("value")
    )
    span_end = F.lead("number").over(file_window)
    is_paired = F.col("opens") & F.lead("closes").over(file_window)
    candidates = boundaries.withColumns(
        {
            "last": span_end,
            "pairs": is_paired.eqNullSafe(True),
            "place": F.row_number().over(file_window),
        }
    )
    is_long_span = F.col("pairs") & (
        F.col("last") - F.col("number") >= _LONG_SPAN_THRESHOLD
    )
    candidates, metrics = materialize_measured(
        candidates, long=F.count_if(is_long_span)
    )
    if metrics["long"]:
        validated_df = candidates.join(
            _validate_spans(quoted_lines, candidates.filter(is_long_span), n_fields),
            ["file", "number"],
            "left",
        )
        candidates = validated_df.withColumn(
            "pairs", F.coalesce("may_be_record", "pairs")
        )
    chain_offset = F.zeroifnull(
        F.max(F.when(~F.col("pairs"), F.col("place"))).over(file_window)
    )
    spans = candidates.withColumn(
        "link", (F.col("place") - chain_offset) % _CHAIN_LINKS
    ).filter("link > 0")
    chain_start = F.max(F.when(F.col("link") == 1, F.col("number"))).over(file_window)
    line_numbers_expr = (
        "explode(sequence(if(link = 1, number, number + 1), last)) AS number"
    )
    return materialize(
        spans.withColumn("start", chain_start).selectExpr(
            "file", "start", line_numbers_expr
        )
    )


def _validate_spans(
    quoted_lines: DataFrame, spans: DataFrame, n_fields: int
) -> DataFrame:
    """Compute ``may_be_record`` for each span from line ``number`` to ``last`` without concatenating its lines.

    Every line break within a record is quoted, so each line is well-formed once a quote is added at each break.
    Lines without quotes add no fields. A bare carriage return can end a record mid-line, so a span with one in a
    checked line is never rejected.
    """
    line_number = F.col("number")
    span_start = F.col("start")
    span_end = F.col("last")
    buckets_expr = f"explode(sequence(number DIV {_LONG_SPAN_THRESHOLD}, last DIV {_LONG_SPAN_THRESHOLD})) AS stretch"
    span_buckets = spans.selectExpr("file", "number AS start", "last", buckets_expr)
    candidate_lines = quoted_lines.selectExpr(
        "*", f"number DIV {_LONG_SPAN_THRESHOLD} AS stretch"
    ).join(span_buckets, ["file", "stretch"])
    line = F.regexp_replace("value", r"\r\z", "")
    balanced_line = F.concat_ws(
        "",
        F.when(line_number > span_start, '"'),
        line,
        F.when(line_number < span_end, '"'),
    )
    delimiter_count = F.array_size(split_fields(balanced_line)) - 1
    is_well_formed = F.bool_and(delimiter_count.isNotNull()) & (
        F.sum(delimiter_count) == n_fields - 1
    )
    by_span = candidate_lines.filter(line_number.between(span_start, span_end)).groupBy(
        "file", "start"
    )
    return by_span.agg(is_well_formed | F.bool_or(line.contains("\r"))).toDF(
        "file", "number", "may_be_record"
    )
