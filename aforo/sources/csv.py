"""Strict CSV loading: every field is validated, and a single error rejects the whole file.

Spark's CSV reader cannot do this. It drops blank lines, accepts malformed quoting, trims and
coerces numbers, and reads a quoted ``"NA"`` as null. Source files are therefore loaded as a
table of *lines* (``file_name``, ``line_no``, ``line_text``, ``null_token``) and parsed with
string functions. Lines are never shuffled, so a large file parallelizes like many small ones.

Line 1 is always treated as a header. Fields follow RFC 4180, never span lines, are not trimmed
and map to the schema by position. Only an unquoted null token is read as null.
"""

import logging
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    is_valid_utf8,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import StructField, StructType

from aforo.operators.checkpoints import measured
from aforo.operators.frames import labels, union_by_name, with_computed
from aforo.operators.joins import lookup_join
from aforo.runtime import run_concurrently
from aforo.schema import DATE, INT, MAX_LENGTH, MEASURE, TEXT, TIMESTAMP_NTZ
from aforo.sources.files import Files, is_hidden, source_file_name
from aforo.sources.sinks import write_table

log = logging.getLogger(__name__)

NULL_TOKEN = "NA"

# Sentinel line number for the placeholder row of a hidden file, which Spark skips.
_UNPARSED = 0

# A quoted or unquoted field. Possessive quantifiers prevent stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'

# Required format for each type. The cast then rejects invalid dates and numeric overflow.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3])(?::[0-5]\d){1,2}"
_TYPE_PATTERNS = {
    DATE: _DATE_PATTERN,
    TIMESTAMP_NTZ: _DATE_PATTERN + _TIME_PATTERN,
    INT: r"[+-]?\d+",
    MEASURE: r"[+-]?\d+(\.\d+)?",
}

# Values guaranteed to cast successfully. Nearly all lines contain only these, so they can be
# validated with a single regex match instead of field by field.
_FAST_PATH_DATE_PATTERN = (
    r"[12]\d(?:\d\d-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31)|(?:0[48]|[2468][048]|[13579][26])-02-29)"
)
_FAST_PATH_PATTERNS = {
    DATE: _FAST_PATH_DATE_PATTERN,
    TIMESTAMP_NTZ: _FAST_PATH_DATE_PATTERN + _TIME_PATTERN,
    INT: r"-?\d{1,9}+",
    MEASURE: r"-?\d{1,17}+(?:\.\d++)?",
}


class StagingResult(NamedTuple):
    """Typed ``rows`` from the valid files, and one summary row per ``rejected`` file."""

    rows: DataFrame
    rejected: DataFrame


def read_lines(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    work_dir: str,
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Read the lines of the UTF-8 files in ``input_dir``.

    Line numbers require a copy of the data and are only needed to report errors. In nearly every
    file, only the header fails validation against ``schema``. The data lines of such files are
    read in place with a null ``line_no``; only the remaining files are copied to ``work_dir``.
    """
    text_df = _read_text(spark, input_dir).withColumn("null_token", lit(null_token))
    first_blocks_df = text_df.filter("block_start = 0").withColumn(
        "row_id", monotonically_increasing_id()
    )
    headers_df = first_blocks_df.groupBy("file_name").agg(
        min_by("line_text", "row_id").alias("header")
    )
    malformed_df = (
        find_malformed_lines(text_df.withColumn("line_no", lit(2)), schema)
        .groupBy("file_name")
        .agg(expr("IF(count(*) = 1, first(line_text), NULL) AS only_misfit"))
    )
    files = measured(headers_df.join(malformed_df, "file_name", "left"))
    only_header_fails = col("header").eqNullSafe(col("only_misfit"))

    valid_df = lookup_join(
        text_df,
        files._replace(frame=files.frame.filter(only_header_fails)),
        ["file_name"],
    )
    line_dfs = [
        valid_df.filter("line_text != header").withColumn(
            "line_no", lit(None).cast("long")
        )
    ]
    # Safe to collect: these file names were already listed in order to read the directory.
    if files_to_number := [
        name
        for (name,) in files.frame.filter(~only_header_fails)
        .select("file_name")
        .collect()
    ]:
        line_dfs.append(
            _with_line_numbers(
                text_df.filter(col("file_name").isin(files_to_number)), work_dir
            )
        )
    if hidden_rows := [
        (name, _UNPARSED, "") for name in _list_hidden_csv_files(spark, input_dir)
    ]:
        line_dfs.append(
            labels(spark, hidden_rows, ["file_name", "line_no", "line_text"])
        )
    null_token_col = lit(null_token).alias("null_token")
    return union_by_name(line_dfs).select(
        "file_name", "line_no", "line_text", null_token_col
    )


def _read_text(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.text(input_dir).select(
        source_file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def _list_hidden_csv_files(spark: SparkSession, input_dir: str) -> list[str]:
    names = Files(spark, input_dir).names(input_dir)
    hidden_names = (
        name for name in names if is_hidden(name) and not name.endswith(".crc")
    )
    return [name for name in hidden_names if ".csv" in name.lower()]


def _with_line_numbers(text_df: DataFrame, work_dir: str) -> DataFrame:
    """Add ``line_no``, the 1-based position of each line in its file.

    Spark reads large files in blocks, and row ids are consecutive within a block. A line number
    is therefore the row id plus a per-block offset, so only the blocks need sorting.
    """
    indexed_df = text_df.withColumn("row_id", monotonically_increasing_id())
    lines_df = write_table(indexed_df, f"{work_dir}/lines")
    block_key = ["file_name", "block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = (
        lines_df.groupBy(block_key)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(*block_key, (cumulative_lines - col("last_id")).alias("shift"))
    )
    return lookup_join(lines_df, offsets_df, block_key).withColumn(
        "line_no", col("row_id") + col("shift")
    )


def find_malformed_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the data lines that fail validation, with the ``reason`` and first invalid field.

    Reasons are ``encoding``, ``quoting``, ``field_count``, ``too_long`` and ``bad_value``; only
    the last two have a ``field_no``. A file that Spark skips because its name starts with a dot
    or an underscore is reported as line 0 with the reason ``hidden_name``.
    """
    indices_by_rule = defaultdict(list)
    for index, field in enumerate(schema):
        indices_by_rule[_validate_field_sql("field", field)].append(str(index))
    when_clauses = " ".join(
        f"WHEN index IN ({', '.join(indices)}) THEN {rule}"
        for rule, indices in indices_by_rule.items()
    )
    valid_flags_sql = f"transform(fields, (field, index) -> field = null_token OR CASE {when_clauses} END)"
    first_invalid_sql = f"int(array_position({valid_flags_sql}, false))"
    line_error_sql = f"""
        CASE WHEN line_no = {_UNPARSED} THEN 'hidden_name'
             WHEN NOT is_valid_utf8(line_text) THEN 'encoding'
             WHEN fields IS NULL THEN 'quoting'
             WHEN size(fields) != {len(schema)} THEN 'field_count' END"""
    text_positions = [
        pos for pos, field in enumerate(schema, start=1) if field.dataType == TEXT
    ]
    field_error = when(col("field_no").isin(text_positions), "too_long").otherwise(
        "bad_value"
    )
    return (
        _split_fields(
            lines_df.filter(isnotnull("line_no") & ~_matches_fast_path(schema))
        )
        .selectExpr("*", f"{line_error_sql} AS line_fault")
        .selectExpr(
            "*", f"IF(line_fault IS NULL, {first_invalid_sql}, NULL) AS field_no"
        )
        .filter("field_no IS DISTINCT FROM 0")
        .withColumn("reason", coalesce("line_fault", field_error))
        .select("file_name", "line_no", "reason", "field_no", "line_text")
    )


def stage(
    lines_df: DataFrame, schema: StructType, staging_path: str, rejected_path: str
) -> StagingResult:
    """Write the typed rows of the valid files and a summary of the rejected files."""
    rejected_files = measured(
        find_malformed_lines(lines_df, schema)
        .groupBy("file_name")
        .agg(expr("count(*) AS malformed_lines"), expr("min(line_no) AS first_line_no"))
    )
    if rejected_files.rows:
        log.warning(
            "rejected %d files, which are named in %s",
            rejected_files.rows,
            rejected_path,
        )
        lines_df = lookup_join(lines_df, rejected_files, ["file_name"], "left_anti")
    field_exprs = [
        f"{_parse_field_sql(f'nullif(get(fields, {index}), null_token)', field)} AS {field.name}"
        for index, field in enumerate(schema)
    ]
    return StagingResult(
        *run_concurrently(
            lines_df.sparkSession,
            lambda: write_table(
                _split_fields(lines_df).selectExpr("file_name", *field_exprs),
                staging_path,
            ),
            lambda: write_table(rejected_files.frame, rejected_path),
        )
    )


def _matches_fast_path(schema: StructType) -> Column:
    """Build the fast-path validation predicate. Lines that do not match may still be valid."""

    def build_field_pattern(field: StructField, null_token: str) -> str:
        if field.dataType == TEXT:
            max_length = MAX_LENGTH[field.name]
            return f'(?:"[^"]{{0,{max_length}}}+"|[^",]{{0,{max_length}}}+)'
        return f'(?:{_FAST_PATH_PATTERNS[field.dataType]}|{null_token}|"{_FAST_PATH_PATTERNS[field.dataType]}")'

    def matches_line(null_token: str) -> Column:
        pattern = ",".join(build_field_pattern(field, null_token) for field in schema)
        return (col("null_token") == null_token) & col("line_text").rlike(
            rf"\A{pattern}\z"
        )

    return (matches_line(NULL_TOKEN) | matches_line("")) & is_valid_utf8("line_text")


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Split data lines into ``fields``, keeping quotes. The array is null if quoting is invalid."""
    line = col("line_text")
    has_valid_quoting = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting,
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    return with_computed(
        lines_df.filter("line_no IS DISTINCT FROM 1"), "fields", fields
    )


def _parse_field_sql(raw_sql: str, field: StructField) -> str:
    """Build SQL that parses ``raw_sql`` as the field's type, yielding null if the cast fails."""
    if field.dataType == TEXT:
        unquoted_sql = f"substr({raw_sql}, 2, length({raw_sql}) - 2)"
        return f"""IF(startswith({raw_sql}, '"'), replace({unquoted_sql}, '""', '"'), {raw_sql})"""
    return f"""try_cast(replace({raw_sql}, '"') AS {field.dataType.simpleString()})"""


def _validate_field_sql(raw_sql: str, field: StructField) -> str:
    """Build a SQL predicate that validates the non-null field value in ``raw_sql``."""
    parsed_sql = _parse_field_sql(raw_sql, field)
    if field.dataType == TEXT:
        return f"length({parsed_sql}) <= {MAX_LENGTH[field.name]}"
    return rf"""{raw_sql} RLIKE r'\A"?{_TYPE_PATTERNS[field.dataType]}"?\z' AND {parsed_sql} IS NOT NULL"""
