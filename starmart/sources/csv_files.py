"""Lossless CSV reading and writing for staging tables.

Files with one plain record per line use Spark's CSV reader. Its multiline mode reads each file in
a single task, normalizes line endings inside quotes and skips empty lines. All other files are
therefore read as splittable text, and their lines are reassembled into records.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    shiftright,
    size,
    some,
    sort_array,
    struct,
    when,
)

from starmart.functions.csv_text import (
    QUOTE,
    has_open_quote,
    is_plain_record,
    split_fields,
)
from starmart.schemas import Table
from starmart.scratch import materialize

_USER_ERROR_PATTERN = re.compile(r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE")


class MalformedCsv(ValueError):
    """Raised when a CSV input cannot be loaded."""


@contextmanager
def explaining_malformed_csv() -> Iterator[None]:
    """Re-raise ``read_csv`` parsing failures as a ``MalformedCsv`` that names the file."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        # Spark may wrap the error in other exceptions, but the message is always preserved.
        if error_match := _USER_ERROR_PATTERN.search(str(error)):
            raise MalformedCsv(error_match[1]) from error
        raise


def write_csv(df: DataFrame, path: str) -> None:
    """Write string columns to a new directory of CSV files that round-trip via ``read_csv``."""
    df.write.csv(
        path,
        header=True,
        escape=QUOTE,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a UTF-8 CSV file or directory, mapping fields to the table's string columns by position.

    Headers are skipped without validation. An unterminated quote or a record with the wrong number
    of fields fails the job that reads it; see ``explaining_malformed_csv``.
    """
    lines = spark.read.text(path, lineSep="\n")
    num_columns = len(table.fields)
    # With the default nullValue, Spark would also read a quoted empty field as null.
    plain_records = spark.read.schema(table.schema).csv(
        path, header=True, escape=QUOTE, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    file_path = col("_metadata.file_path")
    irregular_files = (
        lines.filter(~is_plain_record("value", num_columns))
        .select(file_path)
        .distinct()
        .collect()
    )
    if not irregular_files:
        return plain_records

    # Filtering on the file path prunes files before they are opened.
    is_irregular = file_path.isin([name for (name,) in irregular_files])
    return plain_records.filter(~is_irregular).union(
        _read_irregular(lines.filter(is_irregular), table)
    )


def _read_irregular(lines: DataFrame, table: Table) -> DataFrame:
    num_columns = len(table.fields)
    records = _assemble_records(lines).select(
        "file", split_fields("record").alias("fields")
    )
    num_fields = size("fields")
    error_message = format_string(
        f"%s: a record has %d fields, not {num_columns}", "file", num_fields
    )
    validated_fields = when(num_fields == num_columns, col("fields")).otherwise(
        raise_error(error_message)
    )
    return records.select(validated_fields.alias("fields")).select(
        *(col("fields")[index].alias(name) for index, name in enumerate(table.columns))
    )


def _assemble_records(raw_lines: DataFrame) -> DataFrame:
    """Assemble CSV records by joining lines within an open quote, and drop each file's header."""
    # Materialize to keep line IDs stable, since they depend on how this scan splits the files.
    lines = materialize(
        raw_lines.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line"),
            has_open_quote("value").alias("toggles"),
            "value",
        )
    )
    # When a record crosses a block boundary, reassign its lines to the block where it started.
    assigned_lines = lines.join(
        _find_continuation_blocks(lines), ["file", "block"], "left"
    )
    is_continuation = col("line") <= col("continued_until")
    assigned_lines = assigned_lines.withColumn(
        "block", when(is_continuation, col("home")).otherwise(col("block"))
    )

    block_window = Window.partitionBy("file", "block").orderBy("line")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    annotated_lines = assigned_lines.withColumns(
        {
            "toggles_before": count_if("toggles").over(preceding_window),
            "is_header": (col("block") == 0) & (count("*").over(preceding_window) == 0),
        }
    )
    # Lines that toggle the quote state alternately open and close a multiline record.
    is_multiline = col("toggles") | (col("toggles_before").bitwiseAND(1) == 1)
    sorted_lines = sort_array(collect_list(struct("line", "value")))["value"]
    multiline_records = (
        annotated_lines.filter(is_multiline)
        .groupBy("file", "block", shiftright("toggles_before", 1))
        .agg(
            array_join(sorted_lines, "\n").alias("value"),
            some("is_header").alias("is_header"),
        )
    )
    columns = ["file", "value", "is_header"]
    records = (
        annotated_lines.filter(~is_multiline)
        .select(columns)
        .union(multiline_records.select(columns))
    )
    return records.filter(~col("is_header")).select(
        "file", regexp_replace("value", r"\r\z", "").alias("record")
    )


def _find_continuation_blocks(lines: DataFrame) -> DataFrame:
    """Find blocks that start inside a quote, with the quote's opening block and closing line."""
    blocks = lines.groupBy("file", "block").agg(
        count_if("toggles").alias("toggles"),
        coalesce(F.min(when(col("toggles"), col("line"))), F.max("line")).alias(
            "continued_until"
        ),
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumns(
        {
            "begins_quoted": F.sum("toggles").over(preceding_window).bitwiseAND(1) == 1,
            "never_closed": F.sum("toggles").over(file_window).bitwiseAND(1) == 1,
            "home": F.max(when(col("toggles") > 0, col("block"))).over(
                preceding_window
            ),
        }
    )
    # Fail fast on an unterminated quote, before the rest of the file is merged into one record.
    quote_error = raise_error(format_string("%s ends inside quotes", "file"))
    is_continuation = when(col("never_closed"), quote_error).otherwise(
        col("begins_quoted")
    )
    return blocks.filter(is_continuation).select(
        "file", "block", "home", "continued_until"
    )
