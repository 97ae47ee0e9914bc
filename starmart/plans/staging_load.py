"""Load the staging layer from CSV files on disk or from a table of landed files."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    create_map,
    get,
    greatest,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from starmart.functions.csv_text import (
    has_field_count,
    has_open_quote,
    split_fields,
    split_records,
)
from starmart.schemas import STAGING
from starmart.scratch import discarding_intermediates, materialize
from starmart.session import map_concurrently
from starmart.sources.csv_files import explaining_malformed_csv, read_csv, write_csv
from starmart.sources.layer import Layer
from starmart.sources.staging import Staging

log = logging.getLogger(__name__)

STATUS_OK = "ok"
REJECTED_FILES = "refused_files"
AUDIT_COLUMNS = ["file_id", "table_name", "status", "record_count", "first_bad_record"]


@discarding_intermediates()
def load_csv_folder(
    staging: Layer, folder: str, file_names: Mapping[str, str] | None = None
) -> None:
    """Overwrite all nine staging tables from their CSV inputs and publish them.

    A table's input is the file or folder ``<table>.csv``, unless ``file_names`` gives another name
    or pattern. If any input is malformed, the load fails and the published tables are unchanged.
    """
    input_names = {table: f"{table}.csv" for table in STAGING} | dict(file_names or {})

    def load_table(table: str) -> None:
        df = read_csv(staging.spark, f"{folder}/{input_names[table]}", STAGING[table])
        with explaining_malformed_csv():
            staging.write(table, df)
        log.info("Loaded %s", table)

    staging.reset(STAGING.values())
    map_concurrently(staging.spark, load_table, input_names)
    staging.publish()


def load_tables(staging: Layer, tables: Staging) -> None:
    """Overwrite the staging layer with tables already parsed into columns, and publish it."""
    staging.reset(STAGING.values())
    map_concurrently(
        staging.spark, lambda name: staging.append(name, tables[name]), tables
    )
    staging.publish()


def export_csv_folder(staging: Staging, folder: str) -> None:
    """Write the staging tables as the CSV inputs that ``load_csv_folder`` expects."""
    spark = staging["orders"].sparkSession
    map_concurrently(
        spark, lambda name: write_csv(staging[name], f"{folder}/{name}.csv"), STAGING
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Check whether each landed file can be loaded.

    Adds ``status`` (ok, malformed or unknown_table) and, for malformed files, ``first_bad_record``.
    Valid files have ``records`` and ``record_count`` populated instead of ``content``. The header
    is record 0 and is only checked for unclosed quotes.
    """
    field_counts = create_map(
        *(
            lit(value)
            for name, table in STAGING.items()
            for value in (name, len(table.fields))
        )
    )
    split_df = files.withColumns(
        {
            "width": try_element_at(field_counts, col("table_name")),
            "records": split_records("content"),
        }
    )
    field_count = col("width")
    status = col("status")
    malformed_flags = transform(
        "records",
        lambda record, index: when(index == 0, has_open_quote(record)).otherwise(
            ~has_field_count(record, field_count)
        ),
    )
    validated_df = split_df.withColumn(
        "bad_position", array_position(malformed_flags, True)
    ).withColumn(
        "status",
        when(field_count.isNull(), "unknown_table")
        .when(col("bad_position") > 0, "malformed")
        .otherwise(STATUS_OK),
    )
    record_count = greatest(size("records") - 1, lit(0))
    return validated_df.select(
        *(name for name in files.columns if name != "content"),
        "status",
        when(status == STATUS_OK, record_count.cast("bigint")).alias("record_count"),
        when(status == "malformed", col("bad_position") - 1).alias("first_bad_record"),
        when(status == STATUS_OK, F.slice("records", 2, record_count)).alias("records"),
        when(status != STATUS_OK, col("content")).alias("content"),
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the rejection reason and raw content."""
    return validated_df.filter(col("status") != STATUS_OK).select(
        *AUDIT_COLUMNS, "content"
    )


def extract_file_records(validated_df: DataFrame) -> DataFrame:
    """Explode valid files into one row per record with its ``fields``, numbered from 1 per file."""
    return validated_df.select("file_id", "table_name", posexplode("records")).select(
        "file_id",
        (col("pos") + 1).cast("bigint").alias("record_number"),
        "table_name",
        split_fields("col").alias("fields"),
    )


def append_records(staging: Layer, records: DataFrame) -> DataFrame:
    """Append records to their staging tables using the schema's column names, and return them."""
    records_by_table = materialize(records, "table_name")

    def append_to_table(table: str) -> None:
        columns = STAGING[table].columns
        table_records = records_by_table.filter(col("table_name") == table)
        fields = (get("fields", index) for index in range(len(columns)))
        staging.append(table, table_records.select(*fields).toDF(*columns))

    map_concurrently(records.sparkSession, append_to_table, STAGING)
    return records_by_table.select(records.columns)


def load_landed_files(staging: Layer, files: DataFrame) -> DataFrame:
    """Overwrite the staging tables with the records from valid files, and return those records.

    Each file is loaded or rejected in full. Rejected files are published to ``refused_files``.
    """
    validated_df = materialize(validate_files(files))
    staging.reset(STAGING.values())
    records = append_records(staging, extract_file_records(validated_df))
    staging.write(REJECTED_FILES, get_rejected_files(validated_df))
    staging.publish()
    return records
