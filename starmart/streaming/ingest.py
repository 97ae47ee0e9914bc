"""Streaming ingestion of landed CSV files into staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, sha2, struct

from starmart.operators.joins import lookup_join, union_all
from starmart.plans.staging_load import (
    STATUS_OK,
    REJECTED_FILES,
    extract_file_records,
    validate_files,
    get_rejected_files,
    append_records,
)
from starmart.quality.audits import count_table_rows
from starmart.schemas import STAGING
from starmart.scratch import materialize
from starmart.sources.layer import Layer
from starmart.streaming.job import StreamJob

FILE_LEDGER = "file_ledger"


def ingest_csv_files(files_df: DataFrame, root: str) -> StreamJob:
    """Build a job that appends landed files' records to the staging layer at ``root``.

    A file with the same table and content as any previously loaded file is skipped as a duplicate.
    The ``file_ledger`` table records each valid file's SHA-256 hash and whether it was loaded.
    Invalid files are quarantined in the ``REJECTED_FILES`` table.
    """

    def ingest_batch(layer: Layer, batch_df: DataFrame) -> None:
        fingerprint = struct("table_name", sha2("content", 256).alias("sha256"))
        validated_df = materialize(
            validate_files(batch_df.withColumn("fingerprint", fingerprint))
        )
        accepted_df = validated_df.filter(col("status") == STATUS_OK)

        first_seen_df = accepted_df.groupBy("fingerprint").agg(
            F.min("file_id").alias("first_id")
        )
        if FILE_LEDGER in layer:
            already_loaded_df = layer[FILE_LEDGER].filter("loaded")
            first_seen_df = first_seen_df.join(
                already_loaded_df, "fingerprint", "left_anti"
            )
        is_loaded = col("file_id").eqNullSafe(col("first_id")).alias("loaded")
        ledger_entries_df = lookup_join(
            accepted_df, first_seen_df, "fingerprint", "left"
        )
        ledger_entries_df = ledger_entries_df.select(
            "file_id", "table_name", "fingerprint", is_loaded
        )
        duplicates_df = layer.append(FILE_LEDGER, ledger_entries_df).filter(
            ~col("loaded")
        )
        append_records(
            layer,
            extract_file_records(
                accepted_df.join(duplicates_df, "file_id", "left_anti")
            ),
        )
        layer.append(REJECTED_FILES, get_rejected_files(validated_df))

    return StreamJob("csv_ingest", files_df, root, ingest_batch)


def summarize_ingestion(layer: Layer) -> DataFrame:
    """Return file counts by outcome and the stored row count for each table that was sent files."""
    is_loaded = col("loaded")
    file_counts_df = (
        union_all([layer[FILE_LEDGER], layer[REJECTED_FILES]])
        .groupBy("table_name")
        .agg(
            count_if(is_loaded).alias("files_loaded"),
            count_if(~is_loaded).alias("files_resent"),
            count_if(is_loaded.isNull()).alias("files_refused"),
        )
    )
    row_counts_df = count_table_rows({name: layer[name] for name in STAGING}).toDF(
        "table_name", "rows_loaded"
    )
    return file_counts_df.join(row_counts_df, "table_name", "left").fillna(
        0, ["rows_loaded"]
    )
