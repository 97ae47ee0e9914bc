"""Materialize intermediate tables to shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import resolve_hadoop_path

# Dictionary encoding takes a third of the write time, which isn't worth it for short-lived data.
FAST_PARQUET_OPTIONS = {"parquet.enable.dictionary": False}
# Spark's default codec only compresses repeated sequences, so it doesn't shrink string IDs.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd"}

_SETUP_LOCK = threading.Lock()
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str, dense: bool = False) -> DataFrame:
    """Evaluate ``rows`` once, write it to Parquet and return a DataFrame over those files.

    Unlike a checkpoint, this supports column pruning and has a known size, so Spark broadcasts it
    only if it really is small. ``dense`` uses zstd compression for smaller files but slower writes.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    options = FAST_PARQUET_OPTIONS | (COMPACT_PARQUET_OPTIONS if dense else {})
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    # The write fails if the path exists, so cleanup only deletes a directory this call created.
    if cleanup_stack := _CLEANUP_STACK.get():
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return spark.read.schema(rows.schema).parquet(path)


def bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Store ``rows`` with one bucket per shuffle partition so joins on ``key`` don't shuffle it."""
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, key)
        .write.format("parquet")
        .bucketBy(num_buckets, key)
    )
    writer.option("path", new_scratch_path(spark, "buckets")).saveAsTable(table_name)
    # Bucketing requires a catalog table. This one is external, so dropping it keeps the files.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the files ``materialize`` wrote within the block or decorated function.

    Use only for jobs that persist their results elsewhere and return nothing backed by those files.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield
