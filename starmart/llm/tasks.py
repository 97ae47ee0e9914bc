"""Helpers for running Python in Spark tasks with bounded memory and materializing job results."""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.scratch import discarding_intermediates, materialize

T = TypeVar("T")
Rows = Iterable[tuple]

_ROWS_AT_ONCE = 512
_OUTPUT_SIZE = 1 << 21
_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batches sent to Python to a few MB, unless a limit is already configured.

    Both the JVM and Python hold several off-heap copies of each batch. Results are unaffected.
    """
    if spark.conf.get(_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF, "4m")
    return spark


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def chunk_by_size(
    items: Iterable[T], size_of: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, ending each once its total size reaches ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item) + 1
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_to_columns(
    df: DataFrame, func: Callable[[Rows], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields columnar batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                columns = batch.slice(start, _ROWS_AT_ONCE).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_rows(batches)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    # Spark resolves the input columns by name, which fails for auto-generated expression names.
    return df.toDF(*map(str, range(len(df.columns)))).mapInArrow(
        process_partition, spark_schema
    )


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields rows, using Arrow for transfer."""

    def estimate_row_size(row: tuple) -> int:
        return sum(len(value) if isinstance(value, Sized) else 32 for value in row)

    def process_partition(partition: Rows) -> Iterator[Sequence]:
        return (
            list(zip(*chunk))
            for chunk in chunk_by_size(func(partition), estimate_row_size, _OUTPUT_SIZE)
        )

    return map_to_columns(df, process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[list[tuple]], Rows], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group's rows, excluding the key column.

    Groups must be of bounded size. They share Arrow batches, so millions of tiny groups are cheap.
    The partition count is fixed because a group's compute cost often far exceeds what its size
    in bytes suggests.
    """

    def process_groups(partition: Rows) -> Rows:
        for _, group in groupby(partition, itemgetter(0)):
            yield from func([row[1:] for row in group])

    key_first = df.select(key, *(name for name in df.columns if name != key))
    partitioned = key_first.repartition(
        get_shuffle_partitions(df), key
    ).sortWithinPartitions(key)
    return map_rows(partitioned, process_groups, schema)


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by hashing ``key``."""
    unit_hash = xxhash64(key) / 2.0**64 + 0.5
    # Pre-filter so that each task doesn't send ``max_rows`` rows to the global limit.
    candidates = df.where(unit_hash <= (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(unit_hash).limit(max_rows)


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result in shared storage and delete its intermediates."""

    @wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with discarding_intermediates(), _shuffle_cleanup_enabled(df.sparkSession):
            return caller_context.run(materialize, build(df, *args, **kwargs))

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each materialization, unless already configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
