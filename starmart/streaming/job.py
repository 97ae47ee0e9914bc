"""Streaming writes to a layer with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.scratch import discarding_intermediates
from starmart.session import configure_session
from starmart.sources.layer import Layer

# State is never evicted and would outgrow the heap, so use the RocksDB state store unless the
# session is already configured otherwise.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in a folder or its subfolders."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    # Raise maxFileAge: by default Spark ignores files over a week older than the newest one seen.
    return (
        spark.readStream.schema(schema)
        .options(**options, maxFileAge="36500d")
        .parquet(folder)
    )


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the session settings that a streaming query captures at startup.

    Each shuffle partition has a state store that commits with every batch. Spark's default of 200
    is too many for a single machine, so local mode defaults to one partition per core.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    sc = configure_session(spark, STATE_SETTINGS).sparkContext
    with ExitStack() as stack:
        if (
            sc.master.startswith("local")
            and spark.conf.get(partitions_key, None) is None
        ):
            spark.conf.set(partitions_key, sc.defaultParallelism)
            stack.callback(spark.conf.unset, partitions_key)
        yield


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch to the layer at ``root``.

    Each batch's changes are committed together with its batch ID, which makes the write idempotent
    when Spark replays a batch after a failure. The checkpoint is stored inside the layer, because
    neither is usable without the other.
    """

    name: str
    rows: DataFrame
    root: str
    apply: Callable[[Layer, DataFrame], None]
    output_mode: str = "append"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the query's offsets and state."""
        return f"{self.root}/_checkpoints/{self.name}"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._commit
        )
        writer = writer.option("checkpointLocation", self.checkpoint)
        with _state_settings(self.rows.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> Layer:
        """Process all available data, stop, and return the latest published layer."""
        self.start(availableNow=True).awaitTermination()
        return Layer(self.rows.sparkSession, self.root)

    @discarding_intermediates()
    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        layer = Layer(self.rows.sparkSession, self.root)
        last_commits = layer.notes.setdefault("last_batch", {})
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_query_id, last_batch_id = last_commits.get(self.name, (query_id, -1))
        if last_query_id != query_id:
            raise RuntimeError(
                f"{self.name} has lost its checkpoint; start it on a new layer."
            )
        if batch_id <= last_batch_id:
            # Already committed, but the state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        self.apply(layer, batch_df)
        last_commits[self.name] = (query_id, batch_id)
        layer.publish()
