"""Helpers for running streaming queries that incrementally update a table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillgate.sources.keyed_table import KeyedTable
from tillgate.sources.objects import open_store

ApplyBatch = Callable[[DataFrame, int], None]

# No stream drops late rows, so state is never evicted and belongs on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Live(NamedTuple):
    """A started streaming query and a ``read`` function that returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Process all available input, stop the query and return its result."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        return self.read()

    def viewed(self, transform: Callable[[DataFrame], DataFrame]) -> "Live":
        """Return a ``Live`` for the same query that applies ``transform`` to the result on read."""
        return Live(self.query, lambda: transform(self.read()))


def start_merge_stream(
    table: KeyedTable,
    stream: DataFrame,
    process_batch: ApplyBatch,
    checkpoint: str,
    every: str | None = None,
) -> Live:
    """Start a stream that calls ``process_batch`` to merge each micro-batch into ``table`` under its batch id.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, micro-batches run back to back. State is
    stored in RocksDB unless the session configures another provider. Raises ``RuntimeError`` if the table has already
    been written to but the checkpoint is missing, because the stream's state would be lost.
    """
    if table.has_batch(0) and not open_store(table.spark, checkpoint).has_folder(""):
        raise RuntimeError(
            f"The table at {table.path} was written by a stream whose checkpoint {checkpoint} is gone"
        )
    conf = stream.sparkSession.conf
    for key, default in _STATE_SETTINGS.items():
        conf.set(key, conf.get(key, default))
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
    )
    return Live(writer.trigger(processingTime=every or "0 seconds").start(), table.read)


@contextmanager
def held(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch so that multiple writes compute it only once, and unpersist it on exit."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def start_upsert_stream(
    updates: DataFrame, keys: Sequence[str], folder: str, every: str | None = None
) -> Live:
    """Upsert a stream of changed rows into ``folder/table``."""
    table = KeyedTable(updates.sparkSession, f"{folder}/table", updates.schema, keys)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, number=batch_id)

    return start_merge_stream(
        table, updates, process_batch, f"{folder}/checkpoint", every
    )
