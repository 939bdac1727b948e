"""Base class and sinks for monitors, each with one directory for its checkpoint and outputs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablegate.session import get_core_count
from tablegate.sources.store import AppendOnlyTable, UpsertTable

BatchSink = Callable[[DataFrame, int], None]

# Duplicates can arrive arbitrarily late, so no watermark can expire the deduplication state. Keep
# it on disk in RocksDB instead of on the heap, unless the session is configured otherwise.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


class Monitor(ABC):
    """A streaming job whose result is independent of batch boundaries, input order and restarts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggered ``every`` interval ("1 minute") or availableNow.

        The first start permanently fixes ``state_partitions``, so size it for all the keys the
        query will ever see. It defaults to the session's shuffle partitions if set, or else to the
        core count: each partition is a separate database, and they are never coalesced at run time.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        defaults = _ROCKSDB_STATE_CONFIG | {
            _SHUFFLE_PARTITIONS_KEY: str(get_core_count(self.spark))
        }
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(state_partitions)} if state_partitions else {}
        )
        with _query_start_lock, _temporary_config(self.spark, defaults, overrides):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and attach its sink."""


def make_append_sink(table: AppendOnlyTable) -> BatchSink:
    """Return a ``foreachBatch`` function that appends each batch to a table exactly once."""
    return _make_idempotent_sink(table.has_batch, table.append)


def make_upsert_sink(
    table: UpsertTable, transform: Callable[[DataFrame, int], DataFrame] | None = None
) -> BatchSink:
    """Return an exactly-once ``foreachBatch`` upsert function, with an optional batch transform."""

    def transform_and_upsert(batch_df: DataFrame, batch_id: int) -> None:
        # Compute the full batch once, even if ``transform`` reads it repeatedly or only partially.
        batch_df.persist().count()
        try:
            table.upsert(transform(batch_df, batch_id), batch_id)
        finally:
            batch_df.unpersist()

    return _make_idempotent_sink(
        table.has_batch, transform_and_upsert if transform else table.upsert
    )


def _make_idempotent_sink(
    is_committed: Callable[[int], bool], write_batch: BatchSink
) -> BatchSink:
    def sink(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            # A replayed batch must still be consumed so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return sink


@contextmanager
def _temporary_config(
    spark: SparkSession, defaults: Mapping[str, str], chosen: Mapping[str, str]
) -> Iterator[None]:
    """Set session config and restore it on exit; a query keeps the copy it took at startup."""
    original_config = {key: spark.conf.get(key, None) for key in defaults}
    for key, value in defaults.items():
        spark.conf.set(key, chosen.get(key) or original_config[key] or value)
    try:
        yield
    finally:
        for key, value in original_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
