"""A ``foreachBatch`` sink that commits each micro-batch to a store exactly once."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platemark.sources.parts import PartitionLayout
from platemark.sources.store import Transaction, Store, to_schema_ddl
from platemark.workspace import materialize, scratch_scope, session_settings

_LAST_MICRO_BATCH = "micro_batch"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Spark settings for streams whose state can outgrow the heap.
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def append_if_not_empty(
    txn: Transaction,
    table: str,
    df: DataFrame,
    layout: PartitionLayout,
    instead_of: Collection[str] = (),
) -> None:
    """Append a micro-batch to a table. An empty batch adds no data directory."""
    df = materialize(df)
    if df.isEmpty():
        txn.link(table, txn.folders(table), to_schema_ddl(df))
    else:
        txn.append(table, df, layout, instead_of)


@dataclass(frozen=True)
class StreamJob:
    """A stream and a ``write`` callback that writes each micro-batch in a store transaction.

    The Spark ``settings`` are applied at startup unless the session already sets them. The return
    value of ``write`` is passed to ``report`` after the transaction commits.
    """

    stream: DataFrame
    write: Callable[[Transaction, DataFrame], Any]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    report: Callable[[Any], object] | None = None

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, using ``trigger_interval`` if given, else ``availableNow``.

        The checkpoint is kept inside the store. Each micro-batch ID is committed with its rows,
        so a batch that Spark replays after a restart is not written twice.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            txn = Store(batch_df.sparkSession, store.root).begin()
            if batch_id <= txn.marks.get(_LAST_MICRO_BATCH, -1):
                # Already committed, but the batch must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(batch_df.sparkSession):
                result = self.write(txn, batch_df)
            txn.marks[_LAST_MICRO_BATCH] = batch_id
            txn.publish()
            if self.report:
                self.report(result)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            commit_batch
        )
        spark = self.stream.sparkSession
        missing_settings = {
            name: value
            for name, value in self.settings.items()
            if not spark.conf.get(name, None)
        }
        with session_settings(spark, missing_settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{store.root}/checkpoint"
            )

    def catch_up(self, store: Store) -> None:
        """Process all data that has arrived since the last run, blocking until it is committed."""
        self.start(store).awaitTermination()
