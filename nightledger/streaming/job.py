"""A streaming job that commits each micro-batch to the warehouse exactly once.

The batch ID is committed atomically with the batch's tables. If the stream stops after that commit but before
Spark checkpoints the batch, the replayed batch is recognised by its ID and its writes are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.errors import LostCheckpointError
from nightledger.session import session_settings
from nightledger.storage.scratch import materialize, short_lived_scratch
from nightledger.storage.warehouse import Release, Warehouse

# Defaults for configs not set on the session. RocksDB allows state to exceed executor memory.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A named stream of `rows` with an `apply` callback that writes each micro-batch to a warehouse release.

    Each batch is first transformed by `prepare` and materialized, so that `apply` can read it multiple times.
    `afterwards` is a post-commit hook that also runs for replayed batches.
    """

    name: str
    rows: DataFrame
    warehouse: Warehouse
    apply: Callable[[Release, DataFrame], None]
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    afterwards: Callable[[DataFrame], None] = lambda batch_df: None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. `trigger` takes Spark trigger options, such as `processingTime="1 minute"`."""
        spark = self.warehouse.spark
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self._publish)
            .trigger(**trigger)
        )
        defaults = {
            key: value
            for key, value in STREAM_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, defaults):
            return writer.start(
                checkpointLocation=f"{self.warehouse.uri}/_streams/{self.name}"
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        batch_id_key = f"{self.name}.batch"
        with short_lived_scratch(spark):
            # Materialize replayed batches too: Spark's state store only advances when the batch is consumed.
            batch_df = materialize(self.prepare(batch_df), "batch", reader=spark)
            release = self.warehouse.draft()
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if release.notes.setdefault(f"{self.name}.stream", query_id) != query_id:
                raise LostCheckpointError(
                    f"the tables of stream {self.name} were written from another checkpoint"
                )
            if batch_id > release.notes.get(batch_id_key, -1):
                self.apply(release, batch_df)
                release.notes[batch_id_key] = batch_id
                self.warehouse.publish(release)
            self.afterwards(batch_df)
