"""Run a streaming query into a table store with exactly-once semantics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from caremill.scratch import scratch_scope
from caremill.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

BatchStep = Callable[[Transaction, DataFrame], None]


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    batch_handler: BatchStep,
    trigger_interval: str | None = None,
) -> None:
    """Apply ``batch_handler`` to each micro-batch of ``stream_df`` and commit its writes atomically.

    The query stops after processing all available data, or runs continuously if given a
    ``trigger_interval`` such as '1 minute'. It resumes from a checkpoint inside the store. Spark
    replays any batch whose completion it did not record, so each commit includes the batch ID and
    batches that were already applied are skipped.
    """
    checkpoint_path = store.path("_checkpoint")
    if store.last_batch_id >= 0 and not store.files.exists(checkpoint_path):
        raise RuntimeError(
            f"{checkpoint_path} is gone, so it is unknown what the tables already hold."
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch_id:
            log.info("Batch %d of %s was committed before", batch_id, store.location)
            return
        try:
            with scratch_scope(store.spark), store.transaction(batch_id) as transaction:
                batch_handler(transaction, batch_df)
        except Exception:
            log.exception(
                "Batch %d of %s failed and changed nothing", batch_id, store.location
            )
            raise
        log.info("Batch %d of %s is committed", batch_id, store.location)

    trigger_options = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(apply_batch).trigger(**trigger_options)
    query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if store.last_batch_id < 0:
        # No data has arrived yet. Process an empty batch so that the tables exist for readers.
        with scratch_scope(store.spark), store.transaction() as transaction:
            batch_handler(
                transaction, store.spark.createDataFrame([], stream_df.schema)
            )
