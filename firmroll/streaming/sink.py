"""Exactly-once streaming sink for a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmroll.concurrency import retry_on_conflict
from firmroll.errors import ConfigurationError
from firmroll.sources.scratch import materialize, scratch_scope
from firmroll.sources.store import TableStore, Version

# Local property holding the query id during a batch. The id is stable for a given checkpoint.
QUERY_ID_KEY = "sql.streaming.queryId"


def write_batches(
    stream: DataFrame,
    store: TableStore,
    job_name: str,
    apply_batch: Callable[[Version, DataFrame], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the store through ``apply_batch`` exactly once per micro-batch.

    Without a trigger ``interval``, such as '5 minutes', the query processes the available data and
    stops. Restarted with the same ``job_name``, it resumes from its checkpoint next to the tables.
    The batch id is committed with the batch's changes, so a batch replayed after a restart is
    skipped. Batch ids are only meaningful within one checkpoint, so a job fails if its checkpoint
    is lost. Intermediate tables materialized by a batch are removed when it ends.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty(QUERY_ID_KEY)
        with scratch_scope(store.spark):
            # Compute each batch exactly once, even if skipped, because that also commits its state.
            materialized = materialize(batch)

            def apply_once(version: Version) -> None:
                if (
                    version.notes.setdefault("queries", {}).setdefault(
                        job_name, query_id
                    )
                    != query_id
                ):
                    raise ConfigurationError(
                        f"{job_name} in {store.root} was written under another checkpoint; "
                        "restore that checkpoint or use a new output"
                    )
                last_batch_ids = version.notes.setdefault("batches", {})
                if batch_id > last_batch_ids.get(job_name, -1):
                    apply_batch(version, materialized)
                    last_batch_ids[job_name] = batch_id

            retry_on_conflict(store.update, apply_once)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoints/{job_name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
