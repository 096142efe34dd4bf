"""Apply each micro-batch of a stream to a stored table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart.config import RunConfig
from tripmart.errors import StoreConflictError
from tripmart.plans.stored import open_store
from tripmart.sources.store import STREAM_BATCH, Change, Store
from tripmart.sources.workspace import temporary_tables
from tripmart.streaming.arrivals import SourceStreams

# How often a running job polls for pending source files.
_POLL_INTERVAL_SECONDS = 2
# State grows with the period's trip count, so keep it on disk and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_to_table(
    arrivals: SourceStreams,
    build_stream: Callable[[SourceStreams], DataFrame],
    table: str,
    apply_batch: Callable[[Change, DataFrame], object],
    config: RunConfig,
    location: str | None,
) -> DataFrame:
    """Run a stream from its checkpoint and return the table that `apply_batch` maintains.

    The batch ID is committed together with the batch's writes, so replays after a restart are
    idempotent. `apply_batch` must consume its entire batch exactly once.
    When a pending source file arrives, a long-running job rebuilds its stream with that file's
    schema and resumes from the checkpoint.
    """
    while True:
        stream_df = build_stream(arrivals)
        store = open_store(arrivals.spark, location, config)
        location = store.folder.location
        query = _start(
            stream_df, store, table, apply_batch, config, arrivals.pacing.interval
        )
        try:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                if arrivals.pacing.interval and arrivals.has_new_file():
                    break
            else:
                return open_store(arrivals.spark, location, config).read(table)
        finally:
            query.stop()


def _start(
    stream_df: DataFrame,
    store: Store,
    table: str,
    apply_batch: Callable[[Change, DataFrame], object],
    config: RunConfig,
    trigger_interval: str | None,
) -> StreamingQuery:
    if store.has(table):
        _check_resumable(store, table, config)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes(table).get(STREAM_BATCH, -1):
            # Already committed, but Spark only updates its state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables(), store.change() as change:
            apply_batch(change, batch_df)
            change.note(table, STREAM_BATCH, batch_id)
            change.note(table, "stream_config", repr(config))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_default_state_settings(store.spark):
        return writer.start(
            checkpointLocation=store.folder.path(_get_checkpoint_folder(table))
        )


def _get_checkpoint_folder(table: str) -> str:
    return f"_progress/{table}"


def _check_resumable(store: Store, table: str, config: RunConfig) -> None:
    table_label = f"'{table}' in {store.folder.location}"
    if store.notes(table).get("stream_config") != repr(config):
        raise StoreConflictError(
            f"{table_label} belongs to a batch job or to another run's stream"
        )
    # Without a checkpoint, batch IDs restart at zero and new batches would be skipped as replays.
    if not store.folder.exists(_get_checkpoint_folder(table)):
        raise StoreConflictError(f"{table_label} has lost its stream's saved progress")


@contextmanager
def _use_default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
