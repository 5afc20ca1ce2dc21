"""Streaming sinks: append-only tables, upserts by key and `foreachBatch` handlers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tripmill.filesystem import escape_glob, exists, glob, make_dirs
from tripmill.session import SHUFFLE_PARTITIONS_KEY, overridden, persisted
from tripmill.sinks.database import DatabaseTable
from tripmill.sinks.files import write_if_absent
from tripmill.sinks.incremental import IncrementalTable
from tripmill.sinks.tables import define_external_table, ensure_table_location
from tripmill.streaming.messages import filter_rejected
from tripmill.streaming.running import RunConfig

# A streaming query may run with few shuffle partitions and AQE disabled, but a batch handler is a regular batch job.
_BATCH_SETTINGS = (SHUFFLE_PARTITIONS_KEY, "spark.sql.adaptive.enabled")


class BatchKey(NamedTuple):
    """Identifies a micro-batch. The query ID is stored in the checkpoint, so a replayed batch has the same key."""

    query_id: str
    number: int


BatchHandler = Callable[[DataFrame, BatchKey], None]


def make_append_handler(
    template_df: DataFrame, target: str | DatabaseTable, run_config: RunConfig
) -> BatchHandler:
    """Return a handler that appends each batch to a catalog or database table exactly once.

    Batches must have the schema of `template_df`. For a catalog table, each batch is written atomically to a
    directory named after its batch ID. The table is therefore tied to one checkpoint: a new checkpoint raises
    an error, because its batches would be skipped as already written.
    """
    if isinstance(target, DatabaseTable):
        return lambda batch_df, batch_key: target.append_once(batch_df, *batch_key)
    spark = template_df.sparkSession
    batches_dir = f"{ensure_table_location(template_df.sparkSession, target)}/batches"
    if not run_config.has_progress(spark) and glob(
        spark, f"{escape_glob(batches_dir)}/[0-9]*"
    ):
        raise ValueError(
            f"{target} was filled under another checkpoint; resume from that one or name a new table"
        )
    if not spark.catalog.tableExists(target):
        make_dirs(spark, batches_dir)
        define_external_table(
            spark, target, template_df.schema, batches_dir, nested=True
        )
    elif not exists(spark, batches_dir):
        raise ValueError(
            f"{target} is not a table of appended batches; name a new table"
        )
    return lambda batch_df, batch_key: write_if_absent(
        batch_df, f"{batches_dir}/{batch_key.number}"
    )


def build_writer_with_rejects(
    decoded_df: DataFrame,
    handler: BatchHandler,
    rejects_table: str,
    run_config: RunConfig,
) -> DataStreamWriter:
    """Build a writer that runs `handler` on each batch and appends rejected messages to `rejects_table`.

    The topic is read only once. `payload` is set to null for all but the rejected messages.
    """
    append_rejects = make_append_handler(
        filter_rejected(decoded_df), rejects_table, run_config
    )

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        with persisted(batch_df):
            handler(batch_df, batch_key)
            append_rejects(filter_rejected(batch_df), batch_key)

    return build_foreach_batch_writer(
        decoded_df.withColumn(
            "payload", when(col("reason").isNotNull(), col("payload"))
        ),
        process_batch,
    )


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """Read all rows appended to `table` so far, refreshing it first to avoid a stale cached file listing."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def build_upsert_writer(
    stream_df: DataFrame, target: IncrementalTable | DatabaseTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts updated rows by key, so open windows are visible and replays are idempotent."""
    return build_foreach_batch_writer(
        stream_df, lambda updates_df, _: target.merge(updates_df, keys)
    ).outputMode("update")


def build_foreach_batch_writer(
    stream_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that runs `handler` on every micro-batch.

    The handler must be idempotent, because Spark replays an interrupted batch on restart.
    """
    batch_conf = {key: stream_df.sparkSession.conf.get(key) for key in _BATCH_SETTINGS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with overridden(batch_df.sparkSession, batch_conf):
            handler(batch_df, BatchKey(query_id, batch_id))

    return stream_df.writeStream.foreachBatch(process_batch)
