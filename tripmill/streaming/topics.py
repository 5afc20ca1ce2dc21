"""Topics of unkeyed text messages, read with the columns `message_id`, `appended_at` and `payload`."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftleft,
    unix_millis,
)

from tripmill.filesystem import escape_glob, exists
from tripmill.functions.times import from_epoch_millis, timestamp_ntz_literal
from tripmill.sinks.files import write_if_absent
from tripmill.sources.dataset import MESSAGE_COLUMNS, table_path

# Estimated message size, needed because the Kafka source limits batches by message count rather than bytes.
MESSAGE_BYTES = 256


def file_stream_options(batch_bytes: int | None = None) -> dict[str, str | int]:
    """Return file source options that limit each batch to `batch_bytes`, if set, while allowing at least one file."""
    # By default the file source ignores new files timestamped over a week before the latest one, e.g. moved files.
    return {
        "maxFileAge": "36500d",
        **({"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}),
    }


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files in a shared directory or its subdirectories. Publishing adds new files."""

    spark: SparkSession
    path: str

    def publish(self, payloads_df: DataFrame, name: str | None = None) -> None:
        """Append one message per `payload`, all with the same timestamp. IDs are unique only within this call.

        If `name` is given, it acts as an idempotency key, so retries do not publish duplicates.
        """
        messages_df = payloads_df.select(
            monotonically_increasing_id().alias("message_id"),
            timestamp_ntz_literal(datetime.now(timezone.utc)).alias("appended_at"),
            "payload",
        )
        write_if_absent(messages_df, f"{self.path}/{name or uuid.uuid4().hex}")

    def has_publication(self, name: str) -> bool:
        """Return True if messages have already been published under `name`."""
        return exists(self.spark, f"{self.path}/{name}")

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return self.spark.read.schema(MESSAGE_COLUMNS).parquet(
            escape_glob(self.path), recursiveFileLookup=True
        )

    def subscribe(
        self, start: str = "earliest", batch_bytes: int | None = None
    ) -> DataFrame:
        """Read the files as a stream. A file source always starts from the earliest file; see `skipped_backlog`."""
        # Spark requires a plain streaming path to be a directory, but a glob pattern can also match a single file.
        parent, separator, name = escape_glob(self.path.rstrip("/")).rpartition("/")
        pattern = f"{parent}{separator}{{{name}}}"
        reader = self.spark.readStream.schema(MESSAGE_COLUMNS).options(
            **file_stream_options(batch_bytes)
        )
        return reader.parquet(pattern, recursiveFileLookup=True)

    def skipped_backlog(self) -> DataFrame:
        """Return an empty stream that marks existing files as consumed, using file pruning to avoid opening them."""
        return self.subscribe().filter("_metadata.file_size < 0")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the `spark-sql-kafka` package."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, payloads_df: DataFrame) -> None:
        """Send one record per `payload`, with at-least-once delivery."""
        writer = payloads_df.select(col("payload").alias("value")).write.format("kafka")
        writer.options(topic=self.name, **self._connection()).save()

    def read(self) -> DataFrame:
        """Read all messages still retained by the broker as a batch DataFrame."""
        return kafka_records_to_messages(
            self.spark.read.load(
                format="kafka", subscribe=self.name, **self._connection()
            )
        )

    def subscribe(
        self, start: str = "earliest", batch_bytes: int | None = None
    ) -> DataFrame:
        """Read the messages as a stream, starting from the 'earliest' or 'latest' offsets."""
        reader = self.spark.readStream.options(
            subscribe=self.name, startingOffsets=start, **self._connection()
        )
        if batch_bytes:
            reader = reader.option(
                "maxOffsetsPerTrigger", batch_bytes // MESSAGE_BYTES + 1
            )
        return kafka_records_to_messages(reader.format("kafka").load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID packs the partition (upper 16 bits) and offset (lower 48 bits)."""
    return records_df.select(
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "message_id"
        ),
        from_epoch_millis(unix_millis("timestamp")).alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )


def get_recorded_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Return a topic backed by a message table in the raw dataset."""
    return FolderTopic(spark, table_path(data_dir, name))
