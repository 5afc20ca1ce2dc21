"""The two JSON message formats and their strict decoding, for both batch and streaming DataFrames.

Validation and field extraction are separate expressions, so a query evaluates only the ones it uses.
Nearly all messages use the producer's canonical formatting. A single regex accepts those as a fast path,
and only the remaining messages are parsed to check the type of each field.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    exists,
    from_json,
    lit,
    map_keys,
    size,
    struct,
    to_json,
    when,
)

from tripmill.functions import json_values
from tripmill.functions.casts import parse_time
from tripmill.functions.names import quoted
from tripmill.functions.times import to_epoch_millis, valid_epoch_millis

# Matches a quoted timestamp that is valid in any year. February 29 falls back to full validation.
_VALID_TIMESTAMP_PATTERN = (
    '"[0-9]{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)'
    ' (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"'
)


@dataclass(frozen=True)
class MessageFormat:
    """A topic's message schema: field names and types, in the order the producer writes them.

    `time_field` names the event-time field, which holds epoch milliseconds or a 'yyyy-MM-dd HH:mm:ss' string.
    """

    fields: Mapping[str, str]
    time_field: str

    def encode(self, **values: Column) -> Column:
        """Serialize the named columns to a JSON payload with exactly the schema's fields, including nulls."""
        record = struct(
            *(
                values[name].cast(data_type).alias(name)
                for name, data_type in self.fields.items()
            )
        )
        return to_json(record, {"ignoreNullFields": "false"})

    def with_fields(self, messages_df: DataFrame) -> DataFrame:
        """Add the schema's fields as lowercase columns without validation. Values are undefined for invalid messages."""
        schema = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.fields.items()
        )
        field_exprs = (
            f"_record.{quoted(name)} AS {quoted(name.lower())}" for name in self.fields
        )
        return messages_df.withColumn(
            "_record", from_json("payload", schema)
        ).selectExpr(*messages_df.columns, *field_exprs)

    def decode(self, messages_df: DataFrame, exact_keys: bool = True) -> DataFrame:
        """Add the schema's fields and a `reason` column with the rejection reason, or null for valid messages.

        The reason is the first match among 'not_object', 'missing_key', 'extra_key' and 'wrong_type'.
        If `exact_keys` is false, missing fields are null and extra fields are ignored.
        """
        return self.with_fields(messages_df).withColumn(
            "reason", self._reason(exact_keys, needs_time=False)
        )

    def decode_events(
        self, messages_df: DataFrame, max_lead: timedelta | None = None
    ) -> DataFrame:
        """Decode leniently and add `event_millis`. Messages without an event time are rejected as 'no_event_time'.

        Messages whose event time is more than `max_lead` after a non-null arrival time are rejected as 'future'.
        """
        event_millis = self._event_millis(col(self.time_field.lower()))
        reason = self._reason(exact_keys=False, needs_time=True)
        if max_lead is not None:
            max_allowed_millis = to_epoch_millis(col("appended_at") + lit(max_lead))
            reason = coalesce(reason, when(event_millis > max_allowed_millis, "future"))
        return self.with_fields(messages_df).withColumns(
            {"event_millis": event_millis, "reason": reason}
        )

    @property
    def _time_is_text(self) -> bool:
        return self.fields[self.time_field] == "string"

    def _event_millis(self, event_time: Column) -> Column:
        return (
            to_epoch_millis(parse_time(event_time))
            if self._time_is_text
            else valid_epoch_millis(event_time)
        )

    def _reason(self, exact_keys: bool, needs_time: bool) -> Column:
        def get_rejection_reason(record: Column) -> Column:
            reason = when(record.isNull(), "not_object")
            if exact_keys:
                missing_keys = array_except(lit(list(self.fields)), map_keys(record))
                reason = reason.when(size(missing_keys) > 0, "missing_key")
                reason = reason.when(size(record) > len(self.fields), "extra_key")
            reason = reason.when(self._has_wrong_type(record), "wrong_type")
            if needs_time:
                event_time = json_values.cast_variant(
                    record[self.time_field], self.fields[self.time_field]
                )
                reason = reason.when(
                    self._event_millis(event_time).isNull(), "no_event_time"
                )
            return reason

        record = json_values.parse_json_strict(col("payload"), "map<string,variant>")
        return when(
            ~self._is_surely_valid(),
            json_values.evaluate_once(record, get_rejection_reason),
        )

    def _has_wrong_type(self, record: Column) -> Column:
        def has_mismatch_for_type(data_type: str) -> Column:
            def is_type_mismatch(name: Column) -> Column:
                return (
                    json_values.is_json_non_null(record[name])
                    & json_values.cast_variant(record[name], data_type).isNull()
                )

            return exists(
                lit([name for name in self.fields if self.fields[name] == data_type]),
                is_type_mismatch,
            )

        return reduce(
            or_, map(has_mismatch_for_type, sorted(set(self.fields.values())))
        )

    def _is_surely_valid(self) -> Column:
        """Fast-path check that the payload uses the producer's canonical formatting and has an event time."""
        patterns = {
            name: f"{json_values.SIMPLE_VALUE_PATTERNS[data_type]}|null"
            for name, data_type in self.fields.items()
        }
        patterns[self.time_field] = (
            _VALID_TIMESTAMP_PATTERN
            if self._time_is_text
            else json_values.SIMPLE_VALUE_PATTERNS["bigint"]
        )
        return json_values.matches_object_pattern(col("payload"), patterns)


RIDE_FORMAT = MessageFormat(
    {
        "PULocationID": "int",
        "DOLocationID": "int",
        "trip_distance": "double",
        "total_amount": "double",
        "tpep_pickup_datetime": "bigint",
    },
    time_field="tpep_pickup_datetime",
)

GREEN_RIDE_FORMAT = MessageFormat(
    {
        "lpep_pickup_datetime": "bigint",
        "lpep_dropoff_datetime": "bigint",
        "string_lpep_pickup_datetime": "string",
        "string_lpep_dropoff_datetime": "string",
        "PULocationID": "int",
        "DOLocationID": "int",
        "passenger_count": "int",
        "trip_distance": "double",
        "tip_amount": "double",
        "total_amount": "double",
    },
    time_field="string_lpep_pickup_datetime",
)


def filter_valid(decoded_df: DataFrame) -> DataFrame:
    """Return the valid decoded messages, without the `reason` column."""
    return decoded_df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw columns and rejection `reason`."""
    return decoded_df.filter(col("reason").isNotNull()).select(
        "message_id", "appended_at", "payload", "reason"
    )
