"""Task messages: JSON objects with ``id``, ``type`` and ``payload`` fields."""

from functools import reduce
from operator import and_
from secrets import token_hex

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    greatest,
    is_variant_null,
    length,
    lit,
    posexplode,
    raise_error,
    schema_of_variant,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    uuid,
    when,
)

from ledgerlens.functions.json_text import (
    MIN_LENGTH_EXCEEDING_LIMITS,
    within_parser_limits,
)
from ledgerlens.functions.times import HOUR, floor_time

# Maps payload fields to column names for each task type.
PAYLOAD_FIELDS = {
    "email": {"to": "recipient", "subject": "subject", "body": "body"},
    "log": {"level": "log_level", "message": "log_message"},
}
PAYLOAD_COLUMNS = [
    column for fields in PAYLOAD_FIELDS.values() for column in fields.values()
]
TASK_COLUMNS = ["task_id", "task_type", *PAYLOAD_COLUMNS]

MALFORMED = "malformed"
INVALID_PAYLOAD = "invalid_payload"
UNKNOWN_TYPE = "unknown_type"

_END_SENTINEL = token_hex(8)


def encode_tasks(tasks: DataFrame) -> DataFrame:
    """Serialize each row's ``task_type`` and matching payload columns to a JSON ``message`` with a new UUID."""
    message = raise_error(
        concat_ws(" ", lit("no payload is defined for task type"), "task_type")
    )
    for task_type, fields in PAYLOAD_FIELDS.items():
        payload = struct(
            *(
                coalesce(column, lit("")).alias(field)
                for field, column in fields.items()
            )
        )
        envelope = struct(
            "id", col("task_type").alias("type"), payload.alias("payload")
        )
        message = when(col("task_type") == task_type, to_json(envelope)).otherwise(
            message
        )
    return tasks.withColumn("id", uuid()).select(message.alias("message"))


def decode_tasks(messages: DataFrame) -> DataFrame:
    """Parse each ``message`` and add ``route`` and ``TASK_COLUMNS``. Never fails on bad input. Supports streaming.

    The route is the task type if the type is known and the payload is valid. Fields must be strings;
    null or missing fields default to an empty string. Long messages that fail to parse are retried,
    in case an ignored field merely exceeds a parser limit.
    """
    parsed = (
        _parse_messages(messages, "_wrapped")
        .withColumns(
            {
                f"_{name}": _get_variant_field("_wrapped", f"$[0].{name}")
                for name in ("id", "type", "payload")
            }
        )
        .withColumns(
            {
                column: _get_variant_field("_payload", f"$.{field}")
                for fields in PAYLOAD_FIELDS.values()
                for field, column in fields.items()
            }
        )
    )
    is_valid_envelope = (
        _is_single_object(col("_wrapped"), col("message"))
        & _is_text("_id")
        & _is_text("_type")
    )
    has_payload = is_variant_null("_payload") | _is_object("_payload")
    route = when(~is_valid_envelope, MALFORMED)
    for task_type, fields in PAYLOAD_FIELDS.items():
        is_valid_payload = reduce(and_, map(_is_text, fields.values()), has_payload)
        route = route.when(
            _text("_type") == task_type,
            when(is_valid_payload, task_type).otherwise(INVALID_PAYLOAD),
        )

    return parsed.withColumn("route", route.otherwise(UNKNOWN_TYPE)).select(
        *messages.columns,
        "route",
        when(col("route") != MALFORMED, _text("_id")).alias("task_id"),
        when(col("route") != MALFORMED, _text("_type")).alias("task_type"),
        *(
            when(col("route") == task_type, _text(column)).alias(column)
            for task_type, fields in PAYLOAD_FIELDS.items()
            for column in fields.values()
        ),
    )


def compute_hourly_backlog(queue_log: DataFrame) -> DataFrame:
    """Return tasks pushed, tasks consumed and the end-of-hour backlog per queue for each hour with activity."""
    consumed_at = when(col("popped_at").isNotNull(), greatest("popped_at", "pushed_at"))
    events = queue_log.select(
        "queue_name", posexplode(array("pushed_at", consumed_at)).alias("stage", "time")
    )
    hourly_counts = (
        events.filter(col("time").isNotNull())
        .groupBy("queue_name", floor_time("time", HOUR).alias("hour_start"))
        .agg(
            count_if(col("stage") == 0).alias("pushed"),
            count_if(col("stage") == 1).alias("consumed"),
        )
    )
    # Window partitions stay small: each queue has one row per hour, regardless of task volume.
    running_window = Window.partitionBy("queue_name").orderBy("hour_start")
    return hourly_counts.withColumn(
        "backlog", F.sum(col("pushed") - col("consumed")).over(running_window)
    )


def _parse_messages(messages: DataFrame, name: str) -> DataFrame:
    """Parse each message into column ``name``. Retries use a separate branch so only they reach the Python UDF."""
    message = col("message")
    needs_retry = (
        (length(message) >= MIN_LENGTH_EXCEEDING_LIMITS)
        & _parse_wrapped(message).isNull()
    ).eqNullSafe(True)
    reparsed = messages.filter(needs_retry).withColumn(
        name, _parse_wrapped(within_parser_limits(message))
    )
    return (
        messages.filter(~needs_retry)
        .withColumn(name, _parse_wrapped(message))
        .unionByName(reparsed)
    )


def _parse_wrapped(message: Column) -> Column:
    """Parse the message wrapped in a JSON array: ``[message, sentinel]``.

    Spark's parser stops after the first value and would accept trailing text. Inside an array, trailing
    text either fails to parse or displaces the sentinel, which is random so that no message contains it.
    """
    return try_parse_json(concat(lit("["), message, lit(f',"{_END_SENTINEL}"]')))


def _is_single_object(wrapped: Column, message: Column) -> Column:
    return try_variant_get(wrapped, "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    ) & message.rlike(r"\A\s*\{")


def _is_object(column: str) -> Column:
    return try_variant_get(column, "$", "map<string, variant>").isNotNull()


def _get_variant_field(column: str, path: str) -> Column:
    return try_variant_get(column, path, "variant")


def _is_text(column: str) -> Column:
    return col(column).isNull() | schema_of_variant(column).isin("STRING", "VOID")


def _text(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))
