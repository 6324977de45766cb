"""Jobs that enqueue tasks, consume them and monitor the queue backlog."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.tasks import (
    TASK_COLUMNS,
    encode_tasks,
    compute_hourly_backlog,
)
from ledgerlens.sources.queues import QueueFolder
from ledgerlens.sources.scratch import new_scratch_path
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.streaming.batches import run_available_now
from ledgerlens.streaming.tasks import TaskWorker


def task_push(
    spark: SparkSession, data_dir: str, output: str, queue: str = "default"
) -> DataFrame:
    """Append each row of ``outgoing_tasks`` to ``<output>/<queue>`` as JSON and return the queue's messages."""
    queue_folder = QueueFolder(spark, output, queue)
    queue_folder.push(encode_tasks(read_table(spark, data_dir, "outgoing_tasks")))
    return queue_folder.read()


def queue_worker_stream(
    spark: SparkSession, data_dir: str, output: str, queue: str = "default"
) -> DataFrame:
    """Consume new messages from the queue folder ``<data_dir>/<queue>`` and return all tasks processed so far."""
    worker = TaskWorker(QueueFolder(spark, data_dir, queue).stream(), output)
    run_available_now(worker.writer())
    return worker.read()


def task_worker_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume the queue as a stream: decode each task, route it by type, and quarantine invalid messages.

    The route is ``email`` or ``log`` for a valid task of that type, ``unknown_type``, ``invalid_payload``,
    or ``malformed`` if the message isn't a single strict JSON object with a string id and type.
    """
    messages = stream_table(spark, data_dir, "task_queue", files_per_batch).drop(
        "popped_at"
    )
    worker = TaskWorker(messages, output or new_scratch_path(spark, "output"))
    run_available_now(worker.writer())
    return worker.read().select("message_no", "route", *TASK_COLUMNS)


def task_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pending tasks per queue and hour."""
    return compute_hourly_backlog(read_table(spark, data_dir, "task_queue"))
