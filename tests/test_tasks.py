"""Tests for task queueing, decoding and routing. All addresses and messages are synthetic."""

import json
from uuid import UUID

import pytest
from pyspark.sql.functions import pandas_udf

from ledgerlens.operators import tasks
from ledgerlens.operators.tasks import TASK_COLUMNS, decode_tasks
from ledgerlens.plans.traffic.tasks import (
    queue_worker_stream,
    task_push,
    task_worker_stream,
)
from ledgerlens.sources.queues import QueueFolder
from tests.models import route_task
from tests.support import bag, records

EMAIL = ("email", "ann@shop.example", 'say "hi"', "two\nlines", None, None)
LOG_TASK = ("log", None, None, None, "WARN", "Чай")


def test_worker_routing_matches_strict_json_parser(spark, data_dir):
    expected = [
        (task.message_no, *route_task(task.message))
        for task in records(data_dir, "task_queue")
    ]
    assert bag(task_worker_stream(spark, data_dir)) == bag(expected)


def test_non_standard_json_is_malformed(spark):
    messages = [
        "{}",
        "{} {}",
        '{},"x"]',
        "{'id': 'a'}",
        '{id: "a"}',
        '{"id": "a",}',
        '{"id": "a"} // note',
        '{"id": "raw\ttab"}',
        '{"id": "\\x"}',
        '{"extra": NaN}',
        '{"extra": 01}',
        '{"extra": 1e400, "id": "\\u0041\\ud83d\\ude00"}',
        '{"ID": 1, "type": "log", "payload": null}',
        '{"type": "log", "payload": "{}"}',
        '"{}"',
        "\ufeff{}",
    ]
    decoded_df = decode_tasks(spark.createDataFrame(zip(messages), "message string"))
    assert bag(decoded_df) == bag(
        (message, *route_task(message)) for message in messages
    )


def test_ignored_fields_can_exceed_parser_limits(spark):
    def make_log_task(extra, level='"INFO"'):
        return f'{{"type": "log", {extra}, "payload": {{{extra}, "level": {level}, "message": "[1{{ 22"}}}}'

    long_number = "7" * 1200
    nested_template = '[{"a":' * 3000 + "%s" + "}]" * 3000
    expected = {
        make_log_task(f'"n": -{long_number}.{long_number}e{long_number}'): "log",
        make_log_task(f'"n": {nested_template % "null"}'): "log",
        make_log_task(f'"{long_number * 50}": 1'): "log",
        make_log_task('"n": 1', level=nested_template % 1): "invalid_payload",
        make_log_task('"n": 1', level=long_number): "invalid_payload",
        make_log_task(f'"n": 0{long_number}'): "malformed",
        make_log_task(f'"n": {nested_template % "1,"}'): "malformed",
        make_log_task(f'"n": {nested_template % "NaN"}'): "malformed",
        make_log_task(f'"n": "{long_number}\t"'): "malformed",
        make_log_task(f'"n": {long_number}') + " {}": "malformed",
    }
    decoded_rows = decode_tasks(
        spark.createDataFrame(zip(expected), "message string")
    ).collect()
    assert [row.route for row in decoded_rows] == list(expected.values())
    assert {row.log_message for row in decoded_rows if row.route == "log"} == {"[1{ 22"}


def test_python_udf_runs_only_on_long_rejected_messages(spark, monkeypatch):
    udf_rows = spark.sparkContext.accumulator(0)

    def count_rows(batch):
        udf_rows.add(len(batch))
        return batch

    monkeypatch.setattr(tasks, "within_parser_limits", pandas_udf(count_rows, "string"))
    messages = [None, "{cut", "{}", json.dumps({"id": "a" * 2000}), "{" * 2000]
    decoded_df = decode_tasks(spark.createDataFrame(zip(messages), "message string"))
    assert (
        bag(decoded_df)
        == bag((message, *route_task(message or "")) for message in messages)
        and udf_rows.value == 1
    )


def test_pushed_tasks_are_processed_exactly_once_across_worker_restart(
    spark, tables, tmp_path, output
):
    queue_dir = str(tmp_path / "queues")
    pushed_df = task_push(spark, tables(outgoing_tasks=[EMAIL, LOG_TASK]), queue_dir)
    assert [list(json.loads(row.message)) for row in pushed_df.collect()] == [
        ["id", "type", "payload"]
    ] * 2
    queue_worker_stream(spark, queue_dir, output)

    task_push(spark, tables(outgoing_tasks=[EMAIL]), queue_dir)
    QueueFolder(spark, queue_dir, "default").push(
        spark.createDataFrame([("{cut",)], "message string")
    )
    routed_df = queue_worker_stream(spark, queue_dir, output)

    handled_tasks = routed_df.where("message IS NULL").select(*TASK_COLUMNS).collect()
    assert bag(task[1:] for task in handled_tasks) == bag([EMAIL, LOG_TASK, EMAIL])
    assert len({UUID(task.task_id) for task in handled_tasks}) == 3
    assert bag(
        routed_df.where("message IS NOT NULL").select("route", "message")
    ) == bag([("malformed", "{cut")])


def test_push_rejects_unknown_task_type(spark, tables, output):
    with pytest.raises(Exception, match="no payload is defined for task type sms"):
        task_push(spark, tables(outgoing_tasks=[EMAIL, ("sms",)]), output)
    assert QueueFolder(spark, output, "default").read().isEmpty()
