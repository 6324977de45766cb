from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerlens.cli import build_parser, run
from ledgerlens.plans import discover_jobs
from ledgerlens.sources.store import Store


def parse(*argv):
    return build_parser().parse_args(argv)


def test_help_lists_every_job():
    assert set(discover_jobs()) <= set(build_parser().format_help().split())


def test_options_are_parsed_as_job_parameter_types():
    args = parse(
        "roster_restore", "in", "--offset", "90", "--clock", "2025-06-15 12:00"
    )
    assert (args.offset, args.clock, args.time) == (
        timedelta(seconds=90),
        datetime(2025, 6, 15, 12),
        None,
    )
    assert parse("products_by_price", "in", "--maximum", "9.99").maximum == Decimal(
        "9.99"
    )
    assert parse("fixed_window_limit_stream", "in", "--more-to-come").more_to_come
    with pytest.raises(SystemExit):
        parse("products_by_price", "in", "--maximum", "much")


def test_run_saves_output_and_result_and_cleans_up_checkpoints(
    spark, small_dir, tmp_path, output
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_entries = set(checkpoint_dir.iterdir())
    run(
        spark,
        parse(
            "stock_allocation",
            small_dir,
            "--output",
            output,
            "--save",
            str(tmp_path / "result"),
        ),
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == Store(spark, output).read("outcomes").count()
        > 0
    )
    assert set(checkpoint_dir.iterdir()) == initial_entries
