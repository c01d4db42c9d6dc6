"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.shops import NOON, bag
from tillbook.cli import build_parser, main
from tillbook.jobs import JOBS
from tillbook.plans.revenue import monthly_revenue


def parse_command(command: str) -> dict:
    return vars(build_parser(NOON).parse_args(command.split()))


def test_options_are_parsed_to_job_parameter_types():
    assert parse_command(
        "promote_orders_bounded data --limit none --order-cap 5"
    ).items() >= {
        ("data_dir", "data"),
        ("limit", None),
        ("order_cap", 5),
    }
    cutoffs = parse_command(
        "promote_incrementally data --cutoffs 2025-01-01 2025-02-01"
    )["cutoffs"]
    assert cutoffs == [date(2025, 1, 1), date(2025, 2, 1)]


def test_reports_and_loads_default_to_current_time():
    assert parse_command("stock_cover data")["as_of"] == NOON.date()
    assert parse_command("load_tables data")["now"] == NOON


def test_result_is_printed_or_written_to_parquet(spark, sample_dir, target, capsys):
    main(["monthly_revenue", sample_dir, "--show", "1"])
    assert "2023-01-01" in capsys.readouterr().out

    main(["monthly_revenue", sample_dir, "--status", "paid", "--result-dir", target])
    assert bag(spark.read.parquet(target)) == bag(
        monthly_revenue(spark, sample_dir, status="paid")
    )


def test_rejected_run_exits_with_single_line_error(spark, sample_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["promote_orders_bounded", sample_dir, "--order-cap", "1"])
    (message,) = capsys.readouterr().err.splitlines()
    assert "cap reached" in message


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert not [name for name in JOBS if f"`{name}`" not in readme]
