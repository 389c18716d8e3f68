"""The command-line runner finds jobs by name and converts parameters."""

import pytest

from tickflow import __main__ as cli
from tickflow.plans import ticks
from tickflow.streaming import jobs


def test_jobs_are_found_by_name():
    assert cli.find_job("minute_ohlcv_bars") is ticks.minute_ohlcv_bars
    assert cli.find_job("stream_market_tables") is jobs.stream_market_tables
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_parameters_are_converted():
    assert cli._value("5") == 5 and cli._value("0.25") == 0.25 and cli._value("2026-02-05T00:00:00Z") == "2026-02-05T00:00:00Z"
