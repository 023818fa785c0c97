"""Running jobs from the command line."""

from __future__ import annotations

import os

import pytest

from sparecast import __main__ as cli
from sparecast import jobs


def no_demand(history, steps):
    return [0.0] * steps


def test_own_model_is_scored(spark, data_dir, scratch):
    folder, out = os.path.join(data_dir, "sf0.001"), f"{scratch}/scores"
    assert cli.main(["custom_model_backtest", folder, "--model", f"{__name__}:no_demand", "--out", out]) == 0
    got = {r.model: r for r in spark.read.parquet(out).collect()}
    expected = {r.model: r for r in jobs.custom_model_backtest(spark, folder, no_demand).collect()}
    assert got == expected


@pytest.mark.parametrize("arguments", [["backtest", ".", "--model", "math:sqrt"], ["custom_model_backtest", ".", "--model", "math"], ["custom_model_backtest", ".", "--model", "math:nothing"]])
def test_unusable_models_are_refused(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
