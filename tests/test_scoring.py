"""R² and verdict rules on tiny score tables."""

from __future__ import annotations

import pytest

from sparecast.operators.scoring import pick_winner, r2_by_model


@pytest.mark.parametrize(
    "actuals, forecasts, expected",
    [
        ([1, 2, 3], [1, 2, 3], 1.0),
        ([1, 2, 3], [2, 2, 2], 0.0),
        ([1, 2, 3], [11, 12, 13], -149.0),
        ([5, 5], [5, 5], 1.0),
        ([5, 5], [4, 6], 0.0),
        ([5], [4], None),
    ],
)
def test_single_horizon_r2(spark, actuals, forecasts, expected):
    rows = spark.createDataFrame(
        [("m", float(y), float(f)) for y, f in zip(actuals, forecasts)], "model string, y_30 double, f_30 double"
    )
    got = r2_by_model(rows, horizons=(30,)).first()
    assert got.n_parts == len(actuals)
    if expected is None:
        assert got.r2_30d is None and got.r2 is None
    else:
        assert got.r2_30d == pytest.approx(expected)


@pytest.mark.parametrize("b, c, winner", [(0.5, 0.4, "baseline"), (0.4, 0.4, "candidate"), (None, 0.1, "candidate"), (0.1, None, "candidate")])
def test_ties_and_nulls_go_to_candidate(spark, b, c, winner):
    scores = spark.createDataFrame([("baseline", b), ("candidate", c)], "model string, r2 double")
    assert pick_winner(scores).first().winner == winner


def test_drop_policy_leaves_null_rows_out(spark):
    rows = spark.createDataFrame(
        [("m", 1.0, 1.0), ("m", 2.0, None), ("m", 3.0, 3.0)], "model string, y_30 double, f_30 double"
    )
    got = r2_by_model(rows, horizons=(30,), nulls="drop").first()
    assert got.n_parts == 2 and got.r2_30d == pytest.approx(1.0)
