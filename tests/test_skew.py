"""A ledger where one part holds a third of all rows and one movement has many copies.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from frames import assert_same_rows
from sparecast.operators import series as se
from sparecast.sources.tables import LEDGER_SCHEMA

LO, HI = dt.date(2022, 1, 1), dt.date(2022, 3, 31)
TS = dt.datetime(2022, 4, 1, tzinfo=dt.timezone.utc)


def skewed_rows(n: int = 6000) -> list[tuple]:
    rng = random.Random(7)
    rows = []
    for i in range(n):
        day = LO + dt.timedelta(days=rng.randrange((HI - LO).days + 1))
        if i % 3 == 0:
            part, movement = "4711", f"m{rng.randrange(40)}"
        else:
            part, movement = f"P{rng.randrange(500):03d}", f"m{rng.randrange(5)}"
        usage = None if rng.random() < 0.05 else float(rng.randrange(-2, 20))
        rows.append((part, 10, day, movement if rng.random() > 0.03 else None, usage, TS))
    # One movement of the hot part repeated on many rows of one day.
    rows += [("4711", 10, LO, "copy", 3.0, TS)] * 400 + [("4711", 10, LO, "copy", 5.0, TS)] * 100
    return rows


def pandas_daily(rows: list[tuple]) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=[f.name for f in LEDGER_SCHEMA.fields])
    df = df[(df.process_date >= LO) & (df.process_date <= HI)]
    df["movement_id"] = df["movement_id"].fillna("\x00null")
    per_mov = df.groupby(["part_id", "process_date", "movement_id"])["usage"].mean().reset_index()
    daily = per_mov.groupby(["part_id", "process_date"])["usage"].sum(min_count=1).fillna(0.0).reset_index()
    return daily.rename(columns={"usage": "consumption"})


def test_hot_part_and_copies(spark):
    rows = skewed_rows()
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    got = se.daily_history(ledger, None, LO, HI).toPandas()
    assert_same_rows(got, pandas_daily(rows))
    day_one = got[(got.part_id == "4711") & (got.process_date == LO)]
    assert len(day_one) == 1


def test_roll_up_combines_before_each_shuffle(spark):
    ledger = spark.createDataFrame(skewed_rows(200), LEDGER_SCHEMA)
    plan = ledger._sc._jvm.PythonSQLUtils.explainString(
        se.daily_history(ledger, None, LO, HI)._jdf.queryExecution(), "formatted"
    )
    # partial_avg before the (part, day, movement) shuffle, partial_sum before the (part, day) one
    assert "partial_avg" in plan and "partial_sum" in plan
    assert plan.count("hashpartitioning(part_id") >= 2
