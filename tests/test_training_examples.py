"""Training examples equal a separate roll-up of the known lines at every cutoff."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from frames import assert_same_rows
from sparecast import jobs
from sparecast.operators.late_booking import month_ends
from sparecast.operators.training_examples import dated_consumption, training_examples
from sparecast.sources.tables import LEDGER_SCHEMA

COLUMNS = ["part_id", "process_date", "movement_id", "usage", "posted_at"]


def daily(lines: pd.DataFrame) -> pd.Series:
    moved = lines.groupby(["part_id", "process_date", "movement_id"], dropna=False).usage.mean()
    return moved.groupby(["part_id", "process_date"]).sum()


def expected(ledger: pd.DataFrame, cutoffs: list[dt.date]) -> pd.DataFrame:
    day, final = pd.to_datetime(ledger.process_date), daily(ledger).reset_index()
    final["day"] = pd.to_datetime(final.process_date)
    posted = ledger.posted_at.dt.tz_convert("UTC").dt.tz_localize(None) if ledger.posted_at.dt.tz else ledger.posted_at
    out = []
    for cutoff in cutoffs:
        end = pd.Timestamp(cutoff)
        known = daily(ledger[(day <= end) & (posted < end + pd.Timedelta(days=1))]).reset_index()
        if known.empty:
            continue
        age = (end - pd.to_datetime(known.process_date)).dt.days
        rows = pd.DataFrame({"cutoff": cutoff}, index=known.part_id.unique())
        for n in (30, 90, 365):
            rows[f"past_{n}d"] = known[age < n].groupby("part_id").usage.sum()
        demand = known.usage > 1e-6
        rows["demand_days"] = known[demand & (age < 365)].groupby("part_id").size()
        rows["days_since_demand"] = age[demand].groupby(known.part_id[demand]).min()
        ahead = (final.day - end).dt.days
        for h in (30, 60, 90):
            rows[f"actual_{h}d"] = final[ahead.between(1, h)].groupby("part_id").usage.sum()
        since = rows.pop("days_since_demand")
        rows = rows.fillna(0.0)
        rows.insert(5, "days_since_demand", since)
        out.append(rows.rename_axis("part_id").reset_index())
    found = pd.concat(out)
    found = found.astype({"demand_days": int, "days_since_demand": float})
    return found[["cutoff", "part_id", *found.columns[2:]]]


def compare(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert_same_rows(got.astype({"days_since_demand": float}), want.reset_index(drop=True))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_examples_equal_one_roll_up_for_each_cutoff(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    cutoffs = month_ends(dt.date(2020, 12, 31), dt.date(2023, 9, 30))
    compare(jobs.forecast_training_examples(spark, base).toPandas(), expected(pd.read_parquet(f"{base}/movements.parquet"), cutoffs))


def test_late_lines_change_only_later_cutoffs(spark):
    """Made-up lines: one cancels demand a year later, one is booked after two years, one changes an average."""
    def at(*day):
        return dt.datetime(*day, 12, tzinfo=dt.timezone.utc)

    lines = [
        ("gone", dt.date(2021, 1, 5), "m", 4.0, at(2021, 1, 5)),
        ("gone", dt.date(2021, 1, 5), "n", -4.0, at(2022, 6, 3)),
        ("gone", dt.date(2020, 12, 1), "m", 1.0, at(2020, 12, 2)),
        ("late", dt.date(2021, 2, 5), "m", 3.0, at(2023, 2, 5)),
        ("mean", dt.date(2021, 3, 31), "m", 2.0, at(2021, 3, 31)),
        ("mean", dt.date(2021, 3, 31), "m", 6.0, at(2021, 4, 1)),
        ("mean", dt.date(2021, 3, 31), None, None, at(2021, 4, 1)),
        ("idle", dt.date(2021, 3, 31), None, None, at(2021, 4, 30)),
        ("after", dt.date(2023, 10, 1), "m", 2.0, at(2023, 10, 1)),
    ]
    cutoffs = month_ends(dt.date(2020, 12, 31), dt.date(2023, 9, 30))
    ledger = spark.createDataFrame(lines, "part_id string, process_date date, movement_id string, usage double, posted_at timestamp")
    compare(training_examples(ledger, cutoffs).toPandas(), expected(pd.DataFrame(lines, columns=COLUMNS), cutoffs))


def test_tasks_follow_the_lines(spark, monkeypatch):
    """A larger ledger is split into more tasks, not larger ones."""
    monkeypatch.setattr("sparecast.operators.training_examples.ROWS_PER_TASK", 50)
    day = dt.date(2022, 5, 4)
    rows = [(f"p{n % 40}", 10, day, f"m{n}", 1.0, dt.datetime(2022, 5, 5)) for n in range(1_000)]
    days = dated_consumption(spark.createDataFrame(rows, LEDGER_SCHEMA))
    assert days.rdd.getNumPartitions() == 20
    assert {(r.part_id, r.consumption) for r in days.collect()} == {(f"p{n}", 25.0) for n in range(40)}
