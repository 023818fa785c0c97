"""Backtest parameters.

A backtest is fixed by a timeline (history start, cutoff, holdout end), the
cohort rule (part type, minimum qualifying rows, cap, pinned parts) and a seed
that fixes every pseudo-random choice.  Settings are plain values on the
driver; they are read from a settings table one row at a time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZONS: tuple[int, ...] = (30, 60, 90)
"""Forecast horizons in days after the cutoff (cumulative totals)."""

FORECAST_STEPS = 90
"""Number of daily values a forecasting model must return."""


class InvalidConfig(ValueError):
    """Raised when a backtest's timeline cannot produce a valid score."""


@dataclass(frozen=True)
class BacktestConfig:
    date_min: dt.date
    date_end: dt.date
    date_pred: dt.date
    min_movements: int
    num_records: int | None = None
    part_type: int | None = 10
    pinned: tuple[str, ...] = ()
    seed: int = 0
    config_id: int | None = None
    label: str | None = None
    horizons: tuple[int, ...] = field(default=HORIZONS)

    @property
    def history_days(self) -> int:
        return (self.date_end - self.date_min).days + 1

    @property
    def holdout_days(self) -> int:
        return (self.date_pred - self.date_end).days

    def problem(self) -> str | None:
        """Why this timeline is unusable, or None when it is valid."""
        if self.date_min > self.date_end:
            return "history_reversed"
        if self.holdout_days < max(self.horizons):
            return "holdout_short"
        return None

    def validate(self) -> "BacktestConfig":
        reason = self.problem()
        if reason is not None:
            raise InvalidConfig(
                f"backtest config {self.config_id!r} is invalid: {reason} "
                f"(history {self.date_min}..{self.date_end}, holdout to {self.date_pred})"
            )
        return self


def _row_to_config(row) -> BacktestConfig:
    pinned = tuple(dict.fromkeys(p for p in (row["pinned"] or []) if p is not None))
    return BacktestConfig(
        date_min=row["date_min"],
        date_end=row["date_end"],
        date_pred=row["date_pred"],
        min_movements=int(row["min_movements"]),
        num_records=None if row["num_records"] is None else int(row["num_records"]),
        part_type=None if row["part_type"] is None else int(row["part_type"]),
        pinned=pinned,
        seed=int(row["seed"]),
        config_id=int(row["config_id"]),
        label=row["label"],
    )


def load_config(configs: DataFrame, config_id: int) -> BacktestConfig:
    """Read one settings row by id (a single-row fetch to the driver)."""
    rows = configs.where(F.col("config_id") == F.lit(config_id)).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"expected one backtest config with id {config_id}, found {len(rows)}")
    return _row_to_config(rows[0])
