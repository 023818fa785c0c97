"""A small hand-made ledger whose results can be worked out by hand.

The rows are made up for the tests; each one exercises one rule of the
daily roll-up, the cohort or the horizons.
"""

from __future__ import annotations

import datetime as dt

from sparecast.config import BacktestConfig
from sparecast.sources.tables import LEDGER_SCHEMA, STORED_FORECAST_SCHEMA

D = dt.date
TS = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)

EDGE_CONFIG = BacktestConfig(
    date_min=D(2021, 6, 14),
    date_end=D(2023, 3, 16),
    date_pred=D(2023, 6, 14),
    min_movements=2,
    num_records=10,
    part_type=10,
    pinned=("B", "E"),
    seed=42,
)

EDGE_ROWS = [
    ("A", 10, D(2021, 6, 13), "m0", 100.0),  # before history; counts for the cohort
    ("A", 10, D(2021, 6, 14), "m1", 4.0),  # first history day
    ("A", 10, D(2021, 6, 14), "m1", 6.0),  # same movement, averaged to 5
    ("A", 10, D(2021, 6, 14), "m2", 3.0),  # second movement that day
    ("A", 10, D(2023, 3, 16), "m3", 2.0),  # the cutoff day is history
    ("A", 10, D(2023, 3, 17), "m4", 1.0),  # holdout day 1
    ("A", 10, D(2023, 4, 15), "m5", 2.0),  # day 30
    ("A", 10, D(2023, 4, 16), "m6", 4.0),  # day 31
    ("A", 10, D(2023, 6, 14), "m7", 8.0),  # day 90
    ("A", 10, D(2023, 6, 15), "m8", 100.0),  # after the holdout
    ("B", 10, D(2022, 1, 10), None, 2.0),  # NULL ids form one group
    ("B", 10, D(2022, 1, 10), None, 4.0),  # ... averaged to 3
    ("B", 10, D(2022, 1, 11), "m9", None),  # an all-NULL day gives 0
    ("B", 20, D(2022, 1, 12), "m10", 7.0),  # another type, still in the series
    ("B", 10, D(2022, 1, 13), "m11", -1.0),  # negative usage is kept
    ("B", 10, D(2023, 5, 15), "m12", 5.0),  # day 60, nothing in the first 30 days
    ("C", 10, D(2022, 2, 1), "m13", 1.0),  # no holdout rows
    ("C", 10, D(2022, 2, 1), "m13", 1.0),  # an exact repeat meets the threshold
    ("D", 10, D(2023, 3, 20), "m14", 6.0),  # no history rows
    ("D", 10, D(2023, 6, 1), "m15", 3.0),  # day 77
    ("E", 10, D(2022, 3, 1), "m16", 9.0),  # pinned but below the threshold
]

EDGE_STORED = [
    ("A", 4.0, 8.0, 12.0),
    ("B", 1.0, 4.0, 6.0),
    ("C", 1.0, 2.0, 3.0),
    ("D", 5.0, 6.0, 9.0),
]


def edge_ledger(spark):
    return spark.createDataFrame([(*r, TS) for r in EDGE_ROWS], LEDGER_SCHEMA)


def edge_stored(spark, extra=()):
    return spark.createDataFrame([(*r, TS) for r in [*EDGE_STORED, *extra]], STORED_FORECAST_SCHEMA)
