"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and give the same answer on every partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def seeded_key(seed: int | Column, *parts: Column | str) -> Column:
    """Lower-case hex MD5 of the text ``seed:part1:part2...``.

    A seeded hash replaces ``RAND()``: it gives one fixed order for a seed,
    independent of partitioning and run order.  ``seed`` may be a column when
    rows carry their own seed.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    cols = [seed_col] + [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))


def seeded_int(seed: int | Column, part: Column | str, step: Column | str, modulus: int) -> Column:
    """Pseudo-random whole number in ``[0, modulus)`` for one (part, step).

    The first 8 hex digits of the seeded MD5, read as an unsigned integer,
    modulo ``modulus``.
    """
    key = seeded_key(seed, part, step)
    return F.pmod(F.conv(F.substring(key, 1, 8), 16, 10).cast("long"), F.lit(modulus))


def round_half_even(c: Column) -> Column:
    """Round to a whole number, halves to the even neighbour, as bigint."""
    return F.bround(c, 0).cast("long")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal for 00:00 UTC of ``day``."""
    epoch = dt.date(1970, 1, 1)
    return F.timestamp_micros(F.lit((day - epoch).days * MICROS_PER_DAY))


def date_lit(day: dt.date) -> Column:
    return F.lit(day).cast("date")
