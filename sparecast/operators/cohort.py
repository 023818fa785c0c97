"""Cohort selection: which parts a backtest covers.

A ledger row *qualifies* when it has the configured part type (any type when
none is configured), a movement id and a usage value.  Every date counts and
repeated rows each count.  Parts with at least ``min_movements`` qualifying
rows are eligible; pinned parts come first, the rest follow a seeded hash
order, and the first ``num_records`` are kept (all when there is no cap).
Pinning orders, it never admits an ineligible part.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.config import BacktestConfig
from sparecast.functions.expressions import seeded_key

BROADCAST_COHORT_LIMIT = 100_000
"""A cohort capped at this many parts or fewer is broadcast to the ledger scan."""

KEY_DIGITS = 4
"""Leading hex digits of the order key that parts are counted by when a cap is applied."""

ANY_TYPE = "any"
"""Stands for all part types together in counts that several configs share."""


def qualifies(part_type: int | None) -> Column:
    cond = F.col("movement_id").isNotNull() & F.col("usage").isNotNull()
    if part_type is not None:
        cond = cond & (F.col("part_type") == F.lit(part_type))
    return cond


def qualifying_counts(ledger: DataFrame, part_type: int | None) -> DataFrame:
    """Qualifying-row count per part, for parts with at least one such row."""
    return (
        ledger.where(qualifies(part_type) & F.col("part_id").isNotNull())
        .groupBy("part_id")
        .agg(F.count(F.lit(1)).alias("n_movements"))
    )


def pin_flag(pinned: Iterable[str]) -> Column:
    pins = list(dict.fromkeys(p for p in pinned if p is not None))
    return F.col("part_id").isin(pins) if pins else F.lit(False)


def first_parts(eligible: DataFrame, cap: Column, pinned: Column, seed: int | Column, keys: Sequence[str] = ()) -> DataFrame:
    """The first ``cap`` parts of each ``keys``: pinned parts, then the seeded order; all where ``cap`` is NULL.

    No task sees a whole cohort.  Parts are counted by the first digits of their
    order key, at most 2 * 16^``KEY_DIGITS`` groups, and a running total of those
    counts tells how many parts come before each group.  A part's place within its
    group then gives its place in the whole.
    """
    order = seeded_key(seed, "part_id")
    group = F.concat(F.when(pinned, "0").otherwise("1"), F.substring(order, 1, KEY_DIGITS))
    placed = eligible.select("*", cap.alias("_cap"), order.alias("_key"), group.alias("_group"))
    within = Window.partitionBy(*keys, "_group").orderBy("_key", "part_id")
    earlier = Window.partitionBy(*keys).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*keys, "_group").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(*keys, "_group", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    ranked = placed.withColumn("_place", F.row_number().over(within)).join(before, [*keys, "_group"])
    kept = ranked.where(F.col("_cap").isNull() | (F.col("_before") + F.col("_place") <= F.col("_cap")))
    return kept.select(*eligible.columns)


def cohort_from_counts(
    counts: DataFrame,
    *,
    min_movements: int,
    num_records: int | None = None,
    pinned: Iterable[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Apply threshold, priority order and cap to per-part counts."""
    eligible = counts.where(F.col("n_movements") >= F.lit(min_movements)).select("part_id", "n_movements")
    if num_records is None:
        return eligible
    kept = first_parts(eligible, F.lit(num_records), pin_flag(pinned), seed)
    return F.broadcast(kept) if num_records <= BROADCAST_COHORT_LIMIT else kept


def cohorts_by_config(type_counts: DataFrame, configs: DataFrame) -> DataFrame:
    """The cohort of every config: ``part_id, n_movements`` and the columns of ``configs``.

    ``type_counts`` holds qualifying rows ``n`` per part and part type.
    """
    types = F.array(F.col("part_type").cast("string"), F.lit(ANY_TYPE))
    per_type = type_counts.select("part_id", "n", F.explode(types).alias("_type"))
    counts = per_type.groupBy("part_id", "_type").agg(F.sum("n").cast("long").alias("n_movements"))
    rules = configs.withColumn("_type", F.coalesce(F.col("part_type").cast("string"), F.lit(ANY_TYPE)))
    eligible = counts.join(rules, "_type").where(F.col("n_movements") >= F.col("min_movements")).drop("_type")
    pinned = F.coalesce(F.array_contains("pinned", F.col("part_id")), F.lit(False))
    return first_parts(eligible, F.col("num_records"), pinned, F.col("seed"), ["config_id"])


def select_parts(
    ledger: DataFrame,
    *,
    min_movements: int,
    num_records: int | None = None,
    pinned: Iterable[str] = (),
    part_type: int | None = 10,
    seed: int = 0,
) -> DataFrame:
    """Cohort of parts: ``part_id, n_movements``."""
    return cohort_from_counts(
        qualifying_counts(ledger, part_type),
        min_movements=min_movements,
        num_records=num_records,
        pinned=pinned,
        seed=seed,
    )


def cohort_is_bounded(cfg: BacktestConfig) -> bool:
    """True when the config's cohort has a cap small enough to broadcast."""
    return cfg.num_records is not None and cfg.num_records <= BROADCAST_COHORT_LIMIT


def select_parts_for(ledger: DataFrame, cfg: BacktestConfig) -> DataFrame:
    return select_parts(
        ledger,
        min_movements=cfg.min_movements,
        num_records=cfg.num_records,
        pinned=cfg.pinned,
        part_type=cfg.part_type,
        seed=cfg.seed,
    )


def cohort_audit(ledger: DataFrame, cfg: BacktestConfig) -> DataFrame:
    """Every ledger part with its qualifying count and cohort flags.

    One aggregation over the ledger gives the counts of all parts; the cohort
    is derived from the same counts, so the ledger is shuffled once.
    """
    all_counts = (
        ledger.where(F.col("part_id").isNotNull())
        .groupBy("part_id")
        .agg(F.count(F.when(qualifies(cfg.part_type), F.lit(1))).alias("n_movements"))
    )
    selected = cohort_from_counts(
        all_counts.where(F.col("n_movements") > 0),
        min_movements=cfg.min_movements,
        num_records=cfg.num_records,
        pinned=cfg.pinned,
        seed=cfg.seed,
    ).select("part_id", F.lit(True).alias("selected"))
    return all_counts.join(selected, "part_id", "left").select(
        "part_id",
        "n_movements",
        (F.col("n_movements") >= F.lit(cfg.min_movements)).alias("eligible"),
        pin_flag(cfg.pinned).alias("pinned"),
        F.coalesce(F.col("selected"), F.lit(False)).alias("selected"),
    )
