"""Ready-made jobs over a folder of backtest tables.

Each job takes a SparkSession and the folder that holds ``movements``,
``stored_forecasts``, ``submissions`` and ``backtest_configs`` (one Parquet
table each) and returns a lazy DataFrame.  Backtest parameters come from the
``backtest_configs`` table: config 1 is the standard timeline, config 2 the
strict standalone cohort rule.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.config import BacktestConfig, load_config
from sparecast.operators import approx
from sparecast.operators import cohort as co
from sparecast.operators import demand_range
from sparecast.operators import forecast as fc
from sparecast.operators import horizons as hz
from sparecast.operators import late_booking, learned, level_shifts
from sparecast.operators import model_choice
from sparecast.operators import new_parts
from sparecast.operators import quality as qa
from sparecast.operators import reconcile, returns
from sparecast.operators import scoring as sc
from sparecast.operators import series as se
from sparecast.operators import stock, training_examples, unusual
from sparecast.plans import backtest as bt
from sparecast.plans import leaderboard as lb
from sparecast.session import kept_dir, work_dir
from sparecast.sources import export, ingest, jdbc, versions
from sparecast.sources import tables as tb

STANDARD_CONFIG = 1
UNCAPPED_CONFIG = 6
SCRIPT_CONFIG = 2
LEDGER_END = dt.date(2023, 12, 31)
DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


class Tables:
    """Typed, lazily read tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def path(self, name: str) -> str:
        return tb.table_path(self.base, name)

    @cached_property
    def ledger(self) -> DataFrame:
        return tb.read_ledger(self.spark, self.path("movements"))

    @cached_property
    def stored(self) -> DataFrame:
        return tb.read_stored_forecasts(self.spark, self.path("stored_forecasts"))

    @cached_property
    def submissions(self) -> DataFrame:
        return tb.read_submissions(self.spark, self.path("submissions"))

    @cached_property
    def configs(self) -> DataFrame:
        return tb.read_configs(self.spark, self.path("backtest_configs"))

    def config(self, config_id: int = STANDARD_CONFIG) -> BacktestConfig:
        return load_config(self.configs, config_id)


# --- cohort ---------------------------------------------------------------------


def select_parts(spark: SparkSession, base: str) -> DataFrame:
    """Cohort of the standard config: eligible parts, pins first, seeded order, capped."""
    t = Tables(spark, base)
    return co.select_parts_for(t.ledger, t.config())


def select_parts_script_variant(spark: SparkSession, base: str) -> DataFrame:
    """Cohort under the standalone script's rule (more than 50 rows, five parts, one pin)."""
    t = Tables(spark, base)
    return co.select_parts_for(t.ledger, t.config(SCRIPT_CONFIG))


def cohort_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every ledger part with its qualifying count and eligible / pinned / selected flags."""
    t = Tables(spark, base)
    return co.cohort_audit(t.ledger, t.config())


# --- daily series ------------------------------------------------------------------


def _cohort(t: Tables, cfg: BacktestConfig) -> DataFrame:
    return co.select_parts_for(t.ledger, cfg)


def daily_history(spark: SparkSession, base: str) -> DataFrame:
    """Daily consumption of the cohort over the history window."""
    t = Tables(spark, base)
    cfg = t.config()
    return se.daily_history(t.ledger, _cohort(t, cfg), cfg.date_min, cfg.date_end, parts_bounded=co.cohort_is_bounded(cfg))


def daily_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Daily consumption of the cohort over the holdout days after the cutoff."""
    t = Tables(spark, base)
    cfg = t.config()
    return se.daily_holdout(t.ledger, _cohort(t, cfg), cfg.date_end, cfg.date_pred, parts_bounded=co.cohort_is_bounded(cfg))


def as_of_history(spark: SparkSession, base: str) -> DataFrame:
    """History as it was booked by the end of the cutoff day (no late lines)."""
    t = Tables(spark, base)
    cfg = t.config()
    return se.daily_history(
        t.ledger, _cohort(t, cfg), cfg.date_min, cfg.date_end, as_of=cfg.date_end, parts_bounded=co.cohort_is_bounded(cfg)
    )


def fill_daily_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free history of every cohort part with history rows."""
    t = Tables(spark, base)
    cfg = t.config()
    history = se.daily_history(t.ledger, _cohort(t, cfg), cfg.date_min, cfg.date_end, parts_bounded=co.cohort_is_bounded(cfg))
    return se.fill_daily_gaps(history, cfg.date_min, cfg.date_end)


def fill_gaps_for_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free history of every cohort part, idle parts included."""
    t = Tables(spark, base)
    cfg = t.config()
    cohort = _cohort(t, cfg)
    history = se.daily_history(t.ledger, cohort, cfg.date_min, cfg.date_end, parts_bounded=co.cohort_is_bounded(cfg))
    return se.fill_daily_gaps(history, cfg.date_min, cfg.date_end, parts=cohort)


# --- actuals and baselines ------------------------------------------------------------


def horizon_actuals(spark: SparkSession, base: str) -> DataFrame:
    """Actual 30/60/90-day consumption of cohort parts that moved in the holdout."""
    t = Tables(spark, base)
    cfg = t.config()
    holdout = se.daily_holdout(t.ledger, _cohort(t, cfg), cfg.date_end, cfg.date_pred, parts_bounded=co.cohort_is_bounded(cfg))
    return hz.horizon_actuals(holdout, cfg.date_end, cfg.horizons)


def horizon_actuals_with_zeros(spark: SparkSession, base: str) -> DataFrame:
    """Actual 30/60/90-day consumption of every cohort part, zeros for idle parts."""
    t = Tables(spark, base)
    cfg = t.config()
    cohort = _cohort(t, cfg)
    holdout = se.daily_holdout(t.ledger, cohort, cfg.date_end, cfg.date_pred, parts_bounded=co.cohort_is_bounded(cfg))
    return hz.horizon_actuals(holdout, cfg.date_end, cfg.horizons, parts=cohort)


def baseline_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Stored incumbent forecasts of the cohort, as stored."""
    t = Tables(spark, base)
    cfg = t.config()
    return bt.baseline_forecasts(t.stored, _cohort(t, cfg), cfg.horizons)


def latest_baseline_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """The most recently issued stored forecast of every part."""
    return qa.latest_stored_forecasts(Tables(spark, base).stored)


# --- forecasts ----------------------------------------------------------------------------


def _history(t: Tables, cfg: BacktestConfig) -> DataFrame:
    return se.daily_history(t.ledger, _cohort(t, cfg), cfg.date_min, cfg.date_end, parts_bounded=co.cohort_is_bounded(cfg))


def random_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The default candidate: seeded random 0..5 per day for 90 days per part."""
    t = Tables(spark, base)
    cfg = t.config()
    parts = _history(t, cfg).select("part_id").distinct()
    return fc.random_forecast(parts, cfg.seed)


def candidate_horizons(spark: SparkSession, base: str) -> DataFrame:
    """30/60/90-day totals of the default candidate, rounded half to even."""
    t = Tables(spark, base)
    cfg = t.config()
    parts = _history(t, cfg).select("part_id").distinct()
    return bt.candidate_horizons(parts, cfg.seed, cfg.horizons)


def forecast_per_part(spark: SparkSession, base: str) -> DataFrame:
    """Per-part model run (seasonal naive: repeat the last 90 days) on gap-free history."""
    t = Tables(spark, base)
    cfg = t.config()
    return fc.forecast_per_part(
        _history(t, cfg), fc.seasonal_naive(90), date_min=cfg.date_min, date_end=cfg.date_end
    )


def custom_model_forecast(spark: SparkSession, base: str) -> DataFrame:
    """A user model (weekday profile of the last eight weeks) run on every part in parallel."""
    t = Tables(spark, base)
    cfg = t.config()
    return fc.forecast_per_part(
        _history(t, cfg), fc.weekday_profile(8), date_min=cfg.date_min, date_end=cfg.date_end
    )


def moving_average_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Flat forecast: mean daily consumption of the last 28 history days."""
    t = Tables(spark, base)
    cfg = t.config()
    return fc.flat_forecast(fc.moving_average_level(_history(t, cfg), cfg.date_min, cfg.date_end, 28), "level")


def exponential_smoothing_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Flat forecast: final level of simple exponential smoothing (alpha 0.2)."""
    t = Tables(spark, base)
    cfg = t.config()
    return fc.flat_forecast(
        fc.exponential_smoothing_level(_history(t, cfg), cfg.date_min, cfg.date_end, 0.2), "level"
    )


def croston_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Flat forecast for intermittent demand by Croston's method (alpha 0.1)."""
    t = Tables(spark, base)
    cfg = t.config()
    return fc.flat_forecast(fc.croston_level(_history(t, cfg), cfg.date_min, cfg.date_end, 0.1), "level")


def smoothing_parameter_search(spark: SparkSession, base: str) -> DataFrame:
    """Per part, the smoothing weight with the best one-day-ahead fit, and its forecast."""
    t = Tables(spark, base)
    cfg = t.config()
    return fc.smoothing_parameter_search(_history(t, cfg), cfg.date_min, cfg.date_end)


def demand_classification(spark: SparkSession, base: str) -> DataFrame:
    """Smooth / erratic / intermittent / lumpy demand per part."""
    t = Tables(spark, base)
    cfg = t.config()
    return fc.demand_classification(_history(t, cfg), cfg.date_min, cfg.date_end)


def horizon_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """30/60/90-day totals of every usable handed-in forecast."""
    return hz.horizon_forecasts(Tables(spark, base).submissions)


def submission_validation(spark: SparkSession, base: str) -> DataFrame:
    """Handed-in forecasts that cannot be scored, with the reason.

    Usable and unusable submissions are written to separate tables; the
    quarantine table is returned.
    """
    folder = work_dir(spark, "submission_validation")
    _, quarantined = hz.quarantine_submissions(Tables(spark, base).submissions, folder)
    return quarantined


# --- comparison and scores ----------------------------------------------------------------


def _backtest(spark: SparkSession, base: str, nulls: str = "fail") -> bt.Backtest:
    t = Tables(spark, base)
    return bt.run_backtest(t.ledger, t.stored, t.config(), nulls=nulls)


def compare_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Actuals, stored baseline and candidate side by side per part."""
    return _backtest(spark, base).compared


def score_r2(spark: SparkSession, base: str) -> DataFrame:
    """R² of the stored baseline and of the candidate, per horizon and mean."""
    return _backtest(spark, base).scores


def score_common_parts(spark: SparkSession, base: str) -> DataFrame:
    """R² of both models over exactly the compared parts."""
    return sc.score_common_parts(_backtest(spark, base).compared)


def pick_winner(spark: SparkSession, base: str) -> DataFrame:
    """The verdict: the baseline wins only with a strictly higher mean R²."""
    return sc.pick_winner(_backtest(spark, base).scores)


def forecast_errors(spark: SparkSession, base: str) -> DataFrame:
    """Signed errors of both forecasts per compared part and horizon."""
    return sc.forecast_errors(_backtest(spark, base).compared)


def part_level_winner(spark: SparkSession, base: str) -> DataFrame:
    """Per compared part and horizon, which forecast came closer."""
    return sc.part_level_winner(_backtest(spark, base).compared)


def forecast_bias(spark: SparkSession, base: str) -> DataFrame:
    """Total over- or under-forecast of both models per horizon."""
    return sc.forecast_bias(_backtest(spark, base).compared)


def scoring_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Which cohort parts each score covers and which it skips."""
    b = _backtest(spark, base)
    return qa.scoring_coverage(b.cohort, b.history, b.holdout, b.baseline)


def backtest(spark: SparkSession, base: str) -> DataFrame:
    """End-to-end backtest of the standard config: both score rows with the verdict."""
    return _backtest(spark, base).verdict_scores().select(*sc.SCORE_COLUMNS, "winner")


def custom_model_backtest(spark: SparkSession, base: str, model: fc.Model | None = None) -> DataFrame:
    """A user's model scored against the stored baseline over all eligible parts, with the verdict.

    ``model`` gets one part's gap-free daily history and the number of days to
    forecast; by default it is the mean of each weekday over the whole history.
    """
    t = Tables(spark, base)
    run = bt.run_backtest(t.ledger, t.stored, t.config(UNCAPPED_CONFIG), model=model or fc.weekday_profile(None), nulls="drop")
    return run.verdict_scores().select(*sc.SCORE_COLUMNS, "winner")


def rolling_origin_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Backtest of every valid config; invalid configs are skipped."""
    t = Tables(spark, base)
    return bt.rolling_origin_backtest(t.ledger, t.stored, t.configs, work_dir(spark, "rolling_origin_backtest"))


def model_tournament(spark: SparkSession, base: str) -> DataFrame:
    """Built-in models and the stored baseline ranked by R² on the standard cohort."""
    t = Tables(spark, base)
    return bt.model_tournament(t.ledger, t.stored, t.config())


def submission_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """All handed-in models and the stored baseline ranked over the whole catalogue."""
    t = Tables(spark, base)
    cfg = t.config()
    return lb.submission_leaderboard(t.ledger, t.stored, t.submissions, cfg.date_end, cfg.date_pred)


# --- audits ---------------------------------------------------------------------------------


def movement_duplicate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Movements on several rows of one part and day, and how far their usage disagrees."""
    return qa.movement_duplicate_audit(Tables(spark, base).ledger)


def stored_forecast_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Parts with more than one stored forecast row."""
    return qa.stored_forecast_duplicates(Tables(spark, base).stored)


def stored_forecast_monotonicity(spark: SparkSession, base: str) -> DataFrame:
    """Stored forecast rows that are incomplete or not cumulative."""
    return qa.stored_forecast_monotonicity(Tables(spark, base).stored)


def part_type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Parts whose ledger rows carry more than one part type."""
    return qa.part_type_conflicts(Tables(spark, base).ledger)


def ledger_profile(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality profile of the ledger per part type."""
    return qa.ledger_profile(Tables(spark, base).ledger)


def stored_forecast_timing(spark: SparkSession, base: str) -> DataFrame:
    """Issue time of every stored forecast relative to the cutoff, flagging late issues."""
    t = Tables(spark, base)
    return qa.stored_forecast_timing(t.stored, t.config().date_end)


def late_posting_report(spark: SparkSession, base: str) -> DataFrame:
    """Booking delay per month, and lines of history days booked after the cutoff."""
    t = Tables(spark, base)
    return qa.late_posting_report(t.ledger, t.config().date_end)


def config_validation(spark: SparkSession, base: str) -> DataFrame:
    """History and holdout length and validity of every backtest config."""
    return qa.config_validation(Tables(spark, base).configs)


# --- approximate summaries ---------------------------------------------------------------------


def approx_part_activity(spark: SparkSession, base: str) -> DataFrame:
    """Row count and approximate distinct movements and active days per part."""
    return approx.part_activity(Tables(spark, base).ledger)


def approx_daily_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of daily consumption per part."""
    t = Tables(spark, base)
    cfg = t.config()
    return approx.daily_quantiles(_history(t, cfg), cfg.date_min, cfg.date_end)


# --- sources and sinks -------------------------------------------------------------------------


def dense_series_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the cohort's gap-free history as ';'-separated CSV in place of the last one, and read it back."""
    t = Tables(spark, base)
    cfg = t.config()
    history = _history(t, cfg)
    table = kept_dir(spark, "series_csv")
    version = versions.new_version(table)
    export.export_series(se.fill_daily_gaps(history, cfg.date_min, cfg.date_end), version)
    versions.publish(spark, table, version)
    return export.read_series_csv(spark, versions.newest_version(spark, table))


def _replaced(spark: SparkSession, name: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Have ``write`` fill a new version of the kept table ``name``, and read the table."""
    table = kept_dir(spark, name)
    version = versions.new_version(table)
    schema = write(version).schema
    versions.publish(spark, table, version)
    return spark.read.schema(schema).parquet(versions.newest_version(spark, table))


def ledger_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the ledger source into a checked, typed table in place of the last one, and return the table."""
    source = ingest.read_source(spark, tb.table_path(base, "movements"))
    return _replaced(spark, "movements", lambda target: ingest.ingest_ledger(source, target))


def stored_forecast_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the stored forecasts into a checked, typed table in place of the last one, and return the table."""
    source = ingest.read_source(spark, tb.table_path(base, "stored_forecasts"))
    return _replaced(spark, "stored_forecasts", lambda target: ingest.ingest_stored_forecasts(source, target))


def jdbc_ledger_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the ledger to a database table over JDBC and read it back in parallel slices.

    The database is an embedded in-memory Derby instance private to this
    Spark process, which is enough for a local run; on a cluster pass the
    URL of a shared database to :mod:`sparecast.sources.jdbc` instead.
    """
    ledger = Tables(spark, base).ledger
    url = f"jdbc:derby:memory:sparecast_{uuid.uuid4().hex};create=true"
    jdbc.write_jdbc(ledger, url, "MOVEMENTS", properties={"driver": DERBY_DRIVER})
    lo, hi, slices = jdbc.plan_slices(ledger, "process_date")
    return jdbc.read_jdbc_sliced(
        spark, url, "MOVEMENTS", "process_date", lo, hi, slices,
        schema=tb.LEDGER_SCHEMA, properties={"driver": DERBY_DRIVER},
    )


def learned_global_forecast(spark: SparkSession, base: str) -> DataFrame:
    """One model trained across all parts on past origins, forecasting after the cutoff."""
    t = Tables(spark, base)
    return learned.learned_global_forecast(t.ledger, t.config().date_end)


def accuracy_by_demand_class(spark: SparkSession, base: str) -> DataFrame:
    """R² and bias of the stored baseline and the candidate per demand class.

    Parts of the comparison table are grouped by the class of their history
    (smooth, erratic, intermittent, lumpy, no_demand), to show which demand
    patterns each forecast handles badly.
    """
    b = _backtest(spark, base, nulls="drop")
    cfg = b.config
    classes = fc.demand_classification(b.history, cfg.date_min, cfg.date_end)
    return sc.accuracy_by_group(b.compared, classes, "category")


def model_tournament_with_learned(spark: SparkSession, base: str) -> DataFrame:
    """The model tournament with the learned global model as one more contestant."""
    t = Tables(spark, base)
    cfg = t.config()
    learned_totals = learned.learned_global_forecast(t.ledger, cfg.date_end, cfg.horizons)
    return bt.model_tournament(t.ledger, t.stored, cfg, extra={"learned": learned_totals})


# --- planning ahead ------------------------------------------------------------------------------


def _daily_of_all(t: Tables) -> DataFrame:
    """Daily consumption of every part over all dates."""
    return se.rolled_up_for(t.ledger, None)


def best_model_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast after the ledger's end by the model that predicted each part best at earlier cutoffs."""
    return model_choice.best_model_forecast(_daily_of_all(Tables(spark, base)), LEDGER_END)


def demand_range_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The range that should hold each part's consumption of the next 90 days eight times in ten."""
    t = Tables(spark, base)
    spans = demand_range.span_totals(t.ledger, t.config().date_end, demand_range.spans_needed())
    return demand_range.demand_range_forecast(ingest.write_table(spans, f"{work_dir(spark, 'demand_range_forecast')}/spans"))


def forecast_stock_outcome(spark: SparkSession, base: str) -> DataFrame:
    """When stock set by each forecast would have run out, what was short and what was left."""
    t = Tables(spark, base)
    cfg = t.config()
    forecasts = lb.forecasts_to_stock(t.stored, t.submissions, cfg.date_end)
    return stock.stock_outcome(forecasts, se.daily_holdout(t.ledger, None, cfg.date_end, cfg.date_pred), cfg.date_end)


# --- how far results can be trusted ---------------------------------------------------------------


def _leaderboard(spark: SparkSession, base: str, job: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base)
    cfg = t.config()
    return lb.written_leaderboard(t.ledger, t.stored, t.submissions, cfg.date_end, cfg.date_pred, work_dir(spark, job))


def leaderboard_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Score and rank of every handed-in model with each part left out in turn."""
    return lb.leaderboard_sensitivity(*_leaderboard(spark, base, "leaderboard_sensitivity"))


def leaderboard_certainty(spark: SparkSession, base: str) -> DataFrame:
    """How often each handed-in model would come first, had chance picked other parts."""
    return lb.leaderboard_certainty(*_leaderboard(spark, base, "leaderboard_certainty"))


def unusual_usage_report(spark: SparkSession, base: str) -> DataFrame:
    """Movements at least 100 times the typical size of their part."""
    sizes = ingest.write_table(unusual.movement_sizes(Tables(spark, base).ledger), f"{work_dir(spark, 'unusual_usage_report')}/movements")
    return unusual.unusual_usage(sizes)


def late_booking_estimate(spark: SparkSession, base: str) -> DataFrame:
    """What each recent day's consumption will come to once late lines are booked, at every month's end."""
    cutoffs = late_booking.month_ends(dt.date(2022, 1, 31), LEDGER_END)
    return late_booking.late_booking_estimate(Tables(spark, base).ledger, cutoffs)


def demand_without_returns(spark: SparkSession, base: str) -> DataFrame:
    """Daily demand of every part with returned goods taken out of the days they were issued on."""
    return returns.demand_without_returns(_daily_of_all(Tables(spark, base)))


def demand_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """The weeks in which each part's consumption moved to a new lasting level."""
    return level_shifts.level_shifts(_daily_of_all(Tables(spark, base)), dt.date(2019, 12, 30), LEDGER_END)


def new_part_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast of each part eight weeks to six months old, from older parts that started like it."""
    t = Tables(spark, base)
    cutoff = t.config().date_end
    life = new_parts.days_of_life(_daily_of_all(t), cutoff)
    life = ingest.write_table(life, f"{work_dir(spark, 'new_part_forecast')}/life")
    new = cutoff - dt.timedelta(days=181), cutoff - dt.timedelta(days=55)
    # A part first seen in the ledger's first months may have started before the ledger.
    return new_parts.new_part_forecast(life, cutoff, new, (dt.date(2020, 4, 1), cutoff - dt.timedelta(days=273)))


def consistent_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Stored part forecasts, changed as little as possible to agree with those of part types and of all parts."""
    t = Tables(spark, base)
    cfg = t.config()
    totals = [F.col(f"baseline_{h}d").alias(f"forecast_{h}d") for h in cfg.horizons]
    parts = qa.latest_stored_forecasts(t.stored).select("part_id", *totals).dropna().join(qa.main_part_types(t.ledger), "part_id")
    parts = ingest.write_table(parts, f"{work_dir(spark, 'consistent_forecasts')}/parts")
    history = se.daily_history(t.ledger, None, cfg.date_min, cfg.date_end)
    return reconcile.consistent_forecasts(parts, reconcile.group_forecasts(history, parts, cfg.date_min, cfg.date_end, cfg.horizons))


def forecast_training_examples(spark: SparkSession, base: str) -> DataFrame:
    """What was known of each part at every past month's end, and what it consumed afterwards."""
    cutoffs = late_booking.month_ends(dt.date(2020, 12, 31), LEDGER_END - dt.timedelta(days=90))
    return training_examples.training_examples(Tables(spark, base).ledger, cutoffs)
