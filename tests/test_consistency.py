"""Laws that tie the jobs without SQL definitions to the ones with."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from sparecast import jobs
from sparecast.operators import forecast as fc
from sparecast.operators.horizons import step_horizon_totals
from sparecast.plans import backtest as bt


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_rolling_origin_skips_invalid_configs(spark, base):
    got = jobs.rolling_origin_backtest(spark, base).toPandas()
    assert set(got.config_id) == {1, 2, 3, 4, 5, 6, 7, 10}
    assert (got.groupby("config_id").size() == 2).all()
    assert set(got.winner) <= {"baseline", "candidate"}


def test_tournament_rows_agree_with_their_sources(spark, base):
    t = jobs.Tables(spark, base)
    cfg = t.config()
    board = {r.model: r for r in jobs.model_tournament(spark, base).collect()}
    assert set(board) == {"random", "seasonal_naive", "moving_average", "exp_smoothing", "croston", "baseline"}
    scores = {r.model: r for r in bt.run_backtest(t.ledger, t.stored, cfg, nulls="drop").scores.collect()}
    assert board["random"].r2 == pytest.approx(scores["candidate"].r2)
    assert board["baseline"].n_parts == scores["baseline"].n_parts
    ranked = sorted((r for r in board.values() if r.r2 is not None), key=lambda r: -r.r2)
    assert [r.rank for r in ranked][0] == 1


def test_seasonal_totals_equal_running_the_model(spark, base):
    t = jobs.Tables(spark, base)
    cfg = t.config()
    history = bt.run_backtest(t.ledger, t.stored, cfg).history
    direct = bt.seasonal_naive_totals(history, cfg.date_end, "forecast")
    daily = fc.forecast_per_part(history, fc.seasonal_naive(90), date_min=cfg.date_min, date_end=cfg.date_end)
    assert_same_rows(direct.toPandas(), step_horizon_totals(daily, "forecast").toPandas())


def test_scoring_coverage_explains_the_part_counts(spark, base):
    cov = jobs.scoring_coverage(spark, base).toPandas()
    t = jobs.Tables(spark, base)
    scores = {r.model: r.n_parts for r in bt.run_backtest(t.ledger, t.stored, t.config(), nulls="drop").scores.collect()}
    assert cov[cov.scored_candidate].shape[0] == scores["candidate"]
    assert cov.loc[cov.scored_baseline, "n_baseline_rows"].sum() >= scores["baseline"]


def test_learned_forecast_covers_parts_and_beats_random(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    t = jobs.Tables(spark, base)
    cfg = t.config()
    pred = jobs.learned_global_forecast(spark, base)
    dated = t.ledger.where(F.col("process_date") <= F.lit(cfg.date_end)).select("part_id").distinct()
    assert pred.count() == dated.count()
    assert pred.where(F.col("forecast_30d").isNull() | F.col("forecast_90d").isNull()).count() == 0
    from sparecast.plans.leaderboard import catalogue_actuals
    from sparecast.operators.scoring import r2_by_model, scored_rows

    actuals = catalogue_actuals(t.ledger, cfg.date_end, cfg.date_pred)
    rnd = bt.candidate_horizons(actuals.select("part_id"), 42).select(
        "part_id", *[F.col(f"candidate_{h}d").alias(f"forecast_{h}d") for h in (30, 60, 90)]
    )
    rows = scored_rows(actuals, pred, "learned", "forecast").unionByName(scored_rows(actuals, rnd, "random", "forecast"))
    got = {r.model: r for r in r2_by_model(rows).collect()}
    for h in (30, 60, 90):
        assert got["learned"][f"r2_{h}d"] > got["random"][f"r2_{h}d"]


def test_accuracy_by_demand_class_matches_pandas(spark, base):
    got = jobs.accuracy_by_demand_class(spark, base).toPandas()
    compared = jobs.compare_forecasts(spark, base).toPandas()
    classes = jobs.demand_classification(spark, base).toPandas()[["part_id", "category"]]
    rows = compared.merge(classes, on="part_id")
    for (category, model), g in got.groupby(["category", "model"]):
        sub = rows[rows.category == category]
        cols = [f"actual_{h}d" for h in (30, 60, 90)] + [f"{model}_{h}d" for h in (30, 60, 90)]
        sub = sub.dropna(subset=cols)
        r = g.iloc[0]
        assert r.n_parts == len(sub)
        for h in (30, 60, 90):
            y, f = sub[f"actual_{h}d"].to_numpy(float), sub[f"{model}_{h}d"].to_numpy(float)
            assert r[f"bias_{h}d"] == pytest.approx((f - y).sum())
            if len(y) >= 2 and y.min() != y.max():
                assert r[f"r2_{h}d"] == pytest.approx(1 - ((y - f) ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_rolling_origin_equals_one_backtest_per_config(spark, base, scratch):
    from sparecast.operators.scoring import with_winner

    t = jobs.Tables(spark, base)
    configs = [t.config(row.config_id) for row in t.configs.select("config_id").collect()]
    configs = [c for c in configs if c.problem() is None]
    got = bt.rolling_origin_backtest(t.ledger, t.stored, t.configs, scratch).toPandas()
    parts = []
    for cfg in configs:
        one = with_winner(bt.run_backtest(t.ledger, t.stored, cfg, nulls="drop").scores)
        parts.append(one.withColumn("config_id", F.lit(cfg.config_id).cast("long")).toPandas())
    import pandas as pd

    expected = pd.concat(parts)[got.columns]
    assert_same_rows(got, expected)


def test_rolling_origin_plan_does_not_grow_with_the_configs(spark, base):
    from sparecast.operators.cohort import cohorts_by_config

    t = jobs.Tables(spark, base)
    counts = t.ledger.groupBy("part_id", "part_type").agg(F.count("*").alias("n"))

    def copies(n):
        copied = t.configs.crossJoin(spark.range(n))
        return copied.withColumn("config_id", F.col("config_id") * 100 + F.col("id")).drop("id")

    cohorts = [cohorts_by_config(counts, copies(n)) for n in (1, 50)]
    few, many = (len(c._jdf.queryExecution().analyzed().toString().splitlines()) for c in cohorts)
    assert many == few
    few, many = (c.groupBy("config_id").count().toPandas() for c in cohorts)
    assert len(many) == 50 * len(few) and many["count"].sum() == 50 * few["count"].sum()


def test_tournament_with_learned_keeps_the_other_rows(spark, base):
    plain = jobs.model_tournament(spark, base).toPandas().set_index("model")
    board = jobs.model_tournament_with_learned(spark, base).toPandas().set_index("model")
    assert set(board.index) == set(plain.index) | {"learned"}
    for model in plain.index:
        assert board.loc[model, "n_parts"] == plain.loc[model, "n_parts"]
        assert board.loc[model, "r2"] == pytest.approx(plain.loc[model, "r2"], nan_ok=True)
    ranked = board.dropna(subset=["r2"])
    for model, row in ranked.iterrows():
        assert row["rank"] == 1 + (ranked["r2"] > row["r2"]).sum()
