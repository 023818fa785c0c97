"""Leave-one-out scores and resampled scores equal scoring the changed rows anew."""

from __future__ import annotations

import os
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from sparecast import jobs
from sparecast.operators.certainty import certainty_of_models, drawn_scores
from sparecast.operators.sensitivity import scores_without_each_part

SCHEMA = "model string, part_id string, y_30 double, f_30 double, y_60 double, f_60 double, y_90 double, f_90 double"


def r2(rows: list[tuple]) -> float | None:
    """Mean score of rows (y_30, f_30, ...) in exact arithmetic."""
    if len(rows) < 2:
        return None
    scores = []
    for h in range(3):
        y, f = ([Fraction(r[2 * h + k]) for r in rows] for k in (0, 1))
        miss = sum((a - b) ** 2 for a, b in zip(y, f))
        spread = sum((a - sum(y) / len(y)) ** 2 for a in y)
        scores.append(1 - miss / spread if spread else Fraction(miss == 0))
    return float(sum(scores) / 3)


def made_up_rows(seed: int = 1) -> list[tuple]:
    """Scored rows with one part a million times as large as the others, and constant and short models."""
    rng = np.random.default_rng(seed)
    rows = []
    for n in range(40):
        y = rng.gamma(1, 10, 3).round(2) * (1e6 if n == 7 else 1)
        for model in ("a", "b", "baseline"):
            if (n + len(model)) % 5:
                f = (y * rng.normal(1, 0.5, 3)).round()
                rows.append((model, f"p{n}", *np.stack([y, f], 1).ravel().tolist()))
    rows += [("flat", "p1", *[2.0, 2.0] * 3), ("flat", "p2", *[2.0, 2.0] * 3), ("flat", "p3", *[9.0, 1.0] * 3), ("short", "p1", *[1.0] * 6)]
    return rows + [("a", "null", None, *[1.0] * 5)]


def test_scores_without_a_part_equal_scoring_the_others(spark):
    rows, models = made_up_rows(), ["a", "b", "baseline", "flat", "short", "none"]
    found = scores_without_each_part(spark.createDataFrame(rows, SCHEMA), models).collect()
    scored = [r for r in rows if None not in r]
    parts = {r[1] for r in scored}
    assert len(found) == len(parts) * len(models) == len({(r.part_id, r.model) for r in found})
    got = {(r.part_id, r.model): r for r in found}
    for part in parts:
        want = {m: r2([r[2:] for r in scored if r[0] == m and r[1] != part]) for m in models}
        for model, score in want.items():
            row = got[part, model]
            assert row.r2 == (None if score is None else pytest.approx(score, rel=1e-9, abs=1e-9)), (part, model)
            assert row.rank == (None if score is None else 1 + sum(s is not None and s > score + 1e-9 for s in want.values()))


def test_leaderboard_without_each_part(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    board = {r.model: r for r in jobs.submission_leaderboard(spark, base).collect()}
    found = jobs.leaderboard_sensitivity(spark, base).toPandas()
    assert set(found.model) == set(board) and len(found) == found.part_id.nunique() * len(board)
    assert all(found.full_rank == found.model.map({m: r["rank"] for m, r in board.items()}))
    for model, rows in found.groupby("model"):
        # Parts that the model has no forecast for leave its score as it is.
        assert np.isclose(rows.r2, board[model].r2).sum() >= len(rows) - board[model].n_parts


def test_draws_pick_as_many_parts_as_there_are(spark):
    """Every part is worth one and its forecast misses by one, so the sums count the picks."""
    rows = [("a", f"p{n}", *[float(n), n + 1.0] * 3) for n in range(50)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = [drawn_scores(frame, draws=300, parts_per_task=n).toPandas().sort_values("draw").r2.to_numpy() for n in (10_000, 10_000, 8)]
    assert np.array_equal(found[0], found[1])
    y = np.arange(50.0)
    plain = [1 - 1 / y[np.random.default_rng(n).integers(50, size=50)].var() for n in range(3000)]
    for scores in (found[0], found[2]):
        assert len(scores) == 300 and abs(np.mean(scores) - np.mean(plain)) < 5 * np.std(plain) / 300**0.5
        assert 0.8 < np.std(scores) / np.std(plain) < 1.2


def test_shares_equal_plain_resampling(spark):
    rows = [r for r in made_up_rows() if r[0] != "flat"]
    models = ["a", "b", "baseline", "short"]
    got = certainty_of_models(spark.createDataFrame(rows, SCHEMA), models).toPandas().set_index("model")
    scored = pd.DataFrame([r for r in rows if None not in r])
    parts = sorted(set(scored[1]))
    rng, first, beats, all_scores = np.random.default_rng(9), dict.fromkeys(models, 0), dict.fromkeys(models, 0), {m: [] for m in models}
    of_model = {m: g.set_index(1).iloc[:, 1:] for m, g in scored.groupby(0)}
    for _ in range(1500):
        drawn = pd.Series(rng.choice(parts, len(parts))).value_counts()
        scores = {}
        for m, g in of_model.items():
            v = np.repeat(g.to_numpy(float), drawn.reindex(g.index, fill_value=0), axis=0)
            y, f = v[:, ::2], v[:, 1::2]
            if len(v) >= 2:
                spread = ((y - y.mean(0)) ** 2).sum(0)
                miss = ((y - f) ** 2).sum(0)
                scores[m] = np.where(spread > 0, 1 - miss / np.where(spread > 0, spread, 1), miss == 0).mean()
                all_scores[m].append(scores[m])
        for m in models:
            first[m] += m in scores and scores[m] == max(scores.values())
            beats[m] += not (m in scores and "baseline" in scores and scores["baseline"] > scores[m])
    for m in models:
        assert got.first_share[m] == pytest.approx(first[m] / 1500, abs=0.05)
        if m != "baseline":
            assert got.beats_baseline_share[m] == pytest.approx(beats[m] / 1500, abs=0.05)
        scores = np.array(all_scores[m])
        assert 0.02 < (scores <= got.r2_low[m] + 1e-9).mean() and (scores < got.r2_low[m] - 1e-9).mean() < 0.08
        assert 0.02 < (scores >= got.r2_high[m] - 1e-9).mean() and (scores > got.r2_high[m] + 1e-9).mean() < 0.08
    assert np.isnan(got.beats_baseline_share["baseline"])


def test_certainty_of_the_leaderboard(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    board = {r.model: r.r2 for r in jobs.submission_leaderboard(spark, base).collect()}
    rows = jobs.leaderboard_certainty(spark, base).collect()
    assert {r.model: r.r2 for r in rows} == pytest.approx(board)
    assert sum(r.first_share for r in rows) >= 1 - 1e-9 and all(r.r2_low <= r.r2_high for r in rows)
