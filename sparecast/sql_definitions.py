"""What each job returns, stated as plain SQL.

These statements define the jobs' results over the tables ``movements``,
``stored_forecasts``, ``submissions`` and ``backtest_configs`` in a second
SQL engine (DuckDB dialect), so the Spark plans can be cross-checked row by
row.  They are written for clarity, not speed: one statement per result,
with the shared steps as common table expressions.
"""

from __future__ import annotations

# Settings row of the standard backtest and of the standalone cohort script.
CONFIG_1 = "cfg AS (SELECT * FROM backtest_configs WHERE config_id = 1)"
CONFIG_2 = "cfg AS (SELECT * FROM backtest_configs WHERE config_id = 2)"

COHORT_STEPS = """
counts AS (
    SELECT m.part_id, count(*) AS n_movements
    FROM movements m, cfg
    WHERE (cfg.part_type IS NULL OR m.part_type = cfg.part_type)
      AND m.movement_id IS NOT NULL AND m.usage IS NOT NULL
    GROUP BY m.part_id
),
ranked AS (
    SELECT c.part_id, c.n_movements,
           row_number() OVER (
               ORDER BY CASE WHEN list_contains(cfg.pinned, c.part_id) THEN 0 ELSE 1 END,
                        md5(CAST(cfg.seed AS VARCHAR) || ':' || c.part_id),
                        c.part_id) AS rn
    FROM counts c, cfg
    WHERE c.n_movements >= cfg.min_movements
),
cohort AS (
    SELECT r.part_id, r.n_movements FROM ranked r, cfg
    WHERE cfg.num_records IS NULL OR r.rn <= cfg.num_records
)"""

SELECT_PARTS_SQL = f"WITH {CONFIG_1}, {COHORT_STEPS} SELECT part_id, n_movements FROM cohort"

SELECT_PARTS_SCRIPT_VARIANT_SQL = f"WITH {CONFIG_2}, {COHORT_STEPS} SELECT part_id, n_movements FROM cohort"

COHORT_AUDIT_SQL = f"""
WITH {CONFIG_1}, {COHORT_STEPS},
all_parts AS (
    SELECT m.part_id,
           count(*) FILTER (WHERE (cfg.part_type IS NULL OR m.part_type = cfg.part_type)
                              AND m.movement_id IS NOT NULL AND m.usage IS NOT NULL) AS n_movements
    FROM movements m, cfg GROUP BY m.part_id
)
SELECT a.part_id, a.n_movements,
       a.n_movements >= cfg.min_movements AS eligible,
       coalesce(list_contains(cfg.pinned, a.part_id), false) AS pinned,
       a.part_id IN (SELECT part_id FROM cohort) AS selected
FROM all_parts a, cfg
"""

# Daily roll-up: average per movement (NULL ids as one group), then sum per day.
HISTORY_STEPS = """
history_rows AS (
    SELECT m.* FROM movements m, cfg
    WHERE m.part_id IN (SELECT part_id FROM cohort)
      AND m.process_date BETWEEN cfg.date_min AND cfg.date_end
),
history_mov AS (
    SELECT part_id, process_date, movement_id, avg(usage) AS u
    FROM history_rows GROUP BY part_id, process_date, movement_id
),
history AS (
    SELECT part_id, process_date, coalesce(sum(u), 0.0) AS consumption
    FROM history_mov GROUP BY part_id, process_date
)"""

HOLDOUT_STEPS = """
holdout_rows AS (
    SELECT m.* FROM movements m, cfg
    WHERE m.part_id IN (SELECT part_id FROM cohort)
      AND m.process_date > cfg.date_end AND m.process_date <= cfg.date_pred
),
holdout_mov AS (
    SELECT part_id, process_date, movement_id, avg(usage) AS u
    FROM holdout_rows GROUP BY part_id, process_date, movement_id
),
holdout AS (
    SELECT part_id, process_date, coalesce(sum(u), 0.0) AS consumption
    FROM holdout_mov GROUP BY part_id, process_date
),
actuals AS (
    SELECT h.part_id,
           coalesce(sum(consumption) FILTER (WHERE process_date <= cfg.date_end + 30), 0.0) AS actual_30d,
           coalesce(sum(consumption) FILTER (WHERE process_date <= cfg.date_end + 60), 0.0) AS actual_60d,
           coalesce(sum(consumption) FILTER (WHERE process_date <= cfg.date_end + 90), 0.0) AS actual_90d
    FROM holdout h, cfg GROUP BY h.part_id
)"""

DAILY_HISTORY_SQL = f"WITH {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS} SELECT * FROM history"

DAILY_HOLDOUT_SQL = f"WITH {CONFIG_1}, {COHORT_STEPS}, {HOLDOUT_STEPS} SELECT * FROM holdout"

AS_OF_HISTORY_SQL = f"""
WITH {CONFIG_1}, {COHORT_STEPS},
known AS (
    SELECT m.* FROM movements m, cfg
    WHERE m.part_id IN (SELECT part_id FROM cohort)
      AND m.process_date BETWEEN cfg.date_min AND cfg.date_end
      AND epoch_us(m.posted_at) < epoch_us(CAST(cfg.date_end + 1 AS TIMESTAMP))
),
per_mov AS (
    SELECT part_id, process_date, movement_id, avg(usage) AS u
    FROM known GROUP BY part_id, process_date, movement_id
)
SELECT part_id, process_date, coalesce(sum(u), 0.0) AS consumption
FROM per_mov GROUP BY part_id, process_date
"""

DENSE_STEPS = """
days AS (
    SELECT CAST(unnest(generate_series(cfg.date_min, cfg.date_end, INTERVAL 1 DAY)) AS DATE) AS process_date
    FROM cfg
),
dense AS (
    SELECT p.part_id, d.process_date, coalesce(h.consumption, 0.0) AS consumption
    FROM (SELECT DISTINCT part_id FROM history) p
    CROSS JOIN days d
    LEFT JOIN history h ON h.part_id = p.part_id AND h.process_date = d.process_date
)"""

FILL_DAILY_GAPS_SQL = f"WITH {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {DENSE_STEPS} SELECT * FROM dense"

FILL_GAPS_FOR_COHORT_SQL = f"""
WITH {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS},
days AS (
    SELECT CAST(unnest(generate_series(cfg.date_min, cfg.date_end, INTERVAL 1 DAY)) AS DATE) AS process_date
    FROM cfg
)
SELECT c.part_id, d.process_date, coalesce(h.consumption, 0.0) AS consumption
FROM cohort c CROSS JOIN days d
LEFT JOIN history h ON h.part_id = c.part_id AND h.process_date = d.process_date
"""

HORIZON_ACTUALS_SQL = f"WITH {CONFIG_1}, {COHORT_STEPS}, {HOLDOUT_STEPS} SELECT * FROM actuals"

HORIZON_ACTUALS_WITH_ZEROS_SQL = f"""
WITH {CONFIG_1}, {COHORT_STEPS}, {HOLDOUT_STEPS}
SELECT c.part_id, coalesce(a.actual_30d, 0.0) AS actual_30d, coalesce(a.actual_60d, 0.0) AS actual_60d,
       coalesce(a.actual_90d, 0.0) AS actual_90d
FROM cohort c LEFT JOIN actuals a USING (part_id)
"""

BASELINE_STEPS = """
baseline AS (
    SELECT part_id, baseline_30d, baseline_60d, baseline_90d FROM stored_forecasts
    WHERE part_id IN (SELECT part_id FROM cohort)
)"""

BASELINE_FORECASTS_SQL = f"WITH {CONFIG_1}, {COHORT_STEPS}, {BASELINE_STEPS} SELECT * FROM baseline"

LATEST_BASELINE_FORECASTS_SQL = """
SELECT part_id, baseline_30d, baseline_60d, baseline_90d, issued_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY part_id
        ORDER BY issued_at DESC, baseline_90d DESC NULLS LAST, baseline_60d DESC NULLS LAST,
                 baseline_30d DESC NULLS LAST) AS rn
    FROM stored_forecasts)
WHERE rn = 1
"""

# Seeded candidate: first 8 hex digits of md5('seed:part:step') modulo 6.
CANDIDATE_STEPS = """
candidate_daily AS (
    SELECT p.part_id, CAST(s.step AS INTEGER) AS step,
           CAST(CAST(('0x' || substr(md5(CAST(cfg.seed AS VARCHAR) || ':' || p.part_id || ':' || CAST(s.step AS VARCHAR)), 1, 8)) AS UBIGINT) % 6 AS DOUBLE) AS forecast
    FROM (SELECT DISTINCT part_id FROM history) p
    CROSS JOIN (SELECT unnest(range(1, 91)) AS step) s
    CROSS JOIN cfg
),
candidate AS (
    SELECT part_id,
           CAST(round_even(sum(forecast) FILTER (WHERE step <= 30), 0) AS BIGINT) AS candidate_30d,
           CAST(round_even(sum(forecast) FILTER (WHERE step <= 60), 0) AS BIGINT) AS candidate_60d,
           CAST(round_even(sum(forecast) FILTER (WHERE step <= 90), 0) AS BIGINT) AS candidate_90d
    FROM candidate_daily GROUP BY part_id
)"""

RANDOM_FORECAST_SQL = f"WITH {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {CANDIDATE_STEPS} SELECT * FROM candidate_daily"

CANDIDATE_HORIZONS_SQL = f"WITH {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {CANDIDATE_STEPS} SELECT * FROM candidate"

HORIZON_FORECASTS_SQL = """
SELECT submission_id, model, part_id, cutoff,
       CAST(round_even(list_sum(daily[1:30]), 0) AS BIGINT) AS forecast_30d,
       CAST(round_even(list_sum(daily[1:60]), 0) AS BIGINT) AS forecast_60d,
       CAST(round_even(list_sum(daily[1:90]), 0) AS BIGINT) AS forecast_90d
FROM submissions
WHERE daily IS NOT NULL AND len(daily) = 90 AND list_count(daily) = 90
"""

SUBMISSION_VALIDATION_SQL = """
SELECT submission_id, model, part_id,
       CASE WHEN daily IS NULL THEN 'null_list'
            WHEN len(daily) <> 90 THEN 'wrong_length'
            ELSE 'null_element' END AS reason,
       CAST(len(daily) AS INTEGER) AS n_values
FROM submissions
WHERE daily IS NULL OR len(daily) <> 90 OR list_count(daily) <> len(daily)
"""

BACKTEST_STEPS = f"""{CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {HOLDOUT_STEPS}, {BASELINE_STEPS}, {CANDIDATE_STEPS},
compared AS (
    SELECT a.part_id, a.actual_30d, a.actual_60d, a.actual_90d,
           b.baseline_30d, b.baseline_60d, b.baseline_90d,
           c.candidate_30d, c.candidate_60d, c.candidate_90d
    FROM actuals a JOIN baseline b USING (part_id) JOIN candidate c USING (part_id)
)"""

COMPARE_FORECASTS_SQL = f"WITH {BACKTEST_STEPS} SELECT * FROM compared"


def r2_select(rows: str, model: str, y: str, f: str) -> str:
    """R² per horizon and the mean, from a relation with ``{y}_h`` and ``{f}_h`` columns.

    A NULL actual or forecast raises, as the jobs do.
    """
    def one(h: int) -> str:
        return f"""CASE WHEN bool_or({y}_{h}d IS NULL OR {f}_{h}d IS NULL) THEN error('cannot score: a scored value is null')
                  WHEN count(*) < 2 THEN NULL
                  WHEN min({y}_{h}d) = max({y}_{h}d) THEN CASE WHEN sum(({y}_{h}d - {f}_{h}d) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
                  ELSE 1 - sum(({y}_{h}d - {f}_{h}d) ^ 2) / sum(({y}_{h}d - m_{h}) ^ 2) END"""

    means = ", ".join(f"avg({y}_{h}d) OVER () AS m_{h}" for h in (30, 60, 90))
    return f"""
    SELECT '{model}' AS model, count(*) AS n_parts,
           {one(30)} AS r2_30d, {one(60)} AS r2_60d, {one(90)} AS r2_90d,
           ({one(30)} + {one(60)} + {one(90)}) / 3 AS r2
    FROM (SELECT *, {means} FROM {rows}) r"""


SCORE_STEPS = f"""{BACKTEST_STEPS},
with_baseline AS (SELECT * FROM actuals JOIN baseline USING (part_id)),
with_candidate AS (SELECT * FROM actuals JOIN candidate USING (part_id)),
scores AS (
    {r2_select("with_baseline", "baseline", "actual", "baseline")}
    UNION ALL
    {r2_select("with_candidate", "candidate", "actual", "candidate")}
),
verdict AS (
    SELECT max(r2) FILTER (WHERE model = 'baseline') AS baseline_r2,
           max(r2) FILTER (WHERE model = 'candidate') AS candidate_r2
    FROM scores
)"""

SCORE_R2_SQL = f"WITH {SCORE_STEPS} SELECT * FROM scores"

PICK_WINNER_SQL = f"""
WITH {SCORE_STEPS}
SELECT baseline_r2, candidate_r2,
       CASE WHEN baseline_r2 > candidate_r2 THEN 'baseline' ELSE 'candidate' END AS winner
FROM verdict
"""

BACKTEST_SQL = f"""
WITH {SCORE_STEPS}
SELECT s.*, CASE WHEN v.baseline_r2 > v.candidate_r2 THEN 'baseline' ELSE 'candidate' END AS winner
FROM scores s, verdict v
"""

SCORE_COMMON_PARTS_SQL = f"""
WITH {BACKTEST_STEPS}
{r2_select("compared", "baseline", "actual", "baseline")}
UNION ALL
{r2_select("compared", "candidate", "actual", "candidate")}
"""

FORECAST_ERRORS_SQL = f"""
WITH {BACKTEST_STEPS}
SELECT part_id,
       baseline_30d - actual_30d AS err_baseline_30d, baseline_60d - actual_60d AS err_baseline_60d,
       baseline_90d - actual_90d AS err_baseline_90d,
       candidate_30d - actual_30d AS err_candidate_30d, candidate_60d - actual_60d AS err_candidate_60d,
       candidate_90d - actual_90d AS err_candidate_90d
FROM compared
"""

PART_LEVEL_WINNER_SQL = f"""
WITH {BACKTEST_STEPS}
SELECT part_id,
       CASE WHEN abs(baseline_30d - actual_30d) < abs(candidate_30d - actual_30d) THEN 'baseline' ELSE 'candidate' END AS winner_30d,
       CASE WHEN abs(baseline_60d - actual_60d) < abs(candidate_60d - actual_60d) THEN 'baseline' ELSE 'candidate' END AS winner_60d,
       CASE WHEN abs(baseline_90d - actual_90d) < abs(candidate_90d - actual_90d) THEN 'baseline' ELSE 'candidate' END AS winner_90d
FROM compared
"""

FORECAST_BIAS_SQL = f"""
WITH {BACKTEST_STEPS}
SELECT 'baseline' AS model, count(*) AS n_rows,
       coalesce(sum(baseline_30d - actual_30d), 0.0) AS bias_30d,
       coalesce(sum(baseline_60d - actual_60d), 0.0) AS bias_60d,
       coalesce(sum(baseline_90d - actual_90d), 0.0) AS bias_90d
FROM compared
UNION ALL
SELECT 'candidate', count(*),
       coalesce(sum(candidate_30d - actual_30d), 0.0),
       coalesce(sum(candidate_60d - actual_60d), 0.0),
       coalesce(sum(candidate_90d - actual_90d), 0.0)
FROM compared
"""

SCORING_COVERAGE_SQL = f"""
WITH {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {HOLDOUT_STEPS}
SELECT c.part_id,
       c.part_id IN (SELECT part_id FROM history) AS has_history,
       c.part_id IN (SELECT part_id FROM holdout) AS has_holdout,
       (SELECT count(*) FROM stored_forecasts s WHERE s.part_id = c.part_id) AS n_baseline_rows,
       c.part_id IN (SELECT part_id FROM holdout)
           AND (SELECT count(*) FROM stored_forecasts s WHERE s.part_id = c.part_id) > 0 AS scored_baseline,
       c.part_id IN (SELECT part_id FROM holdout) AND c.part_id IN (SELECT part_id FROM history) AS scored_candidate
FROM cohort c
"""

MOVEMENT_DUPLICATE_AUDIT_SQL = """
SELECT part_id, process_date, movement_id, count(*) AS n_rows, count(DISTINCT usage) AS n_usage_values,
       min(usage) AS min_usage, max(usage) AS max_usage, avg(usage) AS avg_usage
FROM movements GROUP BY part_id, process_date, movement_id HAVING count(*) > 1
"""

STORED_FORECAST_DUPLICATES_SQL = """
SELECT part_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_forecasts s2 WHERE s2.part_id = s.part_id)) AS n_distinct_rows,
       min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at
FROM stored_forecasts s GROUP BY part_id HAVING count(*) > 1
"""

STORED_FORECAST_MONOTONICITY_SQL = """
SELECT part_id, issued_at, baseline_30d, baseline_60d, baseline_90d,
       CASE WHEN baseline_30d IS NULL OR baseline_60d IS NULL OR baseline_90d IS NULL THEN 'null_value'
            ELSE 'not_cumulative' END AS problem
FROM stored_forecasts
WHERE baseline_30d IS NULL OR baseline_60d IS NULL OR baseline_90d IS NULL
   OR baseline_30d > baseline_60d OR baseline_60d > baseline_90d
"""

PART_TYPE_CONFLICTS_SQL = """
WITH per_type AS (
    SELECT part_id, part_type, count(*) AS n FROM movements GROUP BY part_id, part_type
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY part_id ORDER BY n DESC, part_type) AS rn
    FROM per_type WHERE part_type IS NOT NULL
)
SELECT r.part_id, count(*) AS n_types,
       max(part_type) FILTER (WHERE rn = 1) AS main_type,
       CAST(coalesce(sum(n) FILTER (WHERE rn > 1), 0) AS BIGINT) AS n_other_rows,
       CAST(coalesce((SELECT sum(n) FROM per_type p WHERE p.part_id = r.part_id AND p.part_type IS NULL), 0) AS BIGINT) AS n_null_type_rows
FROM ranked r GROUP BY r.part_id HAVING count(*) >= 2
"""

LEDGER_PROFILE_SQL = """
SELECT part_type, count(*) AS n_rows, count(DISTINCT part_id) AS n_parts,
       count(*) FILTER (WHERE movement_id IS NULL) AS n_null_movement_id,
       count(*) FILTER (WHERE usage IS NULL) AS n_null_usage,
       count(*) FILTER (WHERE usage < 0) AS n_negative_usage,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movements m2 WHERE m2.part_type IS NOT DISTINCT FROM m.part_type)) AS n_repeat_rows,
       min(process_date) AS min_date, max(process_date) AS max_date
FROM movements m GROUP BY part_type
"""

LATE_POSTING_REPORT_SQL = f"""
WITH {CONFIG_1},
rows AS (
    SELECT CAST(date_trunc('month', process_date) AS DATE) AS month,
           (DATE '1970-01-01' + CAST(floor(epoch_us(posted_at) / 86400000000) AS INTEGER)) - process_date AS delay,
           process_date <= cfg.date_end AND epoch_us(posted_at) >= epoch_us(CAST(cfg.date_end + 1 AS TIMESTAMP)) AS after_cutoff
    FROM movements, cfg
)
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE delay >= 1) AS n_late,
       CAST(max(delay) AS INTEGER) AS max_delay_days, count(*) FILTER (WHERE after_cutoff) AS n_late_after_cutoff
FROM rows GROUP BY month
"""

CONFIG_VALIDATION_SQL = """
SELECT config_id, CAST(date_end - date_min + 1 AS INTEGER) AS history_days,
       CAST(date_pred - date_end AS INTEGER) AS holdout_days,
       NOT (date_min > date_end OR date_pred - date_end < 90) AS valid,
       CASE WHEN date_min > date_end THEN 'history_reversed'
            WHEN date_pred - date_end < 90 THEN 'holdout_short' END AS reason
FROM backtest_configs
"""

MOVING_AVERAGE_FORECAST_SQL = f"""
WITH {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {DENSE_STEPS},
level AS (
    SELECT d.part_id, avg(consumption) AS level FROM dense d, cfg
    WHERE d.process_date > cfg.date_end - 28 GROUP BY d.part_id
)
SELECT part_id, CAST(s.step AS INTEGER) AS step, level AS forecast
FROM level CROSS JOIN (SELECT unnest(range(1, 91)) AS step) s
"""

# Exponential smoothing by its recursion, one day at a time.
EXPONENTIAL_SMOOTHING_FORECAST_SQL = f"""
WITH RECURSIVE {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {DENSE_STEPS},
numbered AS (
    SELECT part_id, consumption AS y, row_number() OVER (PARTITION BY part_id ORDER BY process_date) AS t FROM dense
),
smooth(part_id, t, level) AS (
    SELECT part_id, t, y FROM numbered WHERE t = 1
    UNION ALL
    SELECT n.part_id, n.t, 0.2 * n.y + 0.8 * s.level
    FROM smooth s JOIN numbered n ON n.part_id = s.part_id AND n.t = s.t + 1
)
SELECT part_id, CAST(st.step AS INTEGER) AS step, level AS forecast
FROM smooth CROSS JOIN (SELECT unnest(range(1, 91)) AS step) st
WHERE t = (SELECT max(t) FROM numbered)
"""

# Croston's method by its recursion over each part's demand days.
CROSTON_FORECAST_SQL = f"""
WITH RECURSIVE {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS},
demand AS (
    SELECT h.part_id, h.consumption AS y, CAST(h.process_date - cfg.date_min + 1 AS INTEGER) AS t,
           row_number() OVER (PARTITION BY h.part_id ORDER BY h.process_date) AS j
    FROM history h, cfg WHERE h.consumption > 0
),
cro(part_id, j, t, z, p) AS (
    SELECT part_id, j, t, y, CAST(t AS DOUBLE) FROM demand WHERE j = 1
    UNION ALL
    SELECT d.part_id, d.j, d.t, c.z + 0.1 * (d.y - c.z), c.p + 0.1 * ((d.t - c.t) - c.p)
    FROM cro c JOIN demand d ON d.part_id = c.part_id AND d.j = c.j + 1
),
final AS (
    SELECT c.part_id, c.z / c.p AS level FROM cro c
    JOIN (SELECT part_id, max(j) AS k FROM demand GROUP BY part_id) m ON m.part_id = c.part_id AND m.k = c.j
)
SELECT p.part_id, CAST(s.step AS INTEGER) AS step, coalesce(f.level, 0.0) AS forecast
FROM (SELECT DISTINCT part_id FROM history) p
LEFT JOIN final f USING (part_id)
CROSS JOIN (SELECT unnest(range(1, 91)) AS step) s
"""

# Smoothing-weight search: every weight 0.05..0.95 run day by day, smallest
# one-step-ahead squared error wins, near-ties to the smaller weight.
SMOOTHING_PARAMETER_SEARCH_SQL = f"""
WITH RECURSIVE {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {DENSE_STEPS},
numbered AS (
    SELECT part_id, consumption AS y, row_number() OVER (PARTITION BY part_id ORDER BY process_date) AS t FROM dense
),
alphas AS (SELECT CAST(a AS DOUBLE) / 100 AS alpha FROM range(5, 100, 5) r(a)),
ses(part_id, alpha, t, level, sse) AS (
    SELECT n.part_id, a.alpha, n.t, n.y, CAST(0 AS DOUBLE) FROM numbered n, alphas a WHERE n.t = 1
    UNION ALL
    SELECT n.part_id, s.alpha, n.t, s.alpha * n.y + (1 - s.alpha) * s.level, s.sse + (n.y - s.level) ^ 2
    FROM ses s JOIN numbered n ON n.part_id = s.part_id AND n.t = s.t + 1
),
final AS (SELECT * FROM ses WHERE t = (SELECT max(t) FROM numbered)),
best AS (SELECT part_id, min(sse) AS m FROM final GROUP BY part_id),
near_best AS (
    SELECT f.*, row_number() OVER (PARTITION BY f.part_id ORDER BY f.alpha) AS rn
    FROM final f JOIN best b USING (part_id) WHERE f.sse <= b.m + abs(b.m) * 1e-9
)
SELECT part_id, alpha, sse, level AS forecast FROM near_best WHERE rn = 1
"""

SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {DENSE_STEPS}
SELECT d.part_id, CAST(d.process_date - (cfg.date_end - 90) AS INTEGER) AS step, d.consumption AS forecast
FROM dense d, cfg WHERE d.process_date > cfg.date_end - 90
"""

DEMAND_CLASSIFICATION_SQL = f"""
WITH {CONFIG_1}, {COHORT_STEPS}, {HISTORY_STEPS}, {DENSE_STEPS},
stats AS (
    SELECT part_id, count(*) FILTER (WHERE consumption > 0) AS n,
           avg(consumption) FILTER (WHERE consumption > 0) AS mean_size,
           var_pop(consumption) FILTER (WHERE consumption > 0) AS var_size,
           count(*) AS n_days
    FROM dense GROUP BY part_id
),
classified AS (
    SELECT part_id, n AS n_demand_days,
           CASE WHEN n > 0 THEN n_days / n END AS adi,
           CASE WHEN n > 0 THEN var_size / (mean_size * mean_size) END AS cv2
    FROM stats
)
SELECT *, CASE WHEN n_demand_days = 0 THEN 'no_demand'
               WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth'
               WHEN adi < 1.32 THEN 'erratic'
               WHEN cv2 < 0.49 THEN 'intermittent'
               ELSE 'lumpy' END AS category
FROM classified
"""

SUBMISSION_LEADERBOARD_SQL = f"""
WITH {CONFIG_1},
holdout_mov AS (
    SELECT part_id, process_date, movement_id, avg(usage) AS u FROM movements, cfg
    WHERE process_date > cfg.date_end AND process_date <= cfg.date_pred
    GROUP BY part_id, process_date, movement_id
),
holdout AS (SELECT part_id, process_date, coalesce(sum(u), 0.0) AS consumption FROM holdout_mov GROUP BY ALL),
actuals AS (
    SELECT h.part_id,
           coalesce(sum(consumption) FILTER (WHERE process_date <= cfg.date_end + 30), 0.0) AS actual_30d,
           coalesce(sum(consumption) FILTER (WHERE process_date <= cfg.date_end + 60), 0.0) AS actual_60d,
           coalesce(sum(consumption) FILTER (WHERE process_date <= cfg.date_end + 90), 0.0) AS actual_90d
    FROM holdout h, cfg GROUP BY h.part_id
),
usable AS (
    SELECT s.*, row_number() OVER (PARTITION BY model, part_id ORDER BY submitted_at DESC, submission_id DESC) AS rn
    FROM submissions s, cfg
    WHERE s.cutoff = cfg.date_end AND daily IS NOT NULL AND len(daily) = 90 AND list_count(daily) = 90
),
totals AS (
    SELECT model, part_id,
           CAST(round_even(list_sum(daily[1:30]), 0) AS BIGINT) AS forecast_30d,
           CAST(round_even(list_sum(daily[1:60]), 0) AS BIGINT) AS forecast_60d,
           CAST(round_even(list_sum(daily[1:90]), 0) AS BIGINT) AS forecast_90d
    FROM usable WHERE rn = 1
    UNION ALL
    SELECT 'baseline', part_id, baseline_30d, baseline_60d, baseline_90d FROM ({LATEST_BASELINE_FORECASTS_SQL})
),
scored AS (
    SELECT t.model, a.*, t.forecast_30d, t.forecast_60d, t.forecast_90d,
           avg(actual_30d) OVER (PARTITION BY t.model) AS m_30,
           avg(actual_60d) OVER (PARTITION BY t.model) AS m_60,
           avg(actual_90d) OVER (PARTITION BY t.model) AS m_90
    FROM totals t JOIN actuals a USING (part_id)
    WHERE t.forecast_30d IS NOT NULL AND t.forecast_60d IS NOT NULL AND t.forecast_90d IS NOT NULL
),
per_model AS (
    SELECT model, count(*) AS n_parts,
           {", ".join(f'''CASE WHEN count(*) < 2 THEN NULL
                 WHEN min(actual_{h}d) = max(actual_{h}d) THEN CASE WHEN sum((actual_{h}d - forecast_{h}d) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
                 ELSE 1 - sum((actual_{h}d - forecast_{h}d) ^ 2) / sum((actual_{h}d - m_{h}) ^ 2) END AS r2_{h}d''' for h in (30, 60, 90))}
    FROM scored GROUP BY model
),
models AS (SELECT DISTINCT model FROM submissions UNION SELECT 'baseline'),
board AS (
    SELECT m.model, coalesce(p.n_parts, 0) AS n_parts, p.r2_30d, p.r2_60d, p.r2_90d,
           (p.r2_30d + p.r2_60d + p.r2_90d) / 3 AS r2
    FROM models m LEFT JOIN per_model p USING (model)
)
SELECT *, CASE WHEN r2 IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM board b2 WHERE b2.r2 > b.r2) AS INTEGER) END AS rank
FROM board b
"""

def _r2_case(h: int) -> str:
    return f"""CASE WHEN count(*) < 2 THEN NULL
             WHEN min(actual_{h}d) = max(actual_{h}d) THEN CASE WHEN sum((actual_{h}d - forecast_{h}d) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
             ELSE 1 - sum((actual_{h}d - forecast_{h}d) ^ 2) / sum((actual_{h}d - m_{h}) ^ 2) END"""


# Five models and the stored baseline on the standard cohort, rows with a NULL
# left out, ranked by mean R².
MODEL_TOURNAMENT_SQL = f"""
WITH RECURSIVE {BACKTEST_STEPS}, {DENSE_STEPS},
steps AS (SELECT CAST(unnest(range(1, 91)) AS INTEGER) AS step),
numbered AS (
    SELECT part_id, process_date, consumption AS y, row_number() OVER (PARTITION BY part_id ORDER BY process_date) AS t
    FROM dense
),
ses(part_id, t, level) AS (
    SELECT part_id, t, y FROM numbered WHERE t = 1
    UNION ALL
    SELECT n.part_id, n.t, 0.2 * n.y + 0.8 * s.level FROM ses s JOIN numbered n ON n.part_id = s.part_id AND n.t = s.t + 1
),
demand AS (
    SELECT part_id, y, t, row_number() OVER (PARTITION BY part_id ORDER BY t) AS j FROM numbered WHERE y > 0
),
cro(part_id, j, t, z, p) AS (
    SELECT part_id, j, t, y, CAST(t AS DOUBLE) FROM demand WHERE j = 1
    UNION ALL
    SELECT d.part_id, d.j, d.t, c.z + 0.1 * (d.y - c.z), c.p + 0.1 * ((d.t - c.t) - c.p)
    FROM cro c JOIN demand d ON d.part_id = c.part_id AND d.j = c.j + 1
),
levels AS (
    SELECT 'moving_average' AS model, d.part_id, avg(d.consumption) AS level FROM dense d, cfg
    WHERE d.process_date > cfg.date_end - 28 GROUP BY d.part_id
    UNION ALL
    SELECT 'exp_smoothing', part_id, level FROM ses WHERE t = (SELECT max(t) FROM numbered)
    UNION ALL
    SELECT 'croston', p.part_id, coalesce(c.z / c.p, 0.0)
    FROM (SELECT DISTINCT part_id FROM dense) p
    LEFT JOIN (SELECT part_id, max(j) AS k FROM demand GROUP BY part_id) m USING (part_id)
    LEFT JOIN cro c ON c.part_id = p.part_id AND c.j = m.k
),
daily AS (
    SELECT 'random' AS model, part_id, step, forecast FROM candidate_daily
    UNION ALL
    SELECT 'seasonal_naive', d.part_id, CAST(d.process_date - (cfg.date_end - 90) AS INTEGER), d.consumption
    FROM dense d, cfg WHERE d.process_date > cfg.date_end - 90
    UNION ALL
    SELECT l.model, l.part_id, s.step, l.level FROM levels l CROSS JOIN steps s
),
totals AS (
    SELECT model, part_id,
           CAST(round_even(sum(forecast) FILTER (WHERE step <= 30), 0) AS DOUBLE) AS forecast_30d,
           CAST(round_even(sum(forecast) FILTER (WHERE step <= 60), 0) AS DOUBLE) AS forecast_60d,
           CAST(round_even(sum(forecast) FILTER (WHERE step <= 90), 0) AS DOUBLE) AS forecast_90d
    FROM daily GROUP BY model, part_id
    UNION ALL
    SELECT 'baseline', part_id, baseline_30d, baseline_60d, baseline_90d FROM baseline
),
scored AS (
    SELECT t.model, a.actual_30d, a.actual_60d, a.actual_90d, t.forecast_30d, t.forecast_60d, t.forecast_90d,
           avg(a.actual_30d) OVER (PARTITION BY t.model) AS m_30,
           avg(a.actual_60d) OVER (PARTITION BY t.model) AS m_60,
           avg(a.actual_90d) OVER (PARTITION BY t.model) AS m_90
    FROM totals t JOIN actuals a USING (part_id)
    WHERE t.forecast_30d IS NOT NULL AND t.forecast_60d IS NOT NULL AND t.forecast_90d IS NOT NULL
),
per_model AS (
    SELECT model, count(*) AS n_parts, {_r2_case(30)} AS r2_30d, {_r2_case(60)} AS r2_60d, {_r2_case(90)} AS r2_90d
    FROM scored GROUP BY model
),
models AS (
    SELECT unnest(['random', 'seasonal_naive', 'moving_average', 'exp_smoothing', 'croston', 'baseline']) AS model
),
board AS (
    SELECT m.model, coalesce(p.n_parts, 0) AS n_parts, p.r2_30d, p.r2_60d, p.r2_90d,
           (p.r2_30d + p.r2_60d + p.r2_90d) / 3 AS r2
    FROM models m LEFT JOIN per_model p USING (model)
)
SELECT *, CASE WHEN r2 IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM board b2 WHERE b2.r2 > b.r2) AS INTEGER) END AS rank
FROM board b
"""

# Every valid config at once: the steps of one backtest keyed by config_id,
# rows with a NULL value left out of the scores.
ROLLING_ORIGIN_BACKTEST_SQL = f"""
WITH cfg AS (
    SELECT * FROM backtest_configs WHERE date_min <= date_end AND date_pred - date_end >= 90
),
counts AS (
    SELECT cfg.config_id, m.part_id, count(*) AS n_movements
    FROM movements m JOIN cfg ON (cfg.part_type IS NULL OR m.part_type = cfg.part_type)
    WHERE m.movement_id IS NOT NULL AND m.usage IS NOT NULL
    GROUP BY cfg.config_id, m.part_id
),
ranked AS (
    SELECT c.config_id, c.part_id,
           row_number() OVER (
               PARTITION BY c.config_id
               ORDER BY CASE WHEN list_contains(cfg.pinned, c.part_id) THEN 0 ELSE 1 END,
                        md5(CAST(cfg.seed AS VARCHAR) || ':' || c.part_id), c.part_id) AS rn
    FROM counts c JOIN cfg USING (config_id) WHERE c.n_movements >= cfg.min_movements
),
cohort AS (
    SELECT r.config_id, r.part_id FROM ranked r JOIN cfg USING (config_id)
    WHERE cfg.num_records IS NULL OR r.rn <= cfg.num_records
),
per_mov AS (SELECT part_id, process_date, movement_id, avg(usage) AS u FROM movements GROUP BY ALL),
daily AS (SELECT part_id, process_date, coalesce(sum(u), 0.0) AS consumption FROM per_mov GROUP BY ALL),
history AS (
    SELECT co.config_id, d.part_id FROM cohort co JOIN daily d USING (part_id) JOIN cfg USING (config_id)
    WHERE d.process_date BETWEEN cfg.date_min AND cfg.date_end
),
actuals AS (
    SELECT co.config_id, d.part_id,
           coalesce(sum(d.consumption) FILTER (WHERE d.process_date <= cfg.date_end + 30), 0.0) AS actual_30d,
           coalesce(sum(d.consumption) FILTER (WHERE d.process_date <= cfg.date_end + 60), 0.0) AS actual_60d,
           coalesce(sum(d.consumption) FILTER (WHERE d.process_date <= cfg.date_end + 90), 0.0) AS actual_90d
    FROM cohort co JOIN daily d USING (part_id) JOIN cfg USING (config_id)
    WHERE d.process_date > cfg.date_end AND d.process_date <= cfg.date_pred
    GROUP BY co.config_id, d.part_id
),
baseline AS (
    SELECT co.config_id, s.part_id, s.baseline_30d AS forecast_30d, s.baseline_60d AS forecast_60d,
           s.baseline_90d AS forecast_90d
    FROM cohort co JOIN stored_forecasts s USING (part_id)
),
candidate_daily AS (
    SELECT p.config_id, p.part_id, s.step,
           CAST(CAST(('0x' || substr(md5(CAST(cfg.seed AS VARCHAR) || ':' || p.part_id || ':' || CAST(s.step AS VARCHAR)), 1, 8)) AS UBIGINT) % 6 AS DOUBLE) AS forecast
    FROM (SELECT DISTINCT config_id, part_id FROM history) p JOIN cfg USING (config_id)
    CROSS JOIN (SELECT unnest(range(1, 91)) AS step) s
),
candidate AS (
    SELECT config_id, part_id,
           CAST(round_even(sum(forecast) FILTER (WHERE step <= 30), 0) AS DOUBLE) AS forecast_30d,
           CAST(round_even(sum(forecast) FILTER (WHERE step <= 60), 0) AS DOUBLE) AS forecast_60d,
           CAST(round_even(sum(forecast) FILTER (WHERE step <= 90), 0) AS DOUBLE) AS forecast_90d
    FROM candidate_daily GROUP BY config_id, part_id
),
scored AS (
    SELECT a.config_id, 'baseline' AS model, a.actual_30d, a.actual_60d, a.actual_90d,
           b.forecast_30d, b.forecast_60d, b.forecast_90d
    FROM actuals a JOIN baseline b USING (config_id, part_id)
    UNION ALL
    SELECT a.config_id, 'candidate', a.actual_30d, a.actual_60d, a.actual_90d,
           c.forecast_30d, c.forecast_60d, c.forecast_90d
    FROM actuals a JOIN candidate c USING (config_id, part_id)
),
kept AS (
    SELECT *, avg(actual_30d) OVER w AS m_30, avg(actual_60d) OVER w AS m_60, avg(actual_90d) OVER w AS m_90
    FROM scored
    WHERE actual_30d IS NOT NULL AND actual_60d IS NOT NULL AND actual_90d IS NOT NULL
      AND forecast_30d IS NOT NULL AND forecast_60d IS NOT NULL AND forecast_90d IS NOT NULL
    WINDOW w AS (PARTITION BY config_id, model)
),
per_model AS (
    SELECT config_id, model, count(*) AS n_parts,
           {_r2_case(30)} AS r2_30d, {_r2_case(60)} AS r2_60d, {_r2_case(90)} AS r2_90d
    FROM kept GROUP BY config_id, model
),
names AS (SELECT config_id, unnest(['baseline', 'candidate']) AS model FROM cfg),
board AS (
    SELECT n.config_id, n.model, coalesce(p.n_parts, 0) AS n_parts, p.r2_30d, p.r2_60d, p.r2_90d,
           (p.r2_30d + p.r2_60d + p.r2_90d) / 3 AS r2
    FROM names n LEFT JOIN per_model p USING (config_id, model)
),
verdict AS (
    SELECT config_id, max(r2) FILTER (WHERE model = 'baseline') AS b, max(r2) FILTER (WHERE model = 'candidate') AS c
    FROM board GROUP BY config_id
)
SELECT board.*, CASE WHEN v.b > v.c THEN 'baseline' ELSE 'candidate' END AS winner
FROM board JOIN verdict v USING (config_id)
"""

STORED_FORECAST_TIMING_SQL = f"""
WITH {CONFIG_1}
SELECT s.part_id, s.issued_at,
       CAST((DATE '1970-01-01' + CAST(floor(epoch_us(s.issued_at) / 86400000000) AS INTEGER)) - cfg.date_end AS INTEGER) AS days_from_cutoff,
       epoch_us(s.issued_at) >= epoch_us(CAST(cfg.date_end + 1 AS TIMESTAMP)) AS issued_after_cutoff
FROM stored_forecasts s, cfg
"""

QUERY_SQL: dict[str, str] = {
    "select_parts": SELECT_PARTS_SQL,
    "select_parts_script_variant": SELECT_PARTS_SCRIPT_VARIANT_SQL,
    "cohort_audit": COHORT_AUDIT_SQL,
    "daily_history": DAILY_HISTORY_SQL,
    "daily_holdout": DAILY_HOLDOUT_SQL,
    "as_of_history": AS_OF_HISTORY_SQL,
    "fill_daily_gaps": FILL_DAILY_GAPS_SQL,
    "fill_gaps_for_cohort": FILL_GAPS_FOR_COHORT_SQL,
    "horizon_actuals": HORIZON_ACTUALS_SQL,
    "horizon_actuals_with_zeros": HORIZON_ACTUALS_WITH_ZEROS_SQL,
    "baseline_forecasts": BASELINE_FORECASTS_SQL,
    "latest_baseline_forecasts": LATEST_BASELINE_FORECASTS_SQL,
    "random_forecast": RANDOM_FORECAST_SQL,
    "candidate_horizons": CANDIDATE_HORIZONS_SQL,
    "horizon_forecasts": HORIZON_FORECASTS_SQL,
    "submission_validation": SUBMISSION_VALIDATION_SQL,
    "compare_forecasts": COMPARE_FORECASTS_SQL,
    "score_r2": SCORE_R2_SQL,
    "score_common_parts": SCORE_COMMON_PARTS_SQL,
    "pick_winner": PICK_WINNER_SQL,
    "backtest": BACKTEST_SQL,
    "forecast_errors": FORECAST_ERRORS_SQL,
    "part_level_winner": PART_LEVEL_WINNER_SQL,
    "forecast_bias": FORECAST_BIAS_SQL,
    "scoring_coverage": SCORING_COVERAGE_SQL,
    "movement_duplicate_audit": MOVEMENT_DUPLICATE_AUDIT_SQL,
    "stored_forecast_duplicates": STORED_FORECAST_DUPLICATES_SQL,
    "stored_forecast_monotonicity": STORED_FORECAST_MONOTONICITY_SQL,
    "part_type_conflicts": PART_TYPE_CONFLICTS_SQL,
    "ledger_profile": LEDGER_PROFILE_SQL,
    "late_posting_report": LATE_POSTING_REPORT_SQL,
    "config_validation": CONFIG_VALIDATION_SQL,
    "moving_average_forecast": MOVING_AVERAGE_FORECAST_SQL,
    "exponential_smoothing_forecast": EXPONENTIAL_SMOOTHING_FORECAST_SQL,
    "forecast_per_part": SEASONAL_NAIVE_FORECAST_SQL,
    "croston_forecast": CROSTON_FORECAST_SQL,
    "smoothing_parameter_search": SMOOTHING_PARAMETER_SEARCH_SQL,
    "model_tournament": MODEL_TOURNAMENT_SQL,
    "rolling_origin_backtest": ROLLING_ORIGIN_BACKTEST_SQL,
    "stored_forecast_timing": STORED_FORECAST_TIMING_SQL,
    "demand_classification": DEMAND_CLASSIFICATION_SQL,
    "submission_leaderboard": SUBMISSION_LEADERBOARD_SQL,
}
"""Job name to the SQL statement of its result."""
