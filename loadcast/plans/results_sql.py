"""Reference SQL (DuckDB dialect) for the backtest and results jobs, used to test them."""

from loadcast.functions.names import BASELINES, LABELS, MIXER_ALIASES, MODEL_ORDER
from loadcast.operators.runs import PRESETS
from loadcast.plans.usage_sql import split_cte, windows_cte

_folded = "replace(lower({m}), '-', '_')"
_aliases = ", ".join(f"'{a}'" for a in MIXER_ALIASES)


def canonical(m: str) -> str:
    f = _folded.format(m=m)
    return f"CASE WHEN {f} IN ({_aliases}) THEN 'patch_channel_mixer' ELSE {f} END"


def _in(c: str, names: list[str]) -> str:
    return f"coalesce({c} IN ({', '.join(repr(n) for n in names)}), false)"


def _rank(c: str) -> str:
    return "CASE " + " ".join(f"WHEN {c} = '{m}' THEN {i + 1}" for i, m in enumerate(MODEL_ORDER)) + f" ELSE {len(MODEL_ORDER) + 1} END"


_label = "CASE " + " ".join(f"WHEN canonical = '{k}' THEN '{v}'" for k, v in LABELS.items()) + " ELSE canonical END"

LABEL_MODELS = (
    f"SELECT model, canonical, {_in('canonical', BASELINES)} AS is_baseline, {_in('canonical', MODEL_ORDER)} AS known, "
    f"{_label} AS label FROM (SELECT DISTINCT model, {canonical('model')} AS canonical FROM run_metrics)"
)

FORECAST_ERRORS = (
    "SELECT run_id, avg((prediction - ground_truth) ^ 2) AS mse, avg(abs(prediction - ground_truth)) AS mae, "
    "count(prediction - ground_truth) AS cells FROM forecast_rows GROUP BY run_id"
)

VALIDATION_LOSS = (
    "WITH w AS (SELECT run_id, sample_index, avg((prediction - ground_truth) ^ 2) AS err FROM forecast_rows GROUP BY run_id, sample_index)"
    ", r AS (SELECT *, (dense_rank() OVER (PARTITION BY run_id ORDER BY sample_index) - 1) // 32 AS batch FROM w)"
    ", b AS (SELECT run_id, batch, avg(err) AS loss FROM r GROUP BY run_id, batch)"
    " SELECT run_id, CAST(count(*) AS INTEGER) AS batches, avg(loss) AS loss FROM b GROUP BY run_id"
)

BEST_EPOCH = (
    "WITH RECURSIVE e AS (SELECT run_id, epoch, first(val_loss) AS val_loss FROM epoch_losses GROUP BY run_id, epoch)"
    ", o AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k FROM e)"
    ", s AS (SELECT run_id, 0 AS k, CAST('inf' AS DOUBLE) AS best, 0 AS best_epoch, 0 AS misses, false AS stopped, 0 AS last FROM o GROUP BY run_id"
    " UNION ALL SELECT s.run_id, s.k + 1, "
    "CASE WHEN o.val_loss < s.best - 1e-5 THEN o.val_loss ELSE s.best END, "
    "CASE WHEN o.val_loss < s.best - 1e-5 THEN o.epoch ELSE s.best_epoch END, "
    "CASE WHEN o.val_loss < s.best - 1e-5 THEN 0 ELSE s.misses + 1 END, "
    "(CASE WHEN o.val_loss < s.best - 1e-5 THEN 0 ELSE s.misses + 1 END) >= 4, o.epoch "
    "FROM s JOIN o ON o.run_id = s.run_id AND o.k = s.k + 1 WHERE NOT s.stopped)"
    " SELECT run_id, CAST(best_epoch AS INTEGER) AS best_epoch, CASE WHEN best < 'inf' THEN best END AS best_val_loss, "
    "CAST(last AS INTEGER) AS epochs_run FROM s QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY k DESC) = 1"
)

RUNS_CTE = f"runs AS (SELECT * REPLACE ({canonical('model')} AS model) FROM run_metrics)"

SUMMARY_CTE = (
    RUNS_CTE + ", summary AS (SELECT meter_id, model, horizon, count(*) AS runs, avg(mse) AS mse_mean, stddev_samp(mse) AS mse_std, "
    "avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std, avg(best_epoch) AS best_epoch_mean, avg(seconds) AS seconds_mean "
    "FROM runs GROUP BY meter_id, model, horizon)"
)

METRIC_SUMMARY = "WITH " + SUMMARY_CTE + " SELECT * FROM summary"

ORDER_REPORT = (
    "WITH " + SUMMARY_CTE + " SELECT row_number() OVER (ORDER BY meter_id, horizon, " + _rank("model")
    + ", model) AS position, meter_id, horizon, model, mse_mean, mae_mean FROM summary"
)

METRIC_PIVOT = (
    "WITH " + SUMMARY_CTE + ", cells AS ("
    + " UNION ALL ".join(
        f"SELECT meter_id, horizon, model, '{m}' AS metric, '{s}' AS stat, {m}_{s} AS value FROM summary"
        for m in ("mse", "mae") for s in ("mean", "std")
    )
    + ") SELECT meter_id, horizon, metric, stat, "
    + ", ".join(f"max(CASE WHEN model = '{m}' THEN value END) AS {m}" for m in MODEL_ORDER)
    + " FROM cells WHERE model IN (" + ", ".join(f"'{m}'" for m in MODEL_ORDER) + ") GROUP BY meter_id, horizon, metric, stat"
)

SAMPLE_CTE = (
    RUNS_CTE + ", sample AS (SELECT f.run_id, r.meter_id, r.model, r.horizon, f.step, f.forecast_date, f.ground_truth, f.prediction "
    "FROM forecast_rows f JOIN runs r ON r.run_id = f.run_id WHERE f.sample_index = 0)"
)

SELECT_FORECAST_SAMPLE = "WITH " + SAMPLE_CTE + " SELECT * FROM sample"

CURVE_CTE = (
    SAMPLE_CTE + ", curve AS (SELECT meter_id, horizon, model, forecast_date, avg(prediction) AS prediction_mean, "
    "avg(ground_truth) AS truth_mean FROM sample GROUP BY meter_id, horizon, model, forecast_date)"
    ", truth AS (SELECT meter_id, horizon, forecast_date, avg(truth_mean) AS truth FROM curve GROUP BY meter_id, horizon, forecast_date)"
)

MEAN_FORECAST_CURVE = "WITH " + CURVE_CTE + " SELECT * FROM curve"

TRUTH_CURVE = "WITH " + CURVE_CTE + " SELECT * FROM truth"

REPORT_TABLES = (
    "WITH " + CURVE_CTE + " SELECT c.meter_id, c.horizon, c.model, "
    + _label.replace("canonical", "c.model") + " AS label, c.forecast_date, c.prediction_mean, c.truth_mean, t.truth "
    "FROM curve c JOIN truth t ON t.meter_id = c.meter_id AND t.horizon = c.horizon AND t.forecast_date = c.forecast_date"
)

WRITE_RESULTS = (
    "WITH " + RUNS_CTE + " SELECT f.run_id, r.model, r.horizon, r.seed, f.sample_index, f.step, f.forecast_date, f.ground_truth, "
    "f.prediction FROM forecast_rows f JOIN runs r ON r.run_id = f.run_id"
)

READ_RESULTS = "SELECT * FROM (" + WRITE_RESULTS + ") WHERE horizon = 90"


def _preset_case(i: int) -> str:
    return "CASE preset " + " ".join(f"WHEN '{p}' THEN {v[i]}" for p, v in PRESETS.items()) + " END"


RUN_GRID = (
    f"WITH r AS (SELECT *, {canonical('model')} AS canon FROM run_requests)"
    f" SELECT request_id, canon AS model, {_in('canon', BASELINES)} AS is_baseline, horizon, seed, preset, "
    f"CAST({_preset_case(0)} AS INTEGER) AS epochs, CAST({_preset_case(1)} AS INTEGER) AS d_model, "
    f"CAST({_preset_case(2)} AS INTEGER) AS layers, 4 AS heads, CAST({_preset_case(3)} AS DOUBLE) AS dropout, "
    f"CAST({_preset_case(4)} AS DOUBLE) AS learning_rate, CAST({_preset_case(5)} AS INTEGER) AS patience, "
    "CASE WHEN horizon >= 365 THEN 16 ELSE 32 END AS batch_size FROM r "
    f"WHERE {_in('canon', MODEL_ORDER)} AND preset IN ({', '.join(repr(p) for p in PRESETS)}) "
    "AND horizon BETWEEN 1 AND 365 AND seed IS NOT NULL"
)


def _naive_steps(h: int) -> str:
    return (
        windows_cte("in_test", h, name=f"w{h}")
        + f", s{h} AS (SELECT meter_id, sample_index, y, h, unnest(generate_series(1, {h})) AS step FROM w{h})"
        + f", p{h} AS (SELECT meter_id, {h} AS horizon, sample_index, step, y[step] AS truth, "
        "unnest(['last_value', 'moving_average', 'weekly_seasonal_naive']) AS model, "
        "unnest([h[-1], list_avg(h), h[len(h) - 7 + 1 + ((step - 1) % 7)]]) AS prediction "
        f"FROM s{h})"
    )


BACKTEST_NAIVE_CTE = (
    split_cte() + ", " + _naive_steps(90) + ", " + _naive_steps(365)
    + ", preds AS (SELECT * FROM p90 UNION ALL SELECT * FROM p365)"
    + ", naive AS (SELECT meter_id, model, horizon, 0 AS seed, CAST(count(*) FILTER (WHERE step = 1) AS INTEGER) AS windows, "
    "avg((prediction - truth) ^ 2) AS mse, avg(abs(prediction - truth)) AS mae, count(prediction - truth) AS cells "
    "FROM preds GROUP BY meter_id, model, horizon)"
)

BACKTEST_NAIVE = "WITH " + BACKTEST_NAIVE_CTE + " SELECT * FROM naive"

_LEARNED = ", ".join(f"'{m}'" for m in MODEL_ORDER if m not in BASELINES)

UNION_RUNS = (
    "WITH " + BACKTEST_NAIVE_CTE + ", " + RUNS_CTE
    + " SELECT meter_id, model, horizon, seed, mse, mae, CAST(NULL AS DOUBLE) AS best_val_loss, 0 AS best_epoch, 0 AS epochs_run, "
    "CAST(NULL AS DOUBLE) AS seconds, CAST(NULL AS VARCHAR) AS preset, '' AS checkpoint FROM naive"
    " UNION ALL SELECT meter_id, model, horizon, seed, mse, mae, best_val_loss, best_epoch, epochs_run, seconds, preset, checkpoint "
    f"FROM runs WHERE model IN ({_LEARNED})"
)

COMPARE_MODELS = (
    "WITH " + SUMMARY_CTE + ", known AS (SELECT * FROM summary WHERE model IN (" + ", ".join(f"'{m}'" for m in MODEL_ORDER) + "))"
    + ", skills AS (SELECT k.horizon, k.model, CASE WHEN r.mse_mean > 0 THEN 1 - k.mse_mean / r.mse_mean END AS skill, "
    + "k.mse_mean = min(k.mse_mean) OVER (PARTITION BY k.meter_id, k.horizon) AS best "
    + "FROM known k LEFT JOIN known r ON r.meter_id = k.meter_id AND r.horizon = k.horizon AND r.model = 'last_value')"
    + " SELECT horizon, model, count(*) AS meters, count(skill) AS compared, avg(skill) AS skill_mean, count(*) FILTER (best) AS wins FROM skills GROUP BY horizon, model"
)
