"""Experiment requests, the run grid and the combined run table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.names import LEARNED, canonical_model, is_baseline, is_known_model

LEARNED_MODELS = LEARNED

# Training settings per preset: epochs, model width, layers, dropout, learning rate, patience.
PRESETS = {
    "smoke": (1, 16, 1, 0.0, 1e-3, 1),
    "quick": (3, 24, 1, 0.05, 1e-3, 2),
    "course": (16, 48, 2, 0.1, 8e-4, 4),
    "full": (40, 64, 2, 0.1, 7e-4, 6),
}
HEADS = 4
WEIGHT_DECAY = 1e-4
MIN_DELTA = 1e-5
SETTING_NAMES = ["epochs", "d_model", "layers", "dropout", "learning_rate", "patience"]
SETTING_TYPES = ["int", "int", "int", "double", "double", "int"]


def preset_settings(preset) -> dict:
    """Columns of the preset's settings (null for an unknown preset)."""
    out = {}
    for i, (name, typ) in enumerate(zip(SETTING_NAMES, SETTING_TYPES)):
        expr = None
        for p, values in PRESETS.items():
            branch = F.lit(values[i]).cast(typ)
            expr = F.when(preset == p, branch) if expr is None else expr.when(preset == p, branch)
        out[name] = expr
    return out


def batch_size(horizon) -> "F.Column":
    """Mini-batch size: 16 for horizons of a year or more, else 32."""
    return F.when(horizon >= 365, F.lit(16)).otherwise(F.lit(32))


def check_requests(requests: DataFrame, max_horizon: int = 365) -> DataFrame:
    """Add canonical ``model`` and a ``reason`` that is null for accepted requests."""
    canon = canonical_model(F.col("model"))
    reason = (
        F.when(F.col("model").isNull() | ~is_known_model(canon), F.lit("unknown model"))
        .when(F.col("preset").isNull() | ~F.col("preset").isin(list(PRESETS)), F.lit("unknown preset"))
        .when(F.col("horizon").isNull() | (F.col("horizon") < 1) | (F.col("horizon") > max_horizon), F.lit(f"horizon outside 1..{max_horizon}"))
        .when(F.col("seed").isNull(), F.lit("missing seed"))
    )
    return requests.withColumns({"model_as_typed": F.col("model"), "model": canon, "reason": reason})


def run_grid(requests: DataFrame, max_horizon: int = 365) -> tuple[DataFrame, DataFrame]:
    """Accepted requests with canonical models and preset settings, and the rejected ones with a reason."""
    checked = check_requests(requests, max_horizon)
    accepted = checked.where(F.col("reason").isNull())
    grid = accepted.select(
        F.col("request_id").cast("bigint"),
        "model",
        is_baseline(F.col("model")).alias("is_baseline"),
        F.col("horizon").cast("int"),
        F.col("seed").cast("int"),
        "preset",
        *[c.alias(n) for n, c in preset_settings(F.col("preset")).items() if n in ("epochs", "d_model", "layers")],
        F.lit(HEADS).alias("heads"),
        *[c.alias(n) for n, c in preset_settings(F.col("preset")).items() if n not in ("epochs", "d_model", "layers")],
        batch_size(F.col("horizon")).alias("batch_size"),
    )
    grid = grid.select(
        "request_id", "model", "is_baseline", "horizon", "seed", "preset", "epochs", "d_model", "layers", "heads",
        "dropout", "learning_rate", "patience", "batch_size",
    )
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "request_id", F.col("model_as_typed").alias("model"), "horizon", "seed", "preset", "reason"
    )
    return grid, rejected


RUN_COLUMNS = [
    "model", "horizon", "seed", "mse", "mae", "best_val_loss", "best_epoch", "epochs_run", "seconds", "preset", "checkpoint",
]


def naive_run_defaults(naive: DataFrame) -> DataFrame:
    """Training fields of naive runs: no validation loss, zero epochs, no checkpoint or timing."""
    return naive.withColumns(
        {
            "best_val_loss": F.lit(None).cast("double"),
            "best_epoch": F.lit(0),
            "epochs_run": F.lit(0),
            "seconds": F.lit(None).cast("double"),
            "preset": F.lit(None).cast("string"),
            "checkpoint": F.lit(""),
        }
    )


def union_runs(naive: DataFrame, learned: DataFrame, keys: list[str]) -> DataFrame:
    """UNION ALL of naive and learned runs by column name; naive runs get training defaults."""
    cols = [*keys, *RUN_COLUMNS]
    a = naive_run_defaults(naive).select(*cols)
    b = learned.withColumn("model", canonical_model(F.col("model"))).select(*cols)
    return a.unionByName(b)
