"""Result and split tables: overwrite, read back typed, and commit with a manifest."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.sources.tables import read_table


def write_table(df: DataFrame, path: str, text: bool = False, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` (Parquet, or headed ';' text) and return it read back typed."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if text:
        writer.option("header", True).option("sep", ";").csv(path)
        reader = df.sparkSession.read.schema(df.schema).option("header", True).option("sep", ";")
        return reader.csv(path).select(*df.columns)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table_set(flagged: DataFrame, out: str, columns: list[str], text: bool = False) -> dict[str, DataFrame]:
    """Write the flagged table and its train and test parts as three overwritten tables.

    The full table is written once; the two parts are then cut from it as
    read back, so the pipeline that produced it runs only once.
    """
    full = write_table(flagged.select(*columns, "in_train", "in_test"), f"{out}/daily", text)
    train = write_table(full.where("in_train").select(*columns), f"{out}/train", text)
    test = write_table(full.where("in_test").select(*columns), f"{out}/test", text)
    return {"daily": full, "train": train, "test": test}


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def count_rows(spark: SparkSession, folders: list[str]) -> int:
    """Rows of several Parquet tables together."""
    return sum(spark.read.parquet(f).count() for f in folders)


def committed_version(spark: SparkSession, root: str, params: str, tables: list[str]) -> str | None:
    """The newest committed version under ``root`` written with exactly ``params``, if it is still whole.

    A version is whole while its ``tables`` can be read and have as many rows as when it was committed.
    """
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/_manifest")
        row = manifest.where(F.col("params") == params).orderBy(F.col("committed_at").desc()).select("version", "rows").first()
        if row is None or count_rows(spark, [f"{root}/{row['version']}/{t}" for t in tables]) != row["rows"]:
            return None
    except AnalysisException:
        return None
    return row["version"]


def new_version() -> str:
    return f"v-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, root: str, version: str, params: str, tables: list[str]) -> None:
    """Record a fully written version. Until this append commits, the version is never read."""
    rows = count_rows(spark, [f"{root}/{version}/{t}" for t in tables])
    row = [(version, params, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_manifest")


def source_state(spark: SparkSession, base: str, *tables: str) -> dict[str, str]:
    """What tells one state of the given tables from another: their files with sizes and times of change."""
    state = {"source": base.rstrip("/")}
    for name in tables:
        files = read_table(spark, base, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        found = files.agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"), F.bit_xor(F.xxhash64(*files.columns)).alias("hash")).first()
        state[name] = " ".join(str(x) for x in found)
    return state


def build(spark: SparkSession, root: str, params: dict, tables: list[str], write: Callable[[str], object]) -> str:
    """Have ``write`` fill a new version folder with ``tables``, commit it, and return it. Earlier versions stay, for results that read them."""
    version = new_version()
    write(f"{root}/{version}")
    commit_version(spark, root, version, json.dumps(params, sort_keys=True), tables)
    return f"{root}/{version}"


def build_once(spark: SparkSession, root: str, params: dict, tables: list[str], write: Callable[[str], object]) -> str:
    """The newest whole version made with the same ``params``, or else a new one, as ``build`` makes it."""
    version = committed_version(spark, root, json.dumps(params, sort_keys=True), tables)
    return build(spark, root, params, tables, write) if version is None else f"{root}/{version}"


PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("sample_index", T.IntegerType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("ground_truth", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("model", T.StringType()),
    ]
)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Overwrite the prediction table, one folder per horizon and model, days sorted in each file.

    The rows of one horizon and model are shared out over tasks by series and run.
    """
    series = [c for c in ("meter_id", "run_id") if c in predictions.columns]
    (
        predictions.repartition("horizon", "model", *series)
        .sortWithinPartitions("horizon", "model", *series, "sample_index", "step")
        .write.mode("overwrite")
        .partitionBy("horizon", "model")
        .parquet(path)
    )


def write_prediction_parts(parts: dict[tuple[int, str], DataFrame], path: str) -> DataFrame:
    """Overwrite the prediction table with one set of rows for each horizon and model, and read it back.

    Each set goes straight to its own folder, so predictions, which are many
    times as large as the series they come from, are neither shuffled nor sorted.
    """
    for (horizon, model), rows in parts.items():
        rows.drop("horizon", "model").write.mode("overwrite").parquet(f"{path}/horizon={horizon}/model={model}")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_predictions(spark: SparkSession, path: str, schema: T.StructType, horizon: int | None = None) -> DataFrame:
    """Read predictions with an explicit schema; a horizon filter prunes other horizons' folders."""
    df = spark.read.schema(schema).parquet(path)
    return df if horizon is None else df.where(F.col("horizon") == horizon)
