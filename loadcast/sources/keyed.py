"""A Parquet table keyed by series and day, merged batch by batch.

A merge writes new versions of the months its batch touches and then commits
them with one small file, which lists the version of every month. So a merge
takes effect as a whole or not at all: after a stop the table is as it was, and
the batch can be merged again. Merging a batch twice, in any order or split,
gives the same table. Earlier versions stay, for readers that still use them.
One writer at a time is expected.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.operators.daily import latest_versions
from loadcast.session import scratch_dir
from loadcast.sources.results import new_version, write_table

PART = "_month"


class KeyedTable:
    def __init__(self, path: str, keys: list[str], version_col: str, day_col: str, schema: T.StructType):
        self.path = path
        self.keys = keys
        self.version_col = version_col
        self.day_col = day_col
        self.schema = schema

    def _newest(self, spark: SparkSession) -> tuple[int, dict[str, str]]:
        """Number of the last commit, and the folder of every month as of then."""
        try:
            row = spark.read.schema("number long, months string").json(f"{self.path}/_commits").orderBy(F.desc("number")).first()
        except AnalysisException:
            row = None
        return (row["number"], json.loads(row["months"])) if row else (0, {})

    def _commit(self, spark: SparkSession, number: int, months: dict[str, str]) -> None:
        row = spark.createDataFrame([(number, json.dumps(months, sort_keys=True))], "number long, months string")
        row.coalesce(1).write.mode("append").json(f"{self.path}/_commits")

    def _read(self, spark: SparkSession, months: dict[str, str]) -> DataFrame:
        if not months:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{version}/{PART}={month}" for month, version in sorted(months.items())])

    def reset(self, spark: SparkSession) -> None:
        """Make the table empty."""
        self._commit(spark, self._newest(spark)[0] + 1, {})

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self._newest(spark)[1])

    def merge(self, batch: DataFrame) -> None:
        """Add a batch's rows; of rows with equal keys the latest version stays."""
        spark, columns = batch.sparkSession, self.schema.fieldNames()
        month = F.date_format(F.col(self.day_col), "yyyyMM").alias(PART)
        new = write_table(batch.select(*columns), scratch_dir(spark, "merge"))  # so that the batch is computed once
        touched = [r[0] for r in new.select(month).distinct().collect()]  # bounded by the calendar
        if not touched:
            return
        number, months = self._newest(spark)
        old = self._read(spark, {m: v for m, v in months.items() if m in touched})
        merged, version = latest_versions(old.unionByName(new), self.keys, self.version_col), new_version()
        merged = merged.select(*columns, month)
        merged.repartition(PART, *self.keys).write.partitionBy(PART).parquet(f"{self.path}/{version}")
        self._commit(spark, number + 1, months | {m: version for m in touched})
