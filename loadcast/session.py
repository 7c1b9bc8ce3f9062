"""Session settings the jobs rely on, and where they keep their outputs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.loadcast.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts and job outputs go below it, never to a machine-local
    folder. The setting must be present; tests set their own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.loadcast.output.dir``, else a folder in the shared one."""
    path = spark.conf.get(OUTPUT_CONF, None)
    return path.rstrip("/") if path else f"{shared_dir(spark)}/loadcast"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of one job over one source location."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` over a fixed number of tasks, for steps that make much out of few bytes.

    Adaptive execution merges partitions by their size before such a step, which
    leaves it with few tasks that run long or need more memory than they have.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder in the shared one, for staging a single run."""
    return f"{shared_dir(spark)}/loadcast-scratch/{purpose}-{uuid.uuid4().hex}"
