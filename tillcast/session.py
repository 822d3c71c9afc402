"""SparkSession setup and helpers for partitioning and caching."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Daily rows compress to a few bytes each, so even a small shuffle has enough work for every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Jobs repeat the same stages for each split, load and epoch, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # NumPy frees its temporaries after every batch; heap padding avoids repeated page faults in Python workers.
    "spark.executorEnv.MALLOC_TOP_PAD_": str(64 << 20),
}


def build_session(
    app_name: str = "tillcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start or join a session. A cluster brings its own sizing and ``spark.checkpoint.dir``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-heavy stage, regardless of input size."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to the default parallelism if it would otherwise use at most half the cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if 2 * rows.rdd.getNumPartitions() <= n_cores
        else rows
    )


def partition_by_size(
    rows: DataFrame, keys: Sequence[str], rows_per_partition: int
) -> DataFrame:
    """Count ``rows`` and repartition by ``keys``, targeting an average of ``rows_per_partition`` rows.

    Spark sizes partitions by compressed bytes, which is a poor estimate of the memory needed to sort narrow rows.
    """
    n_partitions = math.ceil(rows.count() / rows_per_partition)
    if n_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    A DataFrame that was already cached stays cached on exit.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from driver-side rows. Uses Arrow to avoid running Python tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
