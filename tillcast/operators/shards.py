"""Apply a function to each partition and sum the fixed-size vectors it returns."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESULT_SCHEMA = "task int, vector binary"


def repartition_by_modulo(df: DataFrame, n_partitions: int, key: Column) -> DataFrame:
    """Repartition into exactly ``n_partitions`` partitions by an integer ``key`` modulo ``n_partitions``."""
    return df.repartitionById(
        n_partitions, F.pmod(key, F.lit(n_partitions)).cast("int")
    )


def sum_over_tasks(
    df: DataFrame,
    n_partitions: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch], int, np.ndarray], np.ndarray],
    params: np.ndarray,
    fan_in: int,
) -> np.ndarray:
    """Sum ``partition_fn(batches, partition_id, params)`` over the at most ``n_partitions`` partitions of ``df``.

    ``params`` are broadcast, so they must not grow with the data. Results are summed in partition order with
    a tree reduction: neither a task nor the driver receives more than ``fan_in`` of them.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(params)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_vector(
            partition_fn(
                batches, TaskContext.get().partitionId(), broadcast_params.value
            )
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_vector(_sum_vectors(batches))

    results = df.mapInArrow(map_partition, _RESULT_SCHEMA)
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        results = repartition_by_modulo(
            results, n_partitions, F.col("task")
        ).mapInArrow(reduce_partition, _RESULT_SCHEMA)
    try:
        return _sum_vectors(results.toArrow().to_batches())
    finally:
        broadcast_params.destroy()


def _serialize_vector(vector: np.ndarray) -> pa.RecordBatch:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    return pa.record_batch(
        {"task": partition_id, "vector": [np.asarray(vector, float).tobytes()]}
    )


def _sum_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    results = sorted(
        (row["task"], row["vector"]) for batch in batches for row in batch.to_pylist()
    )
    return sum(np.frombuffer(vector) for _, vector in results)
