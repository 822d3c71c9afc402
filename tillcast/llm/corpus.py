"""Shared corpus utilities for handling document ids and streaming partitions through Python."""

import logging
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LOG = logging.getLogger(__name__)
_DECODE_BATCH_ROWS = 128
_BATCH_ROWS, _BATCH_ELEMENTS = 8192, 1 << 20
_MAX_BROADCAST_ROWS = 1_000_000


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8, which Spark allows but Python rejects, with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Make ``id_column`` a unique, non-null key, and log a warning if any rows are dropped.

    Rows with a null id are dropped. For duplicate ids, the row whose JSON form sorts last is kept, so the result
    does not depend on partitioning. Valid input costs one scan of its ids and is returned unchanged.
    """
    key = F.col(id_column)
    invalid_ids = (
        df.groupBy(id_column).count().where(key.isNull() | (F.col("count") > 1))
    )
    n_invalid_rows = invalid_ids.agg(F.sum("count")).first()[0]
    if not n_invalid_rows:
        return df
    _LOG.warning(
        "%d rows have a null or repeated %s; one row of each id is used",
        n_invalid_rows,
        id_column,
    )
    row_struct = F.struct("*")
    duplicates = df.join(invalid_ids, id_column, "left_semi").select(
        key, row_struct.alias("row")
    )
    deduplicated = (
        duplicates.groupBy(id_column)
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return exclude_ids(df.where(key.isNotNull()), invalid_ids, id_column).unionByName(
        deduplicated
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small, to avoid shuffling texts.

    Above the threshold, the join shuffles both sides and produces the same result.
    """
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def exclude_ids(
    df: DataFrame, excluded: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows whose id is not in ``excluded``, preserving column order."""
    ids = broadcast_if_small(excluded.select(id_column)).alias("unwanted")
    return df.alias("given").join(
        ids, F.col(f"given.{id_column}") == F.col(f"unwanted.{id_column}"), "left_anti"
    )


def values(column: pa.Array) -> Iterator:
    """Yield the values of an Arrow column, decoding in small batches. Integer lists are yielded as NumPy arrays."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        yield from (
            value.values.to_numpy() if value.is_valid else None for value in column
        )
    else:
        for start in range(0, len(column), _DECODE_BATCH_ROWS):
            yield from column.slice(start, _DECODE_BATCH_ROWS).to_pylist()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, transferred in Arrow batches of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    var_length_indices = [
        index
        for index, field in enumerate(arrow_schema)
        if not pa.types.is_primitive(field.type)
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*map(values, batch.columns))
        )
        for output_rows in _batch_rows(func(input_rows), var_length_indices):
            columns = [
                pa.array(column, field.type)
                for column, field in zip(zip(*output_rows), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _batch_rows(
    rows: Iterable[tuple], var_length_indices: list[int]
) -> Iterator[list[tuple]]:
    """Batch rows, flushing when the row count or the total size of the variable-length fields reaches its limit."""
    batch, n_elements = [], 0
    for row in rows:
        batch.append(row)
        for index in var_length_indices:
            n_elements += 0 if row[index] is None else len(row[index])
        if len(batch) >= _BATCH_ROWS or n_elements >= _BATCH_ELEMENTS:
            yield batch
            batch, n_elements = [], 0
    if batch:
        yield batch
