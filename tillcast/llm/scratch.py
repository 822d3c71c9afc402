"""Materialize intermediate tables in the shared checkpoint directory.

Materializing truncates the lineage, survives executor loss and gives Spark accurate size statistics. Writing an
aggregate before joining it back also gives that join two plain shuffles, the only plan shape in which Spark can
split skewed partitions.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import filesystem

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back. The table is left in place for the caller."""
    return _write(df, filesystem.new_scratch_path(df.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    table_ids = count()
    with filesystem.temporary_folder(spark, purpose) as temp_dir:
        yield lambda df: _write(df, f"{temp_dir}/{next(table_ids)}")


def _write(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.literal(path))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a table's shuffle files as soon as it is written, since they are never reused."""
    with _CONF_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _CONF_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
