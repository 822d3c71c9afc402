"""A partitioned Parquet table with exactly-once incremental loads."""

from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.errors import InvalidInputError, MissingInputError
from tillcast.functions.calendar import month_number
from tillcast.session import cached, create_local_dataframe
from tillcast.sources import filesystem
from tillcast.sources.versions import (
    Version,
    latest_version,
    new_version,
    version_folder,
    version_numbers,
)

_PARTITION_COLUMN = "part"
_SIGN_COLUMN = "_sign"
_IS_CHANGE_COLUMN = "_is_change"
_IS_REPLACED_COLUMN = "_is_replaced"

# For each size N, every Nth append compacts the last N appends into one partition.
_COMPACTION_SIZES = (512, 64, 8)


class Load(NamedTuple):
    """Identifies a batch of rows. ``mark`` is a per-source high-water mark that covers all earlier loads."""

    source: str
    mark: int = 0


def month_partition(date_col: str = "ds") -> Column:
    """Partition by calendar month, so that a nightly load leaves older history untouched."""
    return month_number(F.col(date_col))


class StoredTable:
    """A table whose writes are atomic and touch only the partitions that change.

    Every write creates a new version (see :mod:`tillcast.sources.versions`) containing only the rewritten
    partitions. Its commit record maps each partition to a version and tracks the loads applied so far,
    so the data and the high-water marks are committed atomically.

    An instance sees a snapshot of the table as of when it was opened, plus its own writes. ``partition_expr``
    is an integer expression over the table's key, and ``recipe`` describes the configuration used to build
    its rows. Readers can omit both.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_expr: Column | None = None,
        recipe: str = "",
    ):
        self.spark = spark
        self.location = location
        self.recipe = recipe
        self.partition = F.lit(0) if partition_expr is None else partition_expr
        self._latest = latest_version(spark, location) or Version(
            location, 0, {"partitions": {}, "loads": {}}
        )
        if "partitions" not in self._latest.record:
            raise InvalidInputError(
                f"{location} holds the output of another kind of job"
            )

    def _holders(self) -> dict[int, int]:
        """Map each partition to the version that contains its current data."""
        return {
            int(partition): version
            for partition, version in self._latest.record["partitions"].items()
        }

    def _holders_except(self, partitions: Collection[int]) -> dict[int, int]:
        return {
            partition: version
            for partition, version in self._holders().items()
            if partition not in partitions
        }

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the version number, which starts at 0 and increases with every commit."""
        return self._latest.number

    def _is_outdated(self) -> bool:
        return self.exists() and self._latest.record["recipe"] != self.recipe

    def require_same_recipe(self) -> None:
        """Raise if the table was built with a different ``recipe``, since new rows would be incompatible."""
        if self._is_outdated():
            raise InvalidInputError(
                f"{self.location} was not built to keep {self.recipe}; choose a new output"
            )

    def changed_since(self, version: int) -> list[int]:
        """Return the partitions written after ``version``."""
        return [
            partition
            for partition, partition_version in self._holders().items()
            if partition_version > version
        ]

    def mark_of(self, source: str) -> int | None:
        """Return the high-water mark of ``source`` under the current ``recipe``, if any."""
        return None if self._is_outdated() else self._latest.record["loads"].get(source)

    def has_applied(self, load: Load | None) -> bool:
        """Return whether ``load`` has already been applied."""
        high_water_mark = self.mark_of(load.source) if load else None
        return high_water_mark is not None and high_water_mark >= load.mark

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        df = self._stored(partitions)
        return (
            _net_signed_rows(df)
            if _SIGN_COLUMN in df.columns and len(self._holders()) > 1
            else df
        ).drop(_SIGN_COLUMN)

    def _stored(self, partitions: Iterable[int] | None) -> DataFrame:
        if not self.exists():
            raise MissingInputError(f"No table has been stored at {self.location}")
        partition_versions = self._holders()
        schema = StructType.fromJson(self._latest.record["schema"])
        selected = (
            partition_versions.keys()
            if partitions is None
            else partition_versions.keys() & partitions
        )
        if not selected:
            return create_local_dataframe(self.spark, [], schema)
        paths = [
            f"{version_folder(self.location, partition_versions[p])}/{_PARTITION_COLUMN}={p}"
            for p in sorted(selected)
        ]
        return self.spark.read.schema(schema).parquet(*map(filesystem.literal, paths))

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition values of ``df``. There is at most one per month."""
        return [
            partition for (partition,) in df.select(self.partition).distinct().collect()
        ]

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        load: Load | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        retained_partitions = (
            {} if partitions is None else self._holders_except(partitions)
        )
        # Rebalancing splits skewed partitions across tasks and coalesces small ones.
        self._write(
            df.withColumn(_PARTITION_COLUMN, self.partition).hint(
                "rebalance", _PARTITION_COLUMN
            ),
            retained_partitions,
            load,
        )

    def append(
        self,
        df: DataFrame,
        load: Load | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append ``df`` as a new partition. Only for tables that are never merged into.

        Recent partitions are compacted periodically, applying ``combine`` if given. This keeps the partition
        count low and rewrites each row at most three times.
        """
        partition_versions = self._holders()
        new_partition = max(partition_versions, default=0) + 1
        compaction_size = next(
            (size for size in _COMPACTION_SIZES if new_partition % size == 0), 1
        )
        retained_partitions = {
            p: version
            for p, version in partition_versions.items()
            if p <= new_partition - compaction_size
        }
        if compaction_size > 1:
            df = self._stored(
                partition_versions.keys() - retained_partitions.keys()
            ).unionByName(df)
            df = combine(df) if combine else df
        self._write(
            df.withColumn(_PARTITION_COLUMN, F.lit(new_partition)),
            retained_partitions,
            load,
        )

    def restate(
        self, df: DataFrame, keys_df: DataFrame | None = None, load: Load | None = None
    ) -> None:
        """Replace the whole table, or only the groups matching ``keys_df``, with ``df``.

        With ``keys_df``, only the delta is written, as inserts (+1) and retractions (-1) that are netted on read.
        """
        signed = df.withColumn(_SIGN_COLUMN, F.lit(1))
        if keys_df is None:
            self._write(signed.withColumn(_PARTITION_COLUMN, F.lit(1)), {}, load)
        else:
            retractions = (
                self._stored(None)
                .join(keys_df, keys_df.columns, "left_semi")
                .withColumn(_SIGN_COLUMN, -F.col(_SIGN_COLUMN))
            )
            self.append(
                _net_signed_rows(signed.unionByName(retractions)),
                load,
                _net_signed_rows,
            )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Merge ``changes`` into the affected partitions.

        ``combine`` receives the union of the existing and new rows and returns the rows to store.
        """
        if not self.exists():
            self.replace(combine(changes), load=load)
        elif not self.has_applied(load):
            with cached(changes):
                affected_partitions = self.partitions_of(changes)
                self.replace(
                    combine(self.read(affected_partitions).unionByName(changes)),
                    affected_partitions,
                    load,
                )

    def upsert(
        self, changes: DataFrame, key_cols: Sequence[str], load: Load | None = None
    ) -> None:
        """Insert ``changes``, replacing existing rows that match on ``key_cols``. Keys containing nulls never match.

        A single range shuffle on partition and key both matches the rows and produces few, evenly sized files.
        """
        affected_partitions = self.partitions_of(changes)
        existing_df = self.read(affected_partitions).withColumn(
            _IS_CHANGE_COLUMN, F.lit(False)
        )
        combined_df = existing_df.unionByName(
            changes.withColumn(_IS_CHANGE_COLUMN, F.lit(True))
        ).withColumn(_PARTITION_COLUMN, self.partition)
        is_replaced = ~F.col(_IS_CHANGE_COLUMN) & F.bool_or(_IS_CHANGE_COLUMN).over(
            Window.partitionBy(_PARTITION_COLUMN, *key_cols)
        )
        for col_name in key_cols:
            is_replaced &= F.isnotnull(col_name)
        flagged_df = combined_df.repartitionByRange(
            _PARTITION_COLUMN, *key_cols
        ).withColumn(_IS_REPLACED_COLUMN, is_replaced)
        upserted_df = flagged_df.filter(~F.col(_IS_REPLACED_COLUMN)).drop(
            _IS_CHANGE_COLUMN, _IS_REPLACED_COLUMN
        )
        self._write(upserted_df, self._holders_except(affected_partitions), load)

    def superseded_folders(self) -> list[str]:
        """List older version folders that are no longer referenced, for cleanup by a retention policy."""
        latest = self.version()
        referenced_versions = set(self._holders().values())
        all_versions = version_numbers(self.spark, self.location)
        return [
            version_folder(self.location, n)
            for n in all_versions
            if n < latest and n not in referenced_versions
        ]

    def _write(
        self, df: DataFrame, retained_partitions: dict[int, int], load: Load | None
    ) -> None:
        if self.has_applied(load):
            return
        loads = self._latest.record["loads"] | (
            {load.source: load.mark} if load else {}
        )
        record = {
            "schema": df.drop(_PARTITION_COLUMN).schema.jsonValue(),
            "loads": loads,
            "recipe": self.recipe,
        }
        with new_version(
            self.spark, self.location, self.version(), **record
        ) as version:
            df.write.partitionBy(_PARTITION_COLUMN).parquet(version.folder)
            partition_dirs = filesystem.glob_names(
                self.spark, version.folder, f"{_PARTITION_COLUMN}=*"
            )
            version.record["partitions"] = retained_partitions | {
                int(name.split("=")[1]): version.number for name in partition_dirs
            }
        self._latest = version


def _net_signed_rows(signed: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop those that net to zero."""
    totals = signed.groupBy(*signed.drop(_SIGN_COLUMN).columns).agg(
        F.sum(_SIGN_COLUMN).cast("int").alias(_SIGN_COLUMN)
    )
    return totals.filter(F.col(_SIGN_COLUMN) != 0)
