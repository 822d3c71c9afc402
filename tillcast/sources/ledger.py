"""Ledgers that assign input to numbered loads for exactly-once ingestion.

A load is written to the ledger before it is applied to any table, and each table records its last applied load.
After an interruption, the same load is therefore replayed with the same rows. The ledger is stored as a table,
so memory use does not grow with the number of files processed.
"""

import math
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError, MissingInputError
from tillcast.session import cached
from tillcast.sources import csv_folders, filesystem, tables
from tillcast.sources.stored_table import Load, StoredTable
from tillcast.sources.versions import current_path

_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)
_NULL_TIMESTAMP_SENTINEL = datetime(1900, 1, 1)
_MAX_BROADCAST_FILES = 200_000


class _Ledger:
    """A table of entries with a 1-based ``load_no``. Target tables track their progress under ``name``."""

    def __init__(self, spark: SparkSession, output: str, name: str):
        self.name = name
        self.entries = StoredTable(spark, f"{output}/ledger", recipe=f"loads by {name}")
        self.entries.require_same_recipe()

    def n_loads(self) -> int:
        """Return the number of loads recorded across all runs."""
        return self.entries.mark_of(self.name) or 0

    def _pending(self, table: StoredTable) -> Iterator[tuple[DataFrame, Load]]:
        n_applied = table.mark_of(self.name) or 0
        if n_applied > self.n_loads():
            raise InvalidInputError(
                f"{table.location} holds loads that its ledger does not list; choose a new output"
            )
        for load_no in range(n_applied + 1, self.n_loads() + 1):
            yield self.entries.read().filter(F.col("load_no") == load_no), Load(
                self.name, load_no
            )


class CsvInbox(_Ledger):
    """A landing folder for complete CSV files. Each file name is ingested once."""

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, output, "file name")
        self.spark, self.source = spark, source

    def pending(
        self, table: StoredTable, max_files: int
    ) -> Iterator[tuple[DataFrame, Load]]:
        """Record new files in loads of about ``max_files`` and return the file lists not yet applied to ``table``."""
        with filesystem.temporary_folder(self.spark, "inbox") as folder:
            files_df = csv_folders.scan_files(self.spark, self.source).filter(
                F.col("n_bytes") > 0
            )
            self._enter(tables.write_table(files_df, folder), max_files)
        return self._pending(table)

    def _enter(self, files_df: DataFrame, max_files: int) -> None:
        if self.entries.exists():
            files_df = files_df.join(self.entries.read(), "file_name", "left_anti")
        if n_loads := max(
            math.ceil(files_df.count() / max_files), 0 if self.entries.exists() else 1
        ):
            load_no = (
                F.pmod(F.xxhash64("file_name"), F.lit(n_loads)) + self.n_loads() + 1
            )
            self.entries.append(
                files_df.withColumn("load_no", load_no),
                Load(self.name, self.n_loads() + n_loads),
            )


class IncrementalParquetSource(_Ledger):
    """Incrementally loads ``rows`` from the Parquet table at ``source``, with ``timestamp_column`` as arrival time.

    Unprocessed rows that arrived before ``until`` are split into ``n_loads`` equal time ranges. Each ledger entry
    records a file and a time range of its rows, so a new file is picked up regardless of its timestamps.

    Files may be deleted after ingestion. They may also be compacted or rewritten with later rows added, which is
    detected using one row hash per entry (``witness``). Any other change in such a rewrite is rejected.
    """

    def __init__(
        self,
        rows: DataFrame,
        source: str,
        output: str,
        timestamp_column: str,
        until: datetime | None = None,
        n_loads: int = 1,
    ):
        if n_loads < 1:
            raise ValueError(f"n_loads must be at least 1, not {n_loads}")
        spark = rows.sparkSession
        super().__init__(spark, output, timestamp_column)
        self.rows = rows
        self.files = filesystem.file_listing(spark, current_path(spark, source)).select(
            *_file_identity()
        )
        self.n_earlier_loads = self.n_loads()
        self._enter(self._unlisted(), until, n_loads)

    def pending(self, table: StoredTable) -> Iterator[tuple[DataFrame, Load]]:
        """Yield the loads not yet applied to ``table``, in order."""
        for entries_df, load in self._pending(table):
            if load.mark <= self.n_earlier_loads and (
                missing := entries_df.join(self.files, "file", "left_anti").first()
            ):
                raise MissingInputError(
                    f"An unfinished load needs {missing.file}, which has changed or gone"
                )
            rows = self._rows_of(entries_df).filter(
                F.col("stamp").between(F.col("first"), F.col("last"))
            )
            yield rows.select(*self.rows.columns), load

    def _rows_of(self, files_df: DataFrame) -> DataFrame:
        """Join the source rows to ``files_df``, pruning files outside its modification time range.

        The file list is broadcast to avoid shuffling the source rows, unless it exceeds ``_MAX_BROADCAST_FILES``.
        """
        min_mtime, max_mtime, n_files = files_df.agg(
            F.min("modified"), F.max("modified"), F.count("*")
        ).first()
        rows = self._stamped(
            self.rows.filter(
                _file_identity()[1].between(F.lit(min_mtime), F.lit(max_mtime))
            )
        )
        return rows.join(
            (
                F.broadcast(files_df) if n_files <= _MAX_BROADCAST_FILES else files_df
            ).drop("modified"),
            "file",
        )

    def _stamped(self, rows: DataFrame) -> DataFrame:
        arrival_ts = F.coalesce(
            F.col(self.name).cast("timestamp_ntz"),
            _timestamp_literal(_NULL_TIMESTAMP_SENTINEL),
        )
        return rows.select(
            "*",
            *_file_identity(),
            arrival_ts.alias("stamp"),
            F.xxhash64(*rows.columns).alias("witness"),
        )

    def _unlisted(self) -> DataFrame:
        """Return rows with no ledger entry. ``is_new`` is false for rows ingested before their file was rewritten."""
        if not self.entries.exists():
            return self._stamped(self.rows).withColumn("is_new", F.lit(True))
        entries_df = self.entries.read()
        progress_df = entries_df.groupBy("file").agg(
            F.max("last").alias("taken"), F.bool_or("ends_file").alias("is_done")
        )
        pending_files_df = self.files.join(progress_df, "file", "left").filter(
            ~F.col("is_done").eqNullSafe(True)
        )
        rows = self._rows_of(pending_files_df).filter(
            F.isnull("taken") | (F.col("stamp") > F.col("taken"))
        )
        missing_df = entries_df.join(self.files, "file", "left_anti")
        if missing_df.isEmpty():
            return rows.withColumn("is_new", F.lit(True))
        rewritten_df = missing_df.join(rows, "witness", "left_semi")
        n_ingested, watermark = rewritten_df.agg(F.sum("n_rows"), F.max("last")).first()
        if (
            n_ingested
            and rows.filter(F.col("stamp") <= _timestamp_literal(watermark)).count()
            != n_ingested
        ):
            raise InvalidInputError(
                f"Files that were taken in have been rewritten with other rows up to {watermark}; choose a new output"
            )
        return rows.withColumn(
            "is_new",
            (
                F.col("stamp") > _timestamp_literal(watermark)
                if n_ingested
                else F.lit(True)
            ),
        )

    def _enter(self, rows: DataFrame, until: datetime | None, n_loads: int) -> None:
        arrival_ts = F.col("stamp")
        is_eligible = F.col("is_new") & (
            arrival_ts < _timestamp_literal(until) if until else F.lit(True)
        )
        bounds = _load_boundaries(rows.filter(is_eligible), n_loads)
        load_no = F.when(
            is_eligible,
            self.n_loads()
            + 1
            + sum(
                (arrival_ts >= _timestamp_literal(bound)).cast("int")
                for bound in bounds
            ),
        )
        ranges_df = rows.groupBy(
            "file", "modified", load_no.when(~F.col("is_new"), 0).alias("load_no")
        ).agg(
            F.min(arrival_ts).alias("first"),
            F.max(arrival_ts).alias("last"),
            F.count("*").alias("n_rows"),
            F.min(F.when(F.col("is_new"), F.col("witness"))).alias("witness"),
        )
        with cached(ranges_df):
            if (
                self.entries.exists()
                and ranges_df.filter(F.col("load_no") > 0).isEmpty()
            ):
                return
            entries_df = ranges_df.withColumn(
                "ends_file",
                F.col("last") == F.max("last").over(Window.partitionBy("file")),
            )
            self.entries.append(
                entries_df.filter(F.isnotnull("load_no")),
                Load(self.name, self.n_loads() + n_loads),
            )


def _load_boundaries(rows: DataFrame, n_loads: int) -> list[datetime]:
    """Return the timestamps that split ``rows`` into ``n_loads`` equal time ranges. A single load needs no scan."""
    if n_loads == 1:
        return []
    min_ts, max_ts = (
        ts or _NULL_TIMESTAMP_SENTINEL
        for ts in rows.agg(F.min("stamp"), F.max("stamp")).first()
    )
    return [
        min_ts + (max_ts + _TIMESTAMP_RESOLUTION - min_ts) * i // n_loads
        for i in range(1, n_loads)
    ]


def _file_identity() -> list[Column]:
    """Return the columns ``file``, an ID that changes on every rewrite, and ``modified``, the modification time."""
    mtime = F.unix_millis("_metadata.file_modification_time")
    file_id = F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", mtime)
    return [file_id.alias("file"), mtime.alias("modified")]


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
