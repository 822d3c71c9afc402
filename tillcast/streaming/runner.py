"""Read tables as streams and write their micro-batches to stored tables exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillcast.session import create_local_dataframe
from tillcast.sources import filesystem, tables
from tillcast.sources.ledger import CsvInbox
from tillcast.sources.stored_table import Load, StoredTable
from tillcast.sources.versions import current_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    By default the query processes all available data and then stops, which suits scheduled runs. With
    ``every_seconds`` it keeps running at that interval. ``max_files`` limits the files per micro-batch;
    remaining files are deferred to later batches.
    """

    max_files: int = 10_000
    every_seconds: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited by ``max_files``. Unlike Spark's default, it includes files with old timestamps."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.max_files, maxFileAge="36500d"
        )


def stream_source_path(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a path the file stream source accepts: a folder, or a glob matching a single file."""
    path = current_path(spark, location)
    if filesystem.is_folder(spark, path):
        return filesystem.literal(path)
    folder, _, file_name = filesystem.literal(
        filesystem.qualify_path(spark, path)
    ).rpartition("/")
    return f"{folder}/{{{file_name}}}"


def read_table_stream(
    spark: SparkSession,
    location: str,
    expected_schema: Mapping[str, str],
    config: TriggerConfig,
) -> DataFrame:
    """Stream a Parquet table's existing and newly added files, using the schema validated at startup."""
    schema = tables.read_table(spark, location, expected_schema).schema
    return (
        config.reader(spark).schema(schema).parquet(stream_source_path(spark, location))
    )


def run_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, Load], None],
    config: TriggerConfig,
) -> int:
    """Pass each micro-batch to ``process_batch`` as a load, and return the number of batches.

    Spark replays an uncommitted batch with the same batch ID, and tables skip loads they have already applied,
    so stopping at any point neither loses nor duplicates data. The checkpoint is stored under ``output``
    because it is only valid together with the tables there.
    """
    n_batches = 0

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal n_batches
        process_batch(batch_df, Load("stream", batch_id))
        n_batches += 1

    trigger = (
        {"processingTime": f"{config.every_seconds} seconds"}
        if config.every_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer.trigger(**trigger).start().awaitTermination()
    if not n_batches:
        # Create empty tables if no file has ever arrived. Otherwise this is a no-op.
        process_batch(
            create_local_dataframe(stream.sparkSession, [], stream.schema),
            Load("stream", -1),
        )
    return n_batches


def run_inbox(
    inbox: CsvInbox,
    table: StoredTable,
    process_batch: Callable[[DataFrame, Load], None],
    config: TriggerConfig,
) -> int:
    """Pass each batch of new files to ``process_batch``, which must write ``table`` last, and return the batch count.

    Spark's file source skips some file names and tracks all others in memory, so a ledger is used to detect
    new files instead, and a rate stream serves only as a polling timer.
    """
    n_batches = 0

    def process_pending_files(*_: object) -> None:
        nonlocal n_batches
        for files, load in inbox.pending(table, config.max_files):
            process_batch(files, load)
            n_batches += 1

    process_pending_files()
    if config.every_seconds:
        rate_stream = table.spark.readStream.format("rate").load()
        run_stream(
            rate_stream,
            filesystem.new_scratch_path(table.spark, "clock"),
            process_pending_files,
            config,
        )
    return n_batches
