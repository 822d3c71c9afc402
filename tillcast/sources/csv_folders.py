"""List and read folders of CSV files on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``. Those files are valid
input here, so jobs that must account for every file and every line use this module instead.
"""

import io
import posixpath
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.session import create_local_dataframe, task_count
from tillcast.sources import filesystem, tables, task_files
from tillcast.sources.versions import current_path

_LISTING_SCHEMA = "folder string, file_name string, root string, n_bytes bigint"
_COMPRESSED_SUFFIXES = (".bz2", ".gz", ".zst")
_TEMPORARY_FOLDER = "_temporary"
_BYTE_ORDER_MARK = "\ufeff".encode()
_READ_CHUNK_BYTES = 1 << 22


def list_files(
    spark: SparkSession, location: str, folders: Sequence[str] | None = ("",)
) -> DataFrame:
    """Materialize the result of :func:`scan_files` so that every pass of a job sees the same files."""
    return tables.write_table(
        scan_files(spark, location, folders),
        filesystem.new_scratch_path(spark, "listing"),
    )


def scan_files(
    spark: SparkSession, location: str, folders: Sequence[str] | None = ("",)
) -> DataFrame:
    """List the CSV files directly in ``folders`` under ``location``, or recursively if ``folders`` is None.

    ``location`` may also be a single file. Each row has the file's ``root``, its ``folder`` relative to that root
    (empty at the top level), ``file_name`` and ``n_bytes``.
    """
    root = filesystem.qualify_path(spark, current_path(spark, location))
    folders_df = create_local_dataframe(
        spark, [{"folder": folder} for folder in folders or ("",)], "folder string"
    )
    return folders_df.mapInArrow(
        partial(_list_folder_files, root, folders is None), _LISTING_SCHEMA
    )


def _list_folder_files(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = task_files.resolve_filesystem(root)
    root_info = fs.get_file_info(base_path)
    for folder in (
        folder for batch in batches for folder in batch["folder"].to_pylist()
    ):
        if root_info.is_file:
            records = (
                []
                if folder
                else [
                    ("", root_info.base_name, root.rpartition("/")[0], root_info.size)
                ]
            )
        else:
            selector = FileSelector(
                f"{base_path}/{folder}".rstrip("/"),
                allow_not_found=True,
                recursive=recursive,
            )
            entries = fs.get_file_info(selector)
            sizes = {
                entry.path[len(base_path) :].lstrip("/"): entry.size
                for entry in entries
                if entry.is_file
            }
            records = [
                (*posixpath.split(path), root, size)
                for path, size in sizes.items()
                if path.lower().endswith(".csv")
                and _TEMPORARY_FOLDER not in path.split("/")
            ]
        if records:
            yield pa.record_batch(
                list(map(pa.array, zip(*records))),
                ["folder", "file_name", "root", "n_bytes"],
            )


def _repartition_files(files_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by file and ``keys``. The partition count is explicit because rows are tiny but costly to process."""
    return files_df.repartition(
        task_count(files_df.sparkSession), "folder", "file_name", *keys
    )


def _open_files(
    roots: pa.Array, folders: pa.Array, file_names: pa.Array
) -> Iterator[BinaryIO]:
    fs_cache: dict[str, tuple[FileSystem, str]] = {}
    for root, folder, file_name in zip(
        roots.to_pylist(), folders.to_pylist(), file_names.to_pylist()
    ):
        fs, base_path = fs_cache[root] = fs_cache.get(
            root
        ) or task_files.resolve_filesystem(root)
        opener = (
            fs.open_input_stream
            if file_name.endswith(_COMPRESSED_SUFFIXES)
            else fs.open_input_file
        )
        with io.BufferedReader(
            opener(posixpath.join(base_path, folder, file_name))
        ) as stream:
            yield stream


def with_file_contents(files_df: DataFrame) -> DataFrame:
    """Add each file's full text as ``body``. Files are only opened by queries that use the column."""

    @F.arrow_udf("binary")
    def read_contents(
        roots: pa.Array, folders: pa.Array, file_names: pa.Array
    ) -> pa.Array:
        return pa.array(
            (stream.read() for stream in _open_files(roots, folders, file_names)),
            pa.binary(),
        )

    return _repartition_files(files_df).withColumn(
        "body", read_contents("root", "folder", "file_name").cast("string")
    )


def header() -> Column:
    """Return the ``line_no`` and ``text`` of each file's first non-empty line, or null if it has none."""

    def find_header(stream: BinaryIO) -> tuple[int, str] | None:
        lines = enumerate(
            (
                line
                for chunk in _iter_line_chunks(stream, 0, None, 1 << 12)
                for line in chunk
            ),
            start=1,
        )
        return next(
            (
                (line_no, line.decode(errors="replace"))
                for line_no, line in lines
                if line
            ),
            None,
        )

    @F.arrow_udf("struct<line_no: bigint, text: string>")
    def read_headers(
        roots: pa.Array, folders: pa.Array, file_names: pa.Array
    ) -> pa.Array:
        header_type = pa.struct({"line_no": pa.int64(), "text": pa.string()})
        return pa.array(
            [find_header(stream) for stream in _open_files(roots, folders, file_names)],
            header_type,
        )

    return read_headers("root", "folder", "file_name")


def read_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line of the listed files, with the file's columns, a 1-based ``line_no`` and ``line``.

    Large files are split into blocks of ``spark.sql.files.maxPartitionBytes``. Lines are counted first, so each
    task knows its starting line number and no lines are shuffled. An empty file yields one row with a null ``line``.
    """
    block_bytes = (
        files_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    is_compressed = F.concat(F.lit("."), F.substring_index("file_name", ".", -1)).isin(
        *_COMPRESSED_SUFFIXES
    )
    max_start = F.when(is_compressed, 0).otherwise(
        F.greatest(F.col("n_bytes") - 1, F.lit(0))
    )
    end = F.col("start") + block_bytes
    starts = F.explode(F.sequence(F.lit(0), max_start, F.lit(block_bytes)))
    blocks_df = files_df.withColumn("start", starts).withColumn(
        "end", F.when(end <= max_start, end)
    )
    counts_df = _repartition_files(blocks_df, "start").mapInArrow(
        _count_lines, blocks_df.withColumn("n_lines", F.col("end")).schema
    )
    file_window = Window.partitionBy("root", "folder", "file_name").orderBy("start")
    offsets_df = counts_df.withColumn(
        "n_before", F.sum("n_lines").over(file_window) - F.col("n_lines")
    )
    schema = files_df.withColumns(
        {"line_no": F.col("n_bytes"), "line": F.lit(None).cast("binary")}
    ).schema
    lines_df = _repartition_files(offsets_df, "start").mapInArrow(
        partial(_read_blocks, files_df.columns), schema
    )
    return lines_df.withColumn("line", F.col("line").cast("string"))


def _iter_line_chunks(
    stream: BinaryIO, start: int, end: int | None, chunk_bytes: int = _READ_CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield chunks of the lines that begin in the byte range ``[start, end)``, without line endings."""
    position = stream.seek(start - 1) + len(stream.readline()) if start else 0
    while end is None or position < end:
        chunk = (
            stream.read(
                chunk_bytes if end is None else min(chunk_bytes, end - position - 1)
            )
            + stream.readline()
        )
        if not chunk:
            return
        yield (chunk if position else chunk.removeprefix(_BYTE_ORDER_MARK)).splitlines()
        position += len(chunk)


def _open_blocks(batch: pa.RecordBatch) -> Iterator[tuple[BinaryIO, int, int | None]]:
    streams = _open_files(batch["root"], batch["folder"], batch["file_name"])
    return zip(streams, batch["start"].to_pylist(), batch["end"].to_pylist())


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the lines in each block. A file's last (or only) block is skipped, as no line offset depends on it."""
    for batch in batches:
        has_next = batch["end"].is_valid()
        counts = np.zeros(len(batch), np.int64)
        counts[np.flatnonzero(has_next)] = [
            sum(map(len, _iter_line_chunks(*block)))
            for block in _open_blocks(batch.filter(has_next))
        ]
        yield batch.append_column("n_lines", pa.array(counts))


def _read_blocks(
    carried: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_line_batch(
        file_row: pa.RecordBatch, line_offset: int, lines: list[bytes | None]
    ) -> pa.RecordBatch:
        line_batch = file_row.take(np.zeros(len(lines), np.int32))
        line_batch = line_batch.append_column(
            "line_no", pa.array(np.arange(len(lines)) + line_offset + 1)
        )
        return line_batch.append_column("line", pa.array(lines, pa.binary()))

    for batch in batches:
        for row_index, block in enumerate(_open_blocks(batch)):
            file_row, line_offset = (
                batch.select(carried).slice(row_index, 1),
                batch["n_before"][row_index].as_py(),
            )
            for lines in _iter_line_chunks(*block):
                yield build_line_batch(file_row, line_offset, lines)
                line_offset += len(lines)
            if not line_offset:
                yield build_line_batch(file_row, 0, [None])
