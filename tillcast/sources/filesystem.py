"""Lightweight metadata operations on any file system accessible through the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import TillcastError
from tillcast.session import is_local


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isDirectory(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify ``location`` with its scheme and authority, so that it resolves the same way on every node."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def literal(location: str) -> str:
    """Escape glob characters in ``location``, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def file_listing(spark: SparkSession, location: str) -> DataFrame:
    """List the files visible to Spark's readers under ``location``. File content is only read if selected."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal(location))
    )


def iter_entry_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a folder's entry names in arbitrary order. Names are fetched lazily, so callers can stop early."""
    fs, path = _get_fs_and_path(spark, folder)
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def glob_names(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the entry names in ``folder`` that match a glob pattern, in descending order."""
    fs, path = _get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    return (
        status.getPath().getName() for status in reversed(fs.globStatus(path) or [])
    )


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when a file under ``location`` is added, removed or rewritten.

    Only metadata is read. Files that Spark's readers skip contribute only to the file count and total size.
    """
    digest = (
        file_listing(spark, location)
        .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        .first()[0]
    )
    fs, path = _get_fs_and_path(spark, location)
    summary = fs.getContentSummary(path)
    return f"{summary.getFileCount()}:{summary.getLength()}:{digest}"


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(".pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(
            f"Could not create {location}; is another job writing there?"
        )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def checkpoint_root(spark: SparkSession) -> str | None:
    """Return the checkpoint directory shared by all executors, or None if it is not configured."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, which every executor can reach.

    A single-process session may go without the setting. It then uses its own folder, which Spark clears on stopping.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not is_local(spark):
            raise TillcastError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{SparkFiles.getRootDirectory()}"
    return f"{root.rstrip('/')}/tillcast/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch folder and delete it on exit. Nothing outside that folder is ever deleted."""
    folder = new_scratch_path(spark, purpose)
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)
