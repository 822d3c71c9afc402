"""Whole-file I/O from Spark tasks via PyArrow, for cases that Spark's readers and writers do not support."""

import os
import posixpath
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tillcast.errors import InvalidInputError
from tillcast.session import is_local
from tillcast.sources import filesystem

# Hadoop URI schemes that have a different name in PyArrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def shared_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that tasks use to write to ``location``.

    On a cluster, a ``file:`` path would resolve to each executor's local disk. It is rejected unless it is under
    ``spark.checkpoint.dir``, which is assumed to be a shared mount.
    """
    uri = filesystem.qualify_path(spark, location)
    if uri.startswith("file:") and not is_local(spark):
        checkpoint_dir = filesystem.checkpoint_root(spark)
        if checkpoint_dir is None or not uri.startswith(
            f"{filesystem.qualify_path(spark, checkpoint_dir)}/"
        ):
            raise InvalidInputError(
                f"{location} is a local path, which the executors of a cluster do not share"
            )
    return uri


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow filesystem and a path within it."""
    scheme, remainder = uri.split(":", 1)
    if scheme == "file":
        return LocalFileSystem(), os.path.normpath(remainder)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(remainder, safe='/:@')}"
    )


def write_whole(fs: FileSystem, path: str, body: bytes) -> int:
    """Write a file atomically via a temporary file, and return its size in bytes."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.pending")
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(body)
        size = stream.tell()
    fs.move(temp_path, path)
    return size
