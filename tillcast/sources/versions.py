"""Versioned outputs, so that a rerun supersedes earlier results without deleting them.

Each run writes to a new folder ``<location>/v00000001``, ``v00000002``, ... and commits by adding a small
commit record to it. Readers use the latest committed version. An interrupted run leaves no commit
record, so readers keep seeing the previous version, and a wrong ``--output`` cannot destroy data.
Concurrent writers to the same location are not supported.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillcast.errors import MissingInputError
from tillcast.sources import filesystem

_COMMIT_FILE = "_finished.json"
_VERSION_DIGITS = 8


@dataclass(frozen=True)
class Version:
    """A run's output folder, version number (starting at 1) and commit record."""

    folder: str
    number: int
    record: dict[str, Any]


def version_folder(location: str, number: int) -> str:
    """Return the folder path for a version number."""
    return f"{location}/v{number:0{_VERSION_DIGITS}d}"


def version_numbers(spark: SparkSession, location: str) -> Iterator[int]:
    """Return all version numbers, committed or not, newest first."""
    return (
        int(name[1:])
        for name in filesystem.glob_names(
            spark, location, "v" + "[0-9]" * _VERSION_DIGITS
        )
    )


def latest_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version, if any."""
    for number in version_numbers(spark, location):
        folder = version_folder(location, number)
        if filesystem.exists(spark, f"{folder}/{_COMMIT_FILE}"):
            return Version(
                folder,
                number,
                json.loads(filesystem.read_bytes(spark, f"{folder}/{_COMMIT_FILE}")),
            )
    return None


@contextmanager
def new_version(
    spark: SparkSession, location: str, after: int | None = None, **record: Any
) -> Iterator[Version]:
    """Yield a new version to write to, and commit it if the block exits without error.

    Pass the latest committed version number as ``after``, if known, to avoid listing all versions.
    """
    number = (next(version_numbers(spark, location), 0) if after is None else after) + 1
    while filesystem.exists(spark, version_folder(location, number)):
        number += 1
    version = Version(version_folder(location, number), number, record)
    yield version
    content = json.dumps(version.record, indent=1).encode()
    filesystem.write_bytes(spark, f"{version.folder}/{_COMMIT_FILE}", content)


def current_version(spark: SparkSession, location: str) -> Version:
    """Resolve ``location`` to its latest committed version, or to the path itself if it is unversioned."""
    if not filesystem.exists(spark, location):
        raise MissingInputError(f"Input not found: {location}")
    if not filesystem.is_folder(spark, location) or not any(
        version_numbers(spark, location)
    ):
        return Version(location, 0, {})
    version = latest_version(spark, location)
    if version is None:
        raise MissingInputError(f"No run has finished writing {location}")
    return version


def current_path(spark: SparkSession, location: str) -> str:
    """Return the path of :func:`current_version`, for reading an output with other tools."""
    return current_version(spark, location).folder
