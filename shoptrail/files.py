"""Small-file utilities built on the Hadoop FileSystem API and the session's configuration."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set modification times so that a file stream source reads the files in name order."""
    now = int(time.time())
    for age_seconds, name in enumerate(sorted(list_names(spark, folder), reverse=True)):
        fs, hadoop_path = _resolve_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, 1000 * (now - age_seconds), -1)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def write_version(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a new path under ``folder``, then commit it as the latest version.

    Nothing is overwritten in place, so an interrupted run leaves the previous version intact.
    """
    data_dir = f"data-{uuid.uuid4().hex}"
    version = max(_version_numbers(spark, folder), default=0) + 1
    write(f"{folder}/{data_dir}")
    create_text(spark, f"{folder}/_versions/{version}", data_dir)
    return f"{folder}/{data_dir}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path last committed by ``write_version`` under ``folder``, or None."""
    if not (versions := _version_numbers(spark, folder)):
        return None
    data_dir = read_text(spark, f"{folder}/_versions/{max(versions)}")
    return f"{folder}/{data_dir}"


def all_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return all paths committed by ``write_version`` under ``folder``, oldest first."""
    commit_files = [
        f"{folder}/_versions/{version}"
        for version in sorted(_version_numbers(spark, folder))
    ]
    return [f"{folder}/{read_text(spark, commit_file)}" for commit_file in commit_files]


def outdated_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of superseded and uncommitted versions, for the owner's retention job."""
    paths = {
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if name.startswith("data-")
    }
    return sorted(paths - {latest_version(spark, folder)})


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Return the latest version's path under ``folder``, writing one if none is committed."""
    return latest_version(spark, folder) or write_version(spark, folder, write)


def _version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(name) for name in list_names(spark, f"{folder}/_versions") if name.isdigit()
    ]


def create_folder(
    spark: SparkSession, path: str, temporary: bool = False
) -> Callable[[], None]:
    """Create a folder, which must not already exist, and return a callback that deletes it.

    A ``temporary`` folder is deleted on application exit if it has not been deleted by then.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    return cleanup
