"""File and folder utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


class FolderStats(NamedTuple):
    """The number of ``files`` in a folder and their total ``size`` in bytes."""

    files: int
    size: int


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    path, fs = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    path, fs = resolve_hadoop_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def list_committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders of ``folder`` that contain a ``_SUCCESS`` marker."""
    return [
        name
        for name in list_folder(spark, folder)
        if exists(spark, f"{folder}/{name}/_SUCCESS")
    ]


def write_text_file(spark: SparkSession, location: str, text: str = "") -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    path, fs = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(".draft")
    stream = fs.create(temp_path, True)
    stream.write(text.encode())
    stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not write {location}")


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    path, fs = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(
            spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def can_move_files(spark: SparkSession, source: str, destination: str) -> bool:
    """Return whether files can be moved from ``source`` to ``destination``, tested by renaming an empty probe file."""
    probe_name = f"_probe_{uuid.uuid4().hex}"
    (src_path, fs), (dst_path, _) = (
        resolve_hadoop_path(spark, f"{folder}/{probe_name}")
        for folder in (source, destination)
    )
    fs.createNewFile(src_path)
    try:
        return fs.rename(src_path, dst_path) and fs.rename(dst_path, src_path)
    except (Py4JJavaError, PySparkException):
        return False


def move_parts(spark: SparkSession, source: str, destination: str) -> None:
    """Move the data files in ``source`` to ``destination``. Safe to rerun if interrupted."""
    for name in list_folder(spark, source):
        if not name.startswith(("_", ".")):
            (src_path, fs), (dst_path, _) = (
                resolve_hadoop_path(spark, f"{folder}/{name}")
                for folder in (source, destination)
            )
            if not fs.rename(src_path, dst_path):
                raise OSError(f"could not move {name} from {source} to {destination}")


def get_folder_stats(spark: SparkSession, folder: str) -> FolderStats:
    """Return the file count and total size of ``folder``, including its subfolders."""
    path, fs = resolve_hadoop_path(spark, folder)
    summary = fs.getContentSummary(path)
    return FolderStats(summary.getFileCount(), summary.getLength())
