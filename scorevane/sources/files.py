"""Hadoop FileSystem utilities for listings and small files such as markers, reports and run metadata."""

import hashlib
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

READ_CHUNK_BYTES = 32 * 1024 * 1024


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent``. Only that folder is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write bytes to a file, creating parent folders as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(data)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text to a file, creating parent folders as needed."""
    write_bytes(spark, path, text.encode())


def read_bytes(
    spark: SparkSession, path: str, max_bytes: int = READ_CHUNK_BYTES
) -> bytes:
    """Read a file, raising ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getFileStatus(hadoop_path).getLen()
    if size > max_bytes:
        raise ValueError(f"{path} has {size} bytes; at most {max_bytes} were expected.")
    stream = fs.open(hadoop_path)
    try:
        return b"".join(
            stream.readNBytes(READ_CHUNK_BYTES)
            for _ in range(0, size, READ_CHUNK_BYTES)
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(
        spark, re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    return fs, fs.globStatus(hadoop_path) or []


def list_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the names of a folder's direct children in descending order. A missing folder yields nothing."""
    return (
        status.getPath().getName()
        for status in reversed(_glob_status(spark, folder, "*")[1])
    )


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(
            f"{source.toString()} could not be renamed to {target.toString()}."
        )


def rename_parts(
    spark: SparkSession,
    folder: str,
    name_for_task: Callable[[int], str],
    depth: int = 0,
) -> None:
    """Rename the part files just written by Spark's text sink, ``depth`` partition levels down, by task number."""
    fs, statuses = _glob_status(spark, folder, "*/" * depth + "part-*.txt")
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for part_file in (status.getPath() for status in statuses):
        _rename(
            fs,
            part_file,
            path_class(
                part_file.getParent(),
                name_for_task(int(part_file.getName().split("-")[1])),
            ),
        )


def rename_single_part_files(partitions: DataFrame, folder: str, name: str) -> None:
    """Rename the single text part file just written in each subfolder listed in ``partitions`` to ``name``.

    On a mounted file system the renames run in parallel on executors. Otherwise they run serially on the driver.
    """
    spark = partitions.sparkSession
    root = qualify_path(partitions.sparkSession, folder)
    if not root.startswith("file:"):
        rename_parts(spark, folder, lambda task: name, depth=1)
        return

    def rename_part_file(partition: Row) -> None:
        partition_dir = Path(root.removeprefix("file:"), partition[0])
        # On a task retry, some files may already have been renamed.
        for pattern, target in (
            ("part-*.txt", name),
            (".part-*.txt.crc", f".{name}.crc"),
        ):
            for part_file in list(partition_dir.glob(pattern)):
                part_file.rename(partition_dir / target)
        if not (partition_dir / name).is_file():
            raise FileNotFoundError(f"No file was written in {partition_dir}.")

    partitions.repartition(spark.sparkContext.defaultParallelism).foreach(
        rename_part_file
    )


def stage_files_in_order(spark: SparkSession, uris: Sequence[str], folder: str) -> None:
    """Move newly written Parquet files into ``folder`` so that a file stream reads them in the given order.

    Streams order files by modification time, which file systems let us set and object stores update on rename.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    base_mtime_ms = time.time_ns() // 1_000_000 - len(uris)
    for index, uri in enumerate(uris):
        target = hadoop_path.suffix(f"/{index:09d}.parquet")
        _rename(fs, _get_fs_and_path(spark, unquote(uri))[1], target)
        fs.setTimes(target, base_mtime_ms + index, -1)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_count(spark: SparkSession, path: str) -> int:
    """Return the number of files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of the path, modification time, file count and size, used to detect rewrites."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]
