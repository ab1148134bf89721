"""Helpers for managing files and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``. Unlike ``pathlib``, this leaves ``scheme://`` intact."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join(folder, pattern))
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or is nested under it."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, raw_path)
        return join(fs.makeQualified(hadoop_path).toString(), "")

    return qualify_path(path).startswith(qualify_path(folder))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a folder's contents, or all matches of a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return the file count, size and modification time of a file or folder, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a scratch folder that this application just created for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder that this application created and no longer needs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read one JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write one JSON document, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            (json.dumps(document, indent=2, ensure_ascii=False) + "\n").encode()
        )
    finally:
        stream.close()


def publish_json(spark: SparkSession, folder: str, name: str, document: dict) -> None:
    """Publish a JSON document atomically by renaming a temporary file. Raise ``FileExistsError`` if it exists."""
    temp_path = join(folder, f".{uuid.uuid4().hex}.draft")
    write_json(spark, temp_path, document)
    fs, source = _resolve_hadoop_path(spark, temp_path)
    _, target = _resolve_hadoop_path(spark, join(folder, name))
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(join(folder, name))
