"""Directory listing and small JSON file I/O for any Hadoop-compatible file system."""

import json
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from aislewise.errors import InputError


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, including its scheme, as Spark would resolve it."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """List the non-hidden entry names in a directory. A file yields its own name; a missing path yields nothing."""
    file_system, hadoop_path = _locate(spark, path)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(("_", ".")))


def require_no_path_overlap(spark: SparkSession, source: str, output: str) -> None:
    """Raise if writing `output` would overwrite `source`, since Spark would delete the input before reading it."""
    if f"{qualify_path(spark, source)}/".startswith(f"{qualify_path(spark, output)}/"):
        raise InputError(f"The output {output} would replace the input {source}.")


def list_committed_tables(spark: SparkSession, path: str) -> list[str]:
    """List the names of tables with a `_SUCCESS` marker, checking `path` and its immediate subdirectories."""
    file_system, marker_glob = _locate(spark, f"{path}/{{_SUCCESS,*/_SUCCESS}}")
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files in a directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, overwriting any existing file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document. Return `{}` if it is missing or malformed, e.g. truncated by an interrupted run."""
    if not exists(spark, path):
        return {}
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return {}
