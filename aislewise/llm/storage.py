"""File I/O from inside Spark tasks, for formats that Spark has no writer for.

Tasks use Arrow's file systems, so a directory can be on a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from aislewise.sources.files import list_folder, ensure_directory, qualify_path

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its fully qualified URI. Raise `FileExistsError` if it is not empty."""
    if next(list_folder(spark, output_dir), None) is not None:
        raise FileExistsError(f"{output_dir} is not empty.")
    ensure_directory(spark, output_dir)
    return qualify_path(spark, output_dir)


def _locate(address: str) -> tuple[FileSystem, str]:
    scheme, _, rest = address.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that a failed task never exposes partial output."""
    file_system, path = _locate(address)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _locate(address)
    return file_system.open_input_file(path)


def open_stream(address: str) -> pa.NativeFile:
    """Open a file for sequential reads, decompressing it if its name ends in `.gz`."""
    file_system, path = _locate(address)
    return file_system.open_input_stream(path)
