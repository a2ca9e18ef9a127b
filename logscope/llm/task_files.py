"""Binary file I/O from within Spark tasks, on any file system that Arrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from logscope.sources.files import list_names


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme Spark would use, so that tasks do not treat it as an executor-local path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def validate_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified path of an output folder. Raise if it is not empty, to avoid overwriting data."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for sequential or random reads."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it to ``path`` on success. A failed task leaves at most the temp file."""
    file_system, fs_path = _resolve_filesystem(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))
