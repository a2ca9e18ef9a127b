"""Batch and streaming readers for input files with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logscope.sources import files


def read_input(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a Parquet, ORC or JSON Lines file or folder. A record that does not match the schema fails the job."""
    return (
        spark.read.schema(schema)
        .format(file_format)
        .option("mode", "FAILFAST")
        .load(path)
    )


def stream_input(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a file or folder as a stream that picks up files as they arrive, oldest first."""
    reader = (
        spark.readStream.schema(schema).format(file_format).option("mode", "FAILFAST")
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file stream source requires a folder or glob, so use a glob that matches only this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.load(path)
