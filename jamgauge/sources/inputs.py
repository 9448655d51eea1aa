"""Parquet input tables, each stored as a file or folder named NAME.parquet in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jamgauge import schemas
from jamgauge.sources.filesystem import as_pattern, is_file, literal_path

SCHEMAS = {
    "readings": schemas.READINGS,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "flow_responses": schemas.FLOW_RESPONSES,
    "csv_files": schemas.CSV_FILES,
    "locations": schemas.LOCATIONS,
    "incidents": schemas.INCIDENTS,
}

# By default a file stream ignores files that are a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of the named input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(literal_path(path))


def stream_table(
    spark: SparkSession, path: str, name: str, **options: object
) -> DataFrame:
    """Streaming version of `read_table`. Options are passed to Spark's file source."""
    # The file source requires a folder or glob, so convert a single file's path to a glob.
    source = as_pattern(path) if is_file(spark, path) else literal_path(path)
    reader = spark.readStream.schema(SCHEMAS[name]).options(**ANY_FILE_AGE | options)
    return reader.parquet(source)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from `data_dir`."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)


def stream(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read the named input table from `data_dir` as a stream."""
    return stream_table(spark, f"{data_dir}/{name}.parquet", name, **options)
