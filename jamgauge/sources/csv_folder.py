"""CSV folder I/O: the analyzer's sink and raw text readers for the permissive loader."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, replace, substr, url_decode, when

from jamgauge import schemas
from jamgauge.session import WHOLE_FILE_BYTES, get_tuning
from jamgauge.sources.filesystem import Folder, as_pattern, literal_path
from jamgauge.sources.inputs import ANY_FILE_AGE

_log = logging.getLogger(__name__)

_TEXTS_SCHEMA = (
    "file_name string, modified_at timestamp_ntz, content string, block bigint"
)
_BYTE_ORDER_MARK = "﻿"
# File name pattern of Spark's streaming file sink, and that sink's log of committed files.
_SINK_FILE_PATTERN = (
    r"\Apart-\d+-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[-.]c\d+\.csv\z"
)
_SINK_LOG = "_spark_metadata"

# Standard CSV. Spark's defaults would escape quotes with a backslash and trim whitespace.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files aren't splittable across tasks, so cap their size.
_ROWS_PER_FILE = 1_000_000
_WRITTEN_PREFIX = "readings-"
_STAGING = "_staging"

# Spark's default open cost is megabytes per file, which packs only a few small files per task.
_OPEN_COST = "32k"
_LISTING_TASKS_PER_CORE = 2
# A batch's query plan lists all its files, so split a large backlog across several batches.
_FILES_PER_BATCH = 250_000


class CsvAppender:
    """Appends batches of classified readings to a folder as CSV files with a header.

    Each batch is written to a staging folder and then moved into place, so readers only see
    complete files and the folder can contain other files too. Readings with embedded newlines
    go to separate files, because line-based readers must skip such files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark, folder)
        self._staging = Folder(spark, f"{folder}/{_STAGING}")
        self._leftovers: tuple[str, ...] = ()
        self._folder.create()

    def _draft(self, readings: DataFrame) -> str:
        staged_dir = self._staging.new_name("draft-")
        has_newline = concat_ws("", "location", "timestamp").contains("\n")
        kind = when(has_newline, "multiline").otherwise("plain").alias("kind")
        writer = readings.select(*schemas.FIELDS, kind).write.partitionBy("kind")
        writer = writer.options(
            maxRecordsPerFile=_ROWS_PER_FILE, emptyValue="", **_DIALECT
        )
        writer.csv(f"{self._staging.path}/{staged_dir}")
        return staged_dir

    def append(self, readings: DataFrame, batch_name: str) -> None:
        """Append a batch. Replaying the latest batch name only completes an interrupted write."""
        marker = f"{batch_name}.written"
        if not self._staging.has(marker):
            self._staging.create_text(marker, self._draft(readings))
            for name in self._leftovers:
                self._staging.remove_if_own(name)
        staged_dir = self._staging.read_text(marker)
        for partition in self._staging.names(staged_dir):
            for file in self._staging.names(f"{staged_dir}/{partition}"):
                name = f"{_WRITTEN_PREFIX}{batch_name}-{partition.removeprefix('kind=')}-{file}"
                self._folder.move(f"{_STAGING}/{staged_dir}/{partition}/{file}", name)
        self._leftovers = (staged_dir, marker)


def read_standard_csv(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read well-formed CSV whose header matches the column names and order of `schema`."""
    reader = spark.read.schema(schema).options(
        multiLine="true", enforceSchema="false", **options
    )
    return reader.options(**_DIALECT).csv(as_pattern(path))


def read_written_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read exactly the rows that `CsvAppender` has appended to a folder."""
    file_glob = f"{_WRITTEN_PREFIX}*-part-*.csv"
    return read_standard_csv(
        spark, folder, schemas.MESSAGE, lineSep="\n", pathGlobFilter=file_glob
    )


def _load_texts(
    spark: SparkSession, folder: str, read_text: Callable[..., DataFrame], whole: bool
) -> DataFrame:
    """Load one row per file or per line, with the `size` of each file.

    If the folder has a sink metadata log, Spark reads only the files listed there. Files not
    written by the sink are then read through a glob pattern, which bypasses the log.
    """
    value = col("value")
    # Spark strips the byte order mark only when reading line by line.
    has_bom = value.startswith(_BYTE_ORDER_MARK)
    without_bom = when(has_bom, substr(value, lit(2))).otherwise(value)
    columns = {
        "file_name": url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))),
        "modified_at": col("_metadata.file_modification_time").cast("timestamp_ntz"),
        "content": without_bom if whole else value,
        "block": (
            lit(None).cast("bigint") if whole else col("_metadata.file_block_start")
        ),
        "size": col("_metadata.file_size"),
    }

    def read(path: str) -> DataFrame:
        return (
            read_text(path, wholetext=whole, lineSep="\n")
            .withColumns(columns)
            .select(*columns)
        )

    texts = read(literal_path(folder))
    if not Folder(spark, folder).has(_SINK_LOG):
        return texts
    is_sink_file = col("file_name").rlike(_SINK_FILE_PATTERN)
    return texts.filter(is_sink_file).union(
        read(as_pattern(folder)).filter(~is_sink_file)
    )


def _file_rows_from_names(
    spark: SparkSession, names: list[str], content: str | None
) -> DataFrame:
    files_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(names, pa.string())})
    )
    return files_df.withColumn("content", lit(content).cast("string"))


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the CSV files that Spark ignores because their names start with a dot or underscore."""
    return Folder(spark, folder).matches("[._]*.csv")


def read_files(spark: SparkSession, folder: str, with_empty: bool = False) -> DataFrame:
    """Read every file in a folder as text, returning no rows if the folder is missing.

    A small file yields one row with its full `content`. A large file is split across tasks and
    yields one row per line, with the file offset of the line's `block`. Spark applies the size
    filter to its file listing, so each of the two scans opens only the files it needs. Files from
    `list_hidden_files` have null content. Spark skips zero-byte files; including them through
    `with_empty` costs a second listing.
    """
    if not Folder(spark, folder).exists():
        return spark.createDataFrame([], _TEXTS_SCHEMA).limit(0)
    scan = partial(_load_texts, spark, folder, spark.read.text)
    is_small = col("size") <= get_tuning(spark, WHOLE_FILE_BYTES)
    texts = (
        scan(whole=True)
        .filter(is_small)
        .union(scan(whole=False).filter(~is_small))
        .drop("size")
    )
    empty_files = Folder(spark, folder).empty_files() if with_empty else []
    for names, content in ((list_hidden_files(spark, folder), None), (empty_files, "")):
        if names:
            texts = texts.unionByName(
                _file_rows_from_names(spark, names, content), allowMissingColumns=True
            )
    return texts


def _session_for_small_files(spark: SparkSession) -> SparkSession:
    """Clone the session with settings that let one task list or read thousands of small files."""
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = spark.conf.getAll | {
        "spark.sql.files.openCostInBytes": _OPEN_COST,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    new_session = spark.newSession()
    for key in filter(new_session.conf.isModifiable, settings):
        new_session.conf.set(key, settings[key])
    return new_session


def _rebind_stream(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Rebind another session's stream so its queries run in `spark`. The source is unchanged."""
    view = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def stream_files(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream each new file's lines once, in the format `read_files` uses for large files.

    Creates the folder if it is missing. Files must appear atomically (e.g. by a rename) or be
    listed in a sink metadata log.
    """
    Folder(spark, folder).create()
    for name in list_hidden_files(spark, folder):
        _log.warning(
            "%s/%s is skipped: Spark doesn't read files with such names", folder, name
        )
    if not any(option.lower().endswith("pertrigger") for option in options):
        options["maxFilesPerTrigger"] = _FILES_PER_BATCH
    reader = _session_for_small_files(spark).readStream.options(
        **ANY_FILE_AGE | options
    )
    return _rebind_stream(
        spark, _load_texts(spark, folder, reader.text, whole=False).drop("size")
    )
