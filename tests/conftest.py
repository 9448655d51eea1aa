from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from jamgauge import session
from tests import sample_data

# Tests run many small plans once each, so the optimizing JIT compiler only adds overhead.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=500m -XX:+UseParallelGC -Xmn1g"
)

# Without its native library, Hadoop forks a process per local file, so write fewer files.
_LOCAL_FS_CONFIG = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Exercise the large-data code paths on small inputs, in a time zone with daylight saving time.
_SMALL_PARTITION_CONFIG = {
    session.PARALLEL_TASKS: 35,
    session.ROWS_PER_SLICE: 3,
    session.ROWS_PER_BUCKET: 2,
    session.EDGES_PER_BLOCK: 60,
    session.WHOLE_FILE_BYTES: 400,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark = session.build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            **_LOCAL_FS_CONFIG,
        },
    )
    yield spark
    spark.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session config for one test and restore it afterwards."""
    original_config = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            original_config.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def finely_divided(configure: Callable[[dict], None]) -> None:
    configure(_SMALL_PARTITION_CONFIG)


@pytest.fixture(scope="session")
def divided_spark(spark: SparkSession) -> SparkSession:
    """Return a separate session configured to use very small partitions."""
    new_session = spark.newSession()
    for key, value in _SMALL_PARTITION_CONFIG.items():
        new_session.conf.set(key, str(value))
    return new_session


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return sample_data.write_tables(
        tmp_path_factory.mktemp("awkward"), **sample_data.awkward()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = dict.fromkeys(sample_data.awkward(), [])
    return sample_data.write_tables(tmp_path_factory.mktemp("empty"), **tables)
