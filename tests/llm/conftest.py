import pytest

from jamgauge.llm.staging import BROADCAST_THRESHOLD_KEY


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins so small tables use the same join strategies as large ones."""
    configure({BROADCAST_THRESHOLD_KEY: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
