"""Task-sizing context managers must restore the session configuration on exit."""

from contextlib import ExitStack

import pytest

from leadtrail.session import small_tasks

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.mark.parametrize(
    "own, used", [("1MB", "1MB"), ("4096", "4096"), ("1g", "16000000")]
)
def test_small_tasks_preserves_only_stricter_session_settings(spark, own, used):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    with small_tasks(session):
        assert (
            session.conf.get(MAX_PARTITION_BYTES_KEY),
            session.conf.get(BROADCAST_THRESHOLD_KEY),
        ) == (used, "-1")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_settings_are_restored_when_last_overlapping_context_exits(spark):
    session = spark.newSession()
    first_context = ExitStack()
    original_conf = session.conf.getAll
    first_context.enter_context(small_tasks(session, 10_000_000))
    with pytest.raises(KeyError), small_tasks(session, 50_000_000):
        first_context.close()
        assert session.conf.get(INITIAL_PARTITIONS_KEY) == "100"
        raise KeyError
    assert session.conf.getAll == original_conf
