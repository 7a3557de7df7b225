from __future__ import annotations

import pytest

from tests.support import settings


@pytest.fixture
def in_several_tasks(spark):
    """Disable AQE partition coalescing and auto-broadcast so small inputs run in multiple tasks."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
