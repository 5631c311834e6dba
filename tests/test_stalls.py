"""Test that a task fails when its Python worker hangs, so that Spark can retry it."""

import time

import pytest

from panelcast import workspace
from panelcast.operators.labels import Examples, Labels
from tests.support import make_game_logs


def test_stalled_feature_udf_times_out(spark, monkeypatch):
    def delay_batches(batches):
        time.sleep(20)
        yield from batches

    monkeypatch.setitem(
        workspace.UDF_TIMEOUT_SETTINGS,
        "spark.sql.execution.pyspark.udf.idleTimeoutSeconds",
        "2s",
    )
    logs = make_game_logs(spark, n_pairs=[1])
    with pytest.raises(Exception, match="Python worker"):
        Examples.of(logs.mapInArrow(delay_batches, logs.schema), Labels.of(logs, []))
