"""Tests comparing all-reduce tree training with single-shard training and the one-pass-per-level fallback."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from panelcast.models import boosting, lockstep
from panelcast.models.lockstep import FileAllReduce
from panelcast.models.targets import FitSpec, Target
from panelcast.models.trees import TreeSettings
from tests.support import spark_settings

TREE_SETTINGS = TreeSettings(n_trees=12, max_depth=3)


def fit_model_params(spark, shard_rows: int, *sizes: int) -> list:
    """Return the parameters of a model fitted on the first N rows of a synthetic table, for each N in ``sizes``."""
    df = spark.range(0, 3_000, 1, 6).selectExpr(
        "id", "double(id % 7) AS a", "double(id % 11) AS b", "id % 5 / 2 c"
    )
    df = df.selectExpr(
        "*",
        "a * b - c + id % 13 AS label_y",
        "1 + id % 2 AS n_pairs",
        "xxhash64(id) example_key",
    )
    specs = [
        FitSpec(Target("y", "regression", ("a", "b", "c")), f"id < {size}")
        for size in sizes
    ]
    with spark_settings(spark, {boosting.SHARD_ROWS_SETTING: str(shard_rows)}):
        models = boosting.fit_tree_models(df, specs, TREE_SETTINGS)
    return [
        (
            model.mean,
            model.gains,
            [array.tolist() for tree in model.trees for array in tree],
        )
        for model in models
    ]


def get_latest_job_id(spark) -> int:
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup())


def test_sharded_training_does_not_run_one_job_per_level(spark):
    expected = fit_model_params(spark, 3_000, 3_000, 1_200)
    start_job_id = get_latest_job_id(spark)
    assert fit_model_params(spark, 1_000, 3_000, 1_200) == expected
    assert get_latest_job_id(spark) - start_job_id < TREE_SETTINGS.n_trees


def test_fallback_without_shared_mount_produces_same_trees(spark, monkeypatch):
    expected = fit_model_params(spark, 3_000, 3_000, 1_200)
    monkeypatch.setattr(boosting.files, "full_uri", lambda *_: "s3a://bucket/shared")
    monkeypatch.setattr(boosting, "MERGE_FAN_IN", 2)
    assert boosting._barrier_slots(spark) == 0
    assert fit_model_params(spark, 1_500, 3_000, 1_200) == expected


def test_all_reduce_returns_sum_to_every_worker_for_varying_array_lengths(tmp_path):
    def run_worker(worker_id: str) -> list:
        reducer = FileAllReduce(str(tmp_path), worker_id, ["1", "2", "4"])
        totals = []
        for step in range(100):
            reducer.offer(np.full(1 + step % 7 * 3_000, step * int(worker_id)))
            totals.append(set(reducer.total().tolist()))
        return totals

    with ThreadPoolExecutor(3) as pool:
        assert (
            list(pool.map(run_worker, "124"))
            == [[{7 * step} for step in range(100)]] * 3
        )


def test_all_reduce_times_out_on_partially_written_file(tmp_path, monkeypatch):
    monkeypatch.setattr(lockstep, "PATIENCE_SECONDS", 0.05)
    first, second = (
        FileAllReduce(str(tmp_path), worker_id, ["a", "b"]) for worker_id in "ab"
    )
    for reducer in (first, second):
        reducer.offer(np.ones(4))
    path = tmp_path / "b-1"
    path.write_bytes(path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(TimeoutError, match="No sums arrived"):
        first.total()


def test_folds_exceeding_barrier_capacity_are_trained_in_batches(spark, monkeypatch):
    sizes = (3_000, 500, 1_000, 1_500, 2_000, 2_500)
    batch_sizes = []
    grow_in_step = boosting._grow_in_step
    expected = fit_model_params(spark, 3_000, *sizes)
    monkeypatch.setattr(boosting, "_barrier_slots", lambda _: 2)
    monkeypatch.setattr(
        boosting,
        "_grow_in_step",
        lambda *args: batch_sizes.append(len(args[-1])) or grow_in_step(*args),
    )
    assert fit_model_params(spark, 250, *sizes) == expected
    assert batch_sizes == [1, 2, 1]
