"""Tests and reference SQL for evaluating published predictions against actual results."""

import duckdb
import pandas as pd
import pyarrow.parquet as pq

from panelcast.cli import main
from panelcast.functions.reshape import create_small_dataframe
from panelcast.operators.grading import evaluate_predictions, summarize_evaluation
from tests.support import day, make_game_logs

GRADES_SQL = """
    SELECT player_id, game_id,
           CASE WHEN pred_targets IS NULL THEN 'not_forecast' WHEN row_id IS NOT NULL THEN 'graded'
                WHEN game_id IN (SELECT game_id FROM results) THEN 'absent' ELSE 'pending' END AS status,
           pred_receptions, pred_targets, r.receptions, r.targets,
           pred_receptions - r.receptions AS err_receptions, pred_targets - r.targets AS err_targets
    FROM published FULL JOIN (
        SELECT row_id, player_id, game_id, coalesce(receptions, 0) AS receptions, coalesce(targets, 0) AS targets
        FROM results SEMI JOIN published USING (game_id)
    ) r USING (player_id, game_id)"""


def test_evaluation_assigns_and_summarizes_every_status(spark):
    stats = make_game_logs(
        spark,
        player_id=["a", "a", "c", "d", None, "a"],
        game_id=["g", "g", "g", "g", "later", "other"],
        rec=[5, 9, None, 2, 1, 1],
        loaded_at=[day(3), *[day(2)] * 5],
    )
    predictions = [
        ("a", "g", 4.0),
        ("b", "g", 1.0),
        ("c", "g", 3.0),
        ("e", "later", 2.0),
    ]
    evaluation_df = evaluate_predictions(
        create_small_dataframe(
            spark, predictions, "player_id STRING, game_id STRING, pred_rec DOUBLE"
        ),
        stats,
    )
    assert sorted(evaluation_df.collect()) == [
        ("a", "g", "graded", 4, 5, -1),
        ("b", "g", "absent", 1, None, None),
        ("c", "g", "graded", 3, 0, 3),
        ("d", "g", "not_forecast", None, 2, None),
        ("e", "later", "pending", 2, None, None),
    ]
    expected_summary = [
        ("absent", 1, None),
        ("graded", 2, 2),
        ("not_forecast", 1, None),
        ("pending", 1, None),
    ]
    assert sorted(summarize_evaluation(evaluation_df).collect()) == expected_summary


def test_cli_grade_overwrites_previous_output(spark, tmp_path, caplog):
    make_game_logs(spark, targets=[3]).write.parquet(f"{tmp_path}/stats")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("predictions", "stats", "output")
    ]
    for prediction in (1.5, 7.0):
        (tmp_path / "predictions").write_text(
            f"game_id,player_id,pred_targets\ng1,p1,{prediction}\n"
        )
        main(["grade", *path_args])
    assert pd.concat(
        map(pd.read_csv, (tmp_path / "output").glob("*.csv"))
    ).err_targets.tolist() == [4]
    assert "mae_targets" in caplog.text
