"""Tests for user-supplied files and formats: jobs must process every record or report an error."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_format

from panelcast.cli import main
from panelcast.functions.dates import parse_date
from panelcast.functions.names import SLATE_COLUMNS
from panelcast.functions.reshape import create_small_dataframe
from panelcast.models.store import ModelStore
from panelcast.models.targets import Target, split_targets
from tests.brute_force import folds, table
from tests.support import make_game_logs, values

HEADER = ",".join(SLATE_COLUMNS) + "\n"
RECORD = "p,Pat,g,2023-12-24,A,B\n"
MULTILINE_RECORD = 'p,"Pat\nAce",g,2023-12-24,A,B\n'

# These malformed records are synthetic.
MALFORMED_RECORDS = {
    "unclosed quote": 'p,"Pat,g,2023-12-24,A,B\n',
    "unclosed last field": 'p,Pat,g,2023-12-24,A,"B\n',
    "unclosed after a closed one": MULTILINE_RECORD
    + 'p,6\'2",g,2023-12-24,A,B\np,Pat,g,2023-12-24,A,"B\n',
    "two unclosed quotes": 'p,"Pat,g,2023-12-24,A,B\n' * 2,
    "short record": "p,Pat,g,2023-12-24,A\n",
    "long record": "p,Pat,g,2023-12-24,A,B,C\n",
    "short record after two lines": MULTILINE_RECORD + "p,Pat\n",
}


def test_custom_date_formats_take_precedence_over_defaults(spark):
    dates = {
        " 2023-12-24 13:00 ": datetime(2023, 12, 24, 13),
        "24.12.2023 (moved?)": datetime(2023, 12, 24),
        "01/02/2023": datetime(2023, 2, 1),
        "2023-12-24": datetime(2023, 12, 24),
        "24x12.2023 (moved?)": None,
        "2023-12-24 24:00": None,
        "30/02/2023": None,
    }
    df = create_small_dataframe(
        spark, list(enumerate(dates)), "row_id INT, text STRING"
    )
    parsed = parse_date(
        col("text"), formats=["YYYY-MM-DD hh:mm", "DD.MM.YYYY (moved?)", "DD/MM/YYYY"]
    )
    assert values(df.withColumn("date", parsed), "date") == list(dates.values())
    with pytest.raises(ValueError, match="needs YYYY, MM and DD"):
        parse_date(col("text"), formats=["%Y-%m-%d"])


def test_splits_comma_separated_targets():
    assert split_targets("a, b,") == ["a", "b"]
    assert split_targets(["a,b", Target("c,d")]) == ["a", "b", Target("c,d")]


@pytest.mark.parametrize(
    "command",
    ["train --data {0} --season 2023", "train-feed --feed {1} --quarantine {0}/bad"],
)
def test_cli_accepts_date_formats_and_comma_separated_targets(spark, tmp_path, command):
    logs = make_game_logs(spark, rec=[1, 2, 4], targets=[2, 3, 5])
    logs = logs.withColumn("game_date", date_format("game_date", "dd.MM.yyyy"))
    logs.write.parquet(f"{tmp_path}/player_stats.parquet")
    options = f"--models {tmp_path}/models --targets receptions,targets --date-formats DD.MM.YYYY --folds 0"
    main(
        f"{command} {options}".format(
            tmp_path, tmp_path / "player_stats.parquet"
        ).split()
    )
    models = ModelStore(spark, f"{tmp_path}/models").load()
    assert list(models) == ["receptions", "targets"] and not any(
        entry.model.is_constant for entry in models.values()
    )
