"""Naive baseline forecasts that trained models should outperform."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from panelcast.operators.windows import WindowFeature


def trailing_forecast(stat: str, games: int) -> WindowFeature:
    """Define ``pred_<stat>``: the stat's mean over the player's previous ``games`` rows, or null if none has a value."""
    return WindowFeature(
        stat, "mean", games, include_current=False, alias=f"pred_{stat}"
    )


def player_averages(logs: DataFrame, stat: str, output_col: str) -> DataFrame:
    """Return the mean of ``stat`` per ``player_id`` as ``output_col``, ignoring rows with a missing player or stat."""
    return (
        logs.dropna(subset=["player_id", stat])
        .groupBy("player_id")
        .agg(avg(stat).alias(output_col))
    )
