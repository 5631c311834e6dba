"""Evaluate published predictions against actual results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, max_by, struct

from panelcast.functions.names import canonical_name, quote_identifier, require_columns
from panelcast.operators.joins import join_null_safe, semi_join
from panelcast.operators.maintenance import LINE_KEYS, LINE_VERSION
from panelcast.operators.normalize import normalize_logs, with_row_id


def get_predicted_targets(predictions: DataFrame) -> list[str]:
    """Return the targets that have a ``pred_<target>`` column."""
    return [
        name.removeprefix("pred_")
        for name in predictions.columns
        if name.startswith("pred_")
    ]


def evaluate_predictions(predictions: DataFrame, feed: DataFrame) -> DataFrame:
    """Full outer join predictions with the actuals of the predicted games, returning one row per player and game.

    Actuals come from the most recently loaded line in ``feed``, with 0 for missing stats. ``status`` is 'graded' if
    both exist, 'not_forecast' if there is no prediction, 'absent' if the game was played without the player, and
    'pending' if the game has no results yet. ``err_<target>`` is the prediction minus the actual. Duplicate
    predictions are averaged.
    """
    targets = get_predicted_targets(predictions)
    pred_cols = _prefixed_columns("pred_", targets)
    forecasts = predictions.groupBy(*LINE_KEYS).agg(
        struct(*(expr(f"avg({name}) AS {name}") for name in pred_cols))
    )
    forecasts = forecasts.toDF(*LINE_KEYS, "_forecast")
    actuals = _get_latest_actuals(
        semi_join(with_row_id(normalize_logs(feed)), predictions, "game_id"), targets
    )
    played_games = actuals.select("game_id", lit(True).alias("_played")).distinct()
    joined = join_null_safe(
        forecasts.join(actuals, list(LINE_KEYS), "full"), played_games, ["game_id"]
    )
    status_expr = """CASE WHEN _forecast IS NULL THEN 'not_forecast' WHEN _result IS NOT NULL THEN 'graded'
        WHEN _played THEN 'absent' ELSE 'pending' END AS status"""
    error_exprs = (
        f"_forecast.{pred_col} - _result.{actual_col} AS {error_col}"
        for pred_col, actual_col, error_col in zip(
            pred_cols,
            map(quote_identifier, targets),
            _prefixed_columns("err_", targets),
        )
    )
    return joined.selectExpr(
        *LINE_KEYS, status_expr, "_forecast.*", "_result.*", *error_exprs
    )


def summarize_evaluation(evaluation: DataFrame) -> DataFrame:
    """Return ``n_rows`` per ``status`` and, for graded rows, each target's mean absolute error."""
    targets = get_predicted_targets(evaluation)
    column_pairs = zip(
        _prefixed_columns("err_", targets), _prefixed_columns("mae_", targets)
    )
    mae_exprs = (
        expr(f"avg(abs({error_col})) AS {mae_col}")
        for error_col, mae_col in column_pairs
    )
    return evaluation.groupBy("status").agg(count("*").alias("n_rows"), *mae_exprs)


def _get_latest_actuals(logs: DataFrame, targets: Sequence[str]) -> DataFrame:
    require_columns(
        logs.columns, map(canonical_name, targets), "The stats hold no results for"
    )
    stats = (
        expr(f"coalesce(double({quote_identifier(canonical_name(name))}), 0D)").alias(
            name
        )
        for name in targets
    )
    version = struct(*(name for name in LINE_VERSION if name in logs.columns))
    return (
        logs.dropna(subset=LINE_KEYS)
        .groupBy(*LINE_KEYS)
        .agg(max_by(struct(*stats), version).alias("_result"))
    )


def _prefixed_columns(prefix: str, targets: Sequence[str]) -> list[str]:
    return [quote_identifier(prefix + target) for target in targets]
