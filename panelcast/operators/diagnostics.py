"""Diagnostics for window features: forecast error, target leakage and drift at scoring time."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.names import GAME_ORDER, WINDOW_STATS, quote_identifier
from panelcast.functions.numbers import fill_missing_numeric
from panelcast.functions.reshape import create_small_dataframe, stack_records, text
from panelcast.operators.windows import (
    DEFAULT_WIDTHS,
    add_window_features,
    build_window_features,
)

# A standard deviation this small, relative to the mean, is floating-point noise in a constant column.
NUMERIC_TOLERANCE = 1e-12


def compare_windows(
    logs: DataFrame,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    stats: Sequence[str] = WINDOW_STATS,
) -> DataFrame:
    """Compute the mean absolute error of each rolling and weighted mean as a forecast of a player's next value.

    A player's first row and missing values are not scored; a missing forecast counts as 0.
    """
    features = build_window_features(widths=widths, stats=stats, include_current=False)
    valid_logs = logs.filter("player_id IS NOT NULL").select(
        "player_id", *GAME_ORDER, *stats
    )
    forecasts = add_window_features(valid_logs, features, position="game_no").filter(
        "game_no > 1"
    )
    errors = forecasts.selectExpr(
        *(f"count({stat}) AS n_{stat}" for stat in stats),
        *(
            f"sum(abs({feature.stat} - coalesce({feature.name}, 0D))) AS {feature.name}"
            for feature in features
        ),
    )
    records = (
        {
            "stat": text(feature.stat),
            "width": str(feature.width),
            "method": text(feature.measure),
            "n_rows": f"n_{feature.stat}",
            "mae": f"try_divide({feature.name}, n_{feature.stat})",
        }
        for feature in features
    )
    return stack_records(errors, records)


def measure_leakage(
    logs: DataFrame, targets: Sequence[str], widths: Sequence[int] = DEFAULT_WIDTHS
) -> DataFrame:
    """Correlate each target with its own window features, both including and excluding the current game."""
    features = build_window_features(widths=widths, stats=targets)
    pregame = [
        replace(feature, include_current=False, alias=f"pregame_{feature.name}")
        for feature in features
    ]
    feature_df = fill_missing_numeric(
        add_window_features(
            logs.select("player_id", *GAME_ORDER, *targets), features + pregame
        )
    )
    column_sets = [
        {"label": cur.stat, "with_game": cur.name, "pregame": pre.name}
        for cur, pre in zip(features, pregame)
    ]
    correlations = [
        f"try_divide(covar_samp(label, {variant}), {_spread('label')} * {_spread(variant)}) AS corr_{variant}"
        for variant in ("with_game", "pregame")
    ]
    report_rows = [
        (index, feature.stat, feature.name) for index, feature in enumerate(features)
    ]
    report = create_small_dataframe(
        logs.sparkSession, report_rows, "record INT, target STRING, feature STRING"
    )
    return report.join(
        _aggregate_column_sets(feature_df, column_sets, correlations), "record", "left"
    ).drop("record")


def measure_feature_shift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean shift from training to scoring, in training standard deviations."""
    column_sets = [{"value": quote_identifier(name)} for name in features]
    train_stats = _aggregate_column_sets(
        training,
        column_sets,
        ["avg(value) AS train_mean", f"{_spread('value')} AS train_std"],
    )
    return (
        create_small_dataframe(
            training.sparkSession,
            list(enumerate(features)),
            "record INT, feature STRING",
        )
        .join(train_stats, "record", "left")
        .join(
            _aggregate_column_sets(scoring, column_sets, ["avg(value) AS slate_mean"]),
            "record",
            "left",
        )
        .selectExpr(
            "* EXCEPT (record)",
            "try_divide(slate_mean - train_mean, train_std) AS shift",
        )
    )


def _aggregate_column_sets(
    df: DataFrame, column_sets: Sequence[dict[str, str]], agg_exprs: Sequence[str]
) -> DataFrame:
    """Apply the same aggregations to each column set, identified by its index in the ``record`` column."""
    records = (
        {"record": str(index), **column_set}
        for index, column_set in enumerate(column_sets)
    )
    return stack_records(df, records).groupBy("record").agg(*map(expr, agg_exprs))


def _spread(column: str) -> str:
    return f"if(stddev_samp({column}) <= {NUMERIC_TOLERANCE}D * abs(avg({column})), 0D, stddev_samp({column}))"
