"""Form features: rolling means, rolling standard deviations and exponentially weighted means (EWM) of player stats."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.functions.names import (
    GAME_ORDER,
    LABEL_KEYS,
    WINDOW_STATS,
    quote_identifier,
)
from panelcast.operators.joins import join_null_safe
from panelcast.operators.series import WindowAggregate, Series
from panelcast.operators.smoothing import RollingMean, WeightedMean, with_weighted_means

DEFAULT_WIDTHS = (3, 5, 8)

# Output column name template for each measure.
NAME_FORMATS = {
    "mean": "{stat}_roll{width}_mean",
    "std": "{stat}_roll{width}_std",
    "ewm": "{stat}_ewm{width}",
}
_AGGREGATES = {"mean": "avg", "std": "stddev_samp"}


@dataclass(frozen=True)
class WindowFeature:
    """Specification of a window feature over a single stat column.

    'mean' and 'std' cover the last ``width`` rows. Missing values count toward the window size but
    are not aggregated, and 'std' is 0 with fewer than two values. 'ewm' covers the full history, with
    ``width`` as its span. If ``include_current`` is false, the window ends at the previous row to
    prevent target leakage from the current game.
    """

    stat: str
    measure: str
    width: int
    include_current: bool = True
    alias: str | None = None

    def __post_init__(self) -> None:
        if self.measure not in NAME_FORMATS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {', '.join(NAME_FORMATS)}"
            )
        if self.width < 1:
            raise ValueError(f"A window needs a width of at least 1, not {self.width}")

    @property
    def name(self) -> str:
        return self.alias or NAME_FORMATS[self.measure].format(
            stat=self.stat, width=self.width
        )


@dataclass(frozen=True)
class SameDateAggregate:
    """An aggregate of one column grouped by player and date, with null-safe key matching."""

    function: str
    column: str


def build_window_features(
    measures: Sequence[str] = ("mean", "ewm"),
    widths: Sequence[int] = DEFAULT_WIDTHS,
    stats: Sequence[str] = WINDOW_STATS,
    include_current: bool = True,
) -> list[WindowFeature]:
    """Build a feature for every combination, ordered by width, then stat, then measure."""
    return [
        WindowFeature(stat, measure, width, include_current)
        for width in dict.fromkeys(widths)
        for stat in stats
        for measure in measures
    ]


def get_feature_names(features: Sequence[WindowFeature]) -> list[str]:
    """Return the feature column names, in order."""
    return [feature.name for feature in features]


def add_window_features(
    logs: DataFrame,
    features: Sequence[WindowFeature],
    group_col: str = "player_id",
    order: Sequence[str] = GAME_ORDER,
    position: str | None = None,
    same_date: Mapping[str, SameDateAggregate] | None = None,
    frames: Mapping[str, WindowAggregate] | None = None,
    lookups: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Add ``features`` to normalized game logs. Rows with a null ``group_col`` get null features.

    The same pass can add a 1-based row number per group (named by ``position``), ``same_date`` aggregates
    and extra window ``frames``. Spark cannot prune columns across the EWM pass, so select only the required
    columns first. Each entry in ``lookups`` maps a column name to the join that adds it. These joins run
    before the feature columns widen the rows.
    """
    logs = logs.drop(*get_feature_names(features))
    series = Series.of(logs, [group_col], order)
    lookups = lookups or {}
    for lookup in lookups.values():
        series = series.with_joined(lookup)
    agg_exprs = {
        name: f"{agg.function}({quote_identifier(agg.column)})"
        for name, agg in (same_date or {}).items()
    }
    dates_colocated = (group_col, order[0]) == LABEL_KEYS and not series.is_sliced
    if agg_exprs and not dates_colocated:
        per_date = logs.groupBy(*LABEL_KEYS).agg(
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
        )
        series = series.with_joined(lambda df: join_null_safe(df, per_date, LABEL_KEYS))

    series = _with_window_aggregates(series, features, frames)
    output_exprs = [
        *_build_output_expressions(logs, features, group_col),
        *map(quote_identifier, (*(frames or ()), *lookups)),
    ]
    if position:
        series = series.with_position(position)
        output_exprs.append(
            f"if({quote_identifier(group_col)} IS NULL, NULL, {position}) AS {position}"
        )
    if agg_exprs and dates_colocated:
        series = series.with_tied_aggregates(agg_exprs)
    return (
        _with_ewm_features(series, features)
        .to_rows()
        .selectExpr(*output_exprs, *map(quote_identifier, agg_exprs))
    )


def latest_window_features(
    logs: DataFrame,
    features: Sequence[WindowFeature],
    group_col: str = "player_id",
    order: Sequence[str] = GAME_ORDER,
) -> DataFrame:
    """Return the latest row of each non-null group with its ``features`` and the group's row count as ``n_rows``."""
    keyed_logs = logs.filter(col(quote_identifier(group_col)).isNotNull())
    series = (
        _with_window_aggregates(Series.of(keyed_logs, [group_col], order), features)
        .with_position("n_rows")
        .with_last_flag("_is_last")
    )
    latest_df = _with_ewm_features(series, features).to_rows().filter("_is_last")
    return latest_df.selectExpr(
        "n_rows", *_build_output_expressions(logs, features, group_col)
    )


def _with_window_aggregates(
    series: Series,
    features: Sequence[WindowFeature],
    extra_frames: Mapping[str, WindowAggregate] | None = None,
) -> Series:
    frames = dict(extra_frames or {})
    ewm_pass_means = _rolling_means_for_ewm_pass(features)
    for feature in features:
        if feature.measure in _AGGREGATES and feature.name not in ewm_pass_means:
            end = 0 if feature.include_current else -1
            frames[feature.name] = WindowAggregate(
                _AGGREGATES[feature.measure], feature.stat, end + 1 - feature.width, end
            )
    return series.with_frames(frames)


def _with_ewm_features(series: Series, features: Sequence[WindowFeature]) -> Series:
    ewm_specs = {
        feature.name: WeightedMean(feature.stat, feature.width, feature.include_current)
        for feature in features
        if feature.measure == "ewm"
    }
    return with_weighted_means(series, ewm_specs, _rolling_means_for_ewm_pass(features))


def _rolling_means_for_ewm_pass(
    features: Sequence[WindowFeature],
) -> dict[str, RollingMean]:
    """Return the rolling means to compute in the EWM pass, or an empty dict if there are no EWM features."""
    if not any(feature.measure == "ewm" for feature in features):
        return {}
    return {
        feature.name: RollingMean(feature.stat, feature.width, feature.include_current)
        for feature in features
        if feature.measure == "mean"
    }


def _build_output_expressions(
    logs: DataFrame, features: Sequence[WindowFeature], group_col: str
) -> list[str]:
    def build_feature_expression(feature: WindowFeature) -> str:
        name = quote_identifier(feature.name)
        value = (
            f"coalesce({name}, 0D)" if feature.measure == "std" else f"double({name})"
        )
        return f"if({quote_identifier(group_col)} IS NULL, NULL, {value}) AS {name}"

    return [
        *map(quote_identifier, logs.columns),
        *map(build_feature_expression, features),
    ]
