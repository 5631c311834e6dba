"""Build the model feature table from a stats feed and optional context tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.names import (
    GAME_ORDER,
    IDENTIFIERS,
    quote_identifier,
    require_columns,
)
from panelcast.operators.context import (
    GAME_METRIC_SOURCES,
    add_context,
    build_context_lookups,
)
from panelcast.operators.normalize import normalize_logs, with_row_id
from panelcast.operators.windows import (
    DEFAULT_WIDTHS,
    NAME_FORMATS,
    SameDateAggregate,
    WindowFeature,
    add_window_features,
    get_feature_names,
    build_window_features,
)

# Context columns included in the default features when available.
CONTEXT_FEATURES = (
    "team_implied_total",
    "pace",
    "weather_wind",
    "opp_def_epa_per_play",
    "opp_yac_allowed",
)

# Each interaction is the product of two columns.
INTERACTIONS = {
    "targets_x_team_total": ("targets_roll3_mean", "team_implied_total"),
    "routes_x_snap": ("routes_roll3_mean", "snap_pct_roll3_mean"),
}

FEATURE_KEYS = ("player_id", "game_id", "game_date", "player_name")


@dataclass(frozen=True)
class FeatureSettings:
    """Window feature configuration. A model must use the same settings for training and scoring.

    With ``include_current``, a game's own stats leak into its features. This inflates validation scores,
    because those stats are unknown for future games; disable it to measure true accuracy.
    """

    group_col: str = "player_id"
    widths: tuple[int, ...] = DEFAULT_WIDTHS
    include_current: bool = True


DEFAULT_SETTINGS = FeatureSettings()
PREGAME_SETTINGS = FeatureSettings(include_current=False)


class FeatureTable(NamedTuple):
    """A feature DataFrame and its feature names, in model input order."""

    rows: DataFrame
    names: list[str]


def build_feature_table(
    feed: DataFrame,
    defense: DataFrame | None = None,
    games: DataFrame | None = None,
    *,
    feature_cols: Sequence[str] | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    order: Sequence[str] = GAME_ORDER,
    keep: Sequence[str] = ("row_id",),
    same_date: Mapping[str, SameDateAggregate] | None = None,
    only: Callable[[DataFrame], DataFrame] | None = None,
    lookups: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> FeatureTable:
    """Normalize a feed, add window and context features, and select them as doubles with nulls filled with 0.

    The output contains the ``keep`` columns, any ``same_date`` aggregates, the features and the four
    identifiers. ``feature_cols`` may name any interaction, stat or context column, and any window
    measure at the widths in ``settings``; only the requested features are computed. ``only`` filters
    the rows after the windows are computed and before context is joined; it can read the columns
    added by the ``lookups`` of :func:`add_window_features`.
    """
    logs, same_date = with_row_id(normalize_logs(feed)), same_date or {}
    require_columns(
        logs.columns, (*IDENTIFIERS, settings.group_col), "The game logs lack columns"
    )
    feature_names = feature_cols or get_default_features(logs, defense, games, settings)
    window_features = get_required_window_features(feature_names, settings)

    required_cols = {
        *_include_interaction_inputs(feature_names),
        *keep,
        *order,
        *IDENTIFIERS,
        "opp",
        settings.group_col,
    }
    required_cols.update(
        (feature.stat for feature in window_features),
        (agg.column for agg in same_date.values()),
    )
    # Keep log columns whose names collide with context columns: a collision affects the context column's name.
    required_cols.update(
        GAME_METRIC_SOURCES.values(),
        *(table.columns for table in (defense, games) if table is not None),
    )
    logs = logs.selectExpr(
        *(quote_identifier(name) for name in logs.columns if name in required_cols)
    )

    lookups = {
        **(lookups or {}),
        **build_context_lookups(
            defense, games, {*_include_interaction_inputs(feature_names), *keep}
        ),
    }
    feature_df = add_window_features(
        logs,
        window_features,
        settings.group_col,
        order,
        same_date=same_date,
        lookups=lookups,
    )
    feature_df = only(feature_df) if only else feature_df
    return select_features(
        add_context(feature_df, defense, games), feature_names, (*keep, *same_date)
    )


def get_default_features(
    feed: DataFrame,
    defense: DataFrame | None = None,
    games: DataFrame | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> list[str]:
    """Return the rolling and weighted mean columns, matched by name, followed by the available context features."""
    empty_tables = (
        None if table is None else table.limit(0) for table in (defense, games)
    )
    columns = add_context(normalize_logs(feed), *empty_tables).columns
    n_feed_cols = len(feed.columns)
    candidates = dict.fromkeys(
        [
            *columns[:n_feed_cols],
            *get_feature_names(build_window_features(widths=settings.widths)),
            *columns[n_feed_cols:],
        ]
    )
    window_cols = [
        name
        for name in candidates
        if "ewm" in name or ("roll" in name and "mean" in name)
    ]
    return [*window_cols, *(name for name in CONTEXT_FEATURES if name in columns)]


def get_required_window_features(
    feature_cols: Sequence[str], settings: FeatureSettings
) -> list[WindowFeature]:
    """Return the window features required by ``feature_cols``, directly or as interaction inputs."""
    required_cols = _include_interaction_inputs(feature_cols)
    candidates = build_window_features(
        tuple(NAME_FORMATS), settings.widths, include_current=settings.include_current
    )
    return [feature for feature in candidates if feature.name in required_cols]


def select_features(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> FeatureTable:
    """Add the interactions and select the listed features as doubles, filling nulls with 0."""
    df = add_interactions(df)
    feature_names = list(dict.fromkeys(feature_cols))
    require_columns(df.columns, feature_names, "No such features")
    feature_exprs = (
        f"{_fill_zero_sql(name)} AS {quote_identifier(name)}" for name in feature_names
    )
    passthrough_cols = (
        quote_identifier(name) for name in keep if name not in feature_names
    )
    return FeatureTable(
        df.selectExpr(*passthrough_cols, *feature_exprs, *FEATURE_KEYS), feature_names
    )


def add_interactions(df: DataFrame) -> DataFrame:
    """Add the interaction columns, treating null values and missing input columns as 0."""
    available_cols = set(df.columns)
    products = {
        name: (
            " * ".join(map(_fill_zero_sql, factors))
            if available_cols.issuperset(factors)
            else "0D"
        )
        for name, factors in INTERACTIONS.items()
    }
    return df.withColumns({name: expr(product) for name, product in products.items()})


def _include_interaction_inputs(feature_cols: Sequence[str]) -> set[str]:
    return {
        name
        for feature in feature_cols
        for name in (feature, *INTERACTIONS.get(feature, ()))
    }


def _fill_zero_sql(name: str) -> str:
    return f"coalesce(double({quote_identifier(name)}), 0D)"
