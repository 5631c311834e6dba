"""Fixed-size state for each player's current form, updated incrementally without reprocessing history.

Besides ``n_rows``, ``last_game_date`` and the features, the state stores the sort key of the player's latest row, the
stats of the last few rows, and for each weighted mean the number of null rows since its last update.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from panelcast.functions.names import GAME_ORDER
from panelcast.operators.cuts import sort_key
from panelcast.operators.series import WindowAggregate
from panelcast.operators.windows import (
    WindowFeature,
    add_window_features,
    get_feature_names,
)

# Once a mean's weight has decayed to this value, its contribution is below double precision.
NEGLIGIBLE_WEIGHT = 1e-24


def update_form_state(
    logs_df: DataFrame,
    features: Sequence[WindowFeature],
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Return each player's state after applying ``logs_df``, whose rows must sort after any already in ``state_df``."""
    if not all(feature.include_current for feature in features):
        raise ValueError("Current form includes the latest row")
    ewm_features = _get_ewm_features(features)
    stats = dict.fromkeys(feature.stat for feature in features)
    input_cols = (
        col(mean.stat).alias(_input_column_name(mean)) for mean in ewm_features
    )
    input_df = logs_df.select(
        "player_id",
        *GAME_ORDER,
        *stats,
        *input_cols,
        lit(0).alias("_age"),
        lit(1).alias("_rows"),
    )
    if state_df is not None:
        input_df = input_df.unionByName(
            _build_seed_rows(state_df, features), allowMissingColumns=True
        )
    features_df = add_window_features(
        input_df.withColumn("_stats", struct(*stats)),
        [
            (
                replace(feature, stat=_input_column_name(feature), alias=feature.name)
                if feature in ewm_features
                else feature
            )
            for feature in features
        ],
        order=("_age", *GAME_ORDER),
        position="_position",
        frames={
            "_recent": WindowAggregate(
                "collect_list", "_stats", 1 - max(feature.width for feature in features)
            )
        },
    )
    latest_row = max_by(
        struct(
            *get_feature_names(features),
            "_recent",
            sort_key(GAME_ORDER).alias("_place"),
        ),
        "_position",
    )
    gap_exprs = {
        _gap_column_name(mean): F.expr(
            f"count(*) - max(if({_input_column_name(mean)} IS NULL, NULL, _position))"
        )
        for mean in ewm_features
    }
    agg_exprs = {
        "n_rows": F.sum("_rows"),
        "last_game_date": F.max("game_date"),
        "_last": latest_row,
        **gap_exprs,
    }
    players_df = features_df.groupBy("player_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return players_df.select(
        "player_id", "n_rows", "last_game_date", "_last.*", *gap_exprs
    )


def find_players_with_late_data(logs_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return players that cannot be updated incrementally because a new row sorts at or before their last processed row."""
    earliest_df = logs_df.groupBy("player_id").agg(
        F.min(sort_key(GAME_ORDER)).alias("_earliest")
    )
    return (
        earliest_df.join(state_df, "player_id")
        .filter("_earliest <= _place")
        .select("player_id")
    )


def _build_seed_rows(
    state_df: DataFrame, features: Sequence[WindowFeature]
) -> DataFrame:
    """Build synthetic rows that reproduce the state: each weighted mean appears once, followed by its gap of nulls."""
    ewm_features = _get_ewm_features(features)
    offset = col("_back")
    lookback = greatest(
        lit(1), size("_recent"), *map(_rows_since_last_update, ewm_features)
    )
    stat_cols = (
        try_element_at("_recent", -offset)[stat].alias(stat)
        for stat in {feature.stat for feature in features}
    )
    return state_df.withColumn("_back", explode(sequence(lit(1), lookback))).select(
        "player_id",
        col("last_game_date").alias("game_date"),
        *stat_cols,
        *(
            when(offset == _rows_since_last_update(mean), col(mean.name)).alias(
                _input_column_name(mean)
            )
            for mean in ewm_features
        ),
        (-offset).alias("_age"),
        when(offset == 1, col("n_rows")).alias("_rows"),
    )


def _rows_since_last_update(mean: WindowFeature) -> Column:
    """Return the 1-based offset back to the mean's last update, capped where its weight becomes negligible."""
    max_gap = math.ceil(-math.log(NEGLIGIBLE_WEIGHT) * (mean.width + 1) / 2)
    return (least(coalesce(_gap_column_name(mean), lit(0)), lit(max_gap)) + 1).cast(
        "int"
    )


def _get_ewm_features(features: Sequence[WindowFeature]) -> list[WindowFeature]:
    return [feature for feature in features if feature.measure == "ewm"]


def _input_column_name(mean: WindowFeature) -> str:
    return f"_input_{mean.name}"


def _gap_column_name(mean: WindowFeature) -> str:
    return f"_gap_{mean.name}"
