"""Defense tables derived from plays and game logs, for callers who have no ratings of their own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit

from panelcast.functions.numbers import nan_to_null
from panelcast.operators.joins import MAX_BROADCAST_ROWS, join_null_safe
from panelcast.operators.series import Series
from panelcast.operators.windows import WindowFeature, add_window_features
from panelcast.workspace import materialize

SCRIMMAGE_PLAYS = ("pass", "run")

# Round means before ranking so that floating-point summation order cannot break ties.
RANK_DECIMALS = 9


def rate_defenses_by_date(plays: DataFrame) -> DataFrame:
    """Aggregate pass and run plays per defense and date, and rank each date's teams by mean yards allowed."""
    ratings = materialize(_aggregate_by_defense_and_date(plays))
    ranked = ratings
    for metric in (f"{play_type}_yards" for play_type in SCRIMMAGE_PLAYS):
        ranked = join_null_safe(
            ranked, _ranks_by_date(ratings, metric), ["game_date", metric]
        ).drop(metric)
    return ranked


def rate_defenses_before_date(plays: DataFrame, n_games: int = 5) -> DataFrame:
    """Average each defense's metrics over its previous ``n_games`` dates, excluding the current one to avoid leakage."""
    metrics = {"def_epa_per_play": "def_epa", "yac_total": "yac_allowed"}
    features = [
        WindowFeature(stat, "mean", n_games, include_current=False, alias=name)
        for stat, name in metrics.items()
    ]
    ratings = _aggregate_by_defense_and_date(plays).select(
        "team", "game_date", *metrics
    )
    return add_window_features(ratings, features, "team", ["game_date"]).drop(*metrics)


def compute_rolling_yards_allowed(logs: DataFrame, n_games: int = 5) -> DataFrame:
    """Compute each defense's yards allowed per game and their rolling means over the previous ``n_games`` games."""
    stats = ("rec_yards", "rush_yards")
    yards_allowed = (
        logs.dropna(subset=["opp", "game_id", "game_date"])
        .groupBy(col("opp").alias("team"), "game_id", "game_date")
        .agg(*(F.sum(stat).alias(f"{stat}_allowed") for stat in stats))
    )
    features = [
        WindowFeature(
            f"{stat}_allowed", "mean", n_games, False, alias=f"{stat}_prior{n_games}"
        )
        for stat in stats
    ]
    return add_window_features(
        yards_allowed, features, "team", ("game_date", "game_id")
    )


def adjusted_defense_effects(
    logs: DataFrame,
    stat: str = "rec_yards",
    sweeps: int = 10,
    shrinkage: float = 5.0,
    max_broadcast_teams: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Estimate how much of ``stat`` each defense allows above average, adjusted for the players it faced.

    The stat is modeled as a global mean plus a player effect plus an opponent effect. Each of the ``sweeps``
    iterations updates all player effects, then all opponent effects, regularized as if each had ``shrinkage``
    additional average rows. Iterations run on data pre-aggregated by player and opponent, not on the logs.
    """
    matchups = materialize(
        logs.dropna(subset=["player_id", "opp", stat])
        .groupBy("player_id", "opp")
        .agg(count("*").alias("n"), F.sum(stat).alias("total"))
    )
    mean, n_teams = matchups.agg(
        F.sum("total") / F.sum("n"), count_distinct("opp")
    ).first()
    matchups = matchups.select(
        "player_id",
        "opp",
        "n",
        (col("total") - col("n") * (mean or 0.0)).alias("excess"),
    )
    if n_teams <= max_broadcast_teams:
        # A player has at most one row per opponent, so this partitioning is not skewed. Every iteration reuses it.
        matchups = matchups.repartition("player_id")

    def join_effects(key: str, effects: DataFrame) -> DataFrame:
        effects = effects.select(key, "effect")
        if n_teams > max_broadcast_teams:
            return join_null_safe(matchups, effects, [key])
        return matchups.join(
            effects.hint("broadcast" if key == "opp" else "shuffle_hash"), key, "left"
        )

    def estimate_effects(key: str, joined: DataFrame) -> DataFrame:
        effect = expr(f"sum(excess - n * effect) / (sum(n) + {shrinkage!r}D) AS effect")
        return joined.groupBy(key).agg(F.sum("n").alias("n_rows"), effect)

    team_effects = matchups.groupBy("opp").agg(
        F.sum("n").alias("n_rows"), lit(0.0).alias("effect")
    )
    for _ in range(sweeps):
        player_effects = estimate_effects(
            "player_id", join_effects("opp", team_effects)
        )
        team_effects = estimate_effects(
            "opp", join_effects("player_id", player_effects)
        )
    return team_effects.withColumnRenamed("opp", "team")


def _aggregate_by_defense_and_date(plays: DataFrame) -> DataFrame:
    """Aggregate pass and run plays by defense and date after dropping exact duplicates."""
    valid_plays = plays.filter(col("play_type").isin(*SCRIMMAGE_PLAYS)).dropna(
        subset=["def_team", "game_date"]
    )
    mean_yards_exprs = (
        expr(
            f"round(avg(yards_gained) FILTER (WHERE play_type = '{play_type}'), {RANK_DECIMALS}) AS {play_type}_yards"
        )
        for play_type in SCRIMMAGE_PLAYS
    )
    return (
        nan_to_null(valid_plays)
        .distinct()
        .groupBy(col("def_team").alias("team"), "game_date")
        .agg(
            count("*").alias("n_plays"),
            avg("epa").alias("def_epa_per_play"),
            F.sum("yards_after_catch").alias("yac_total"),
            *mean_yards_exprs,
        )
    )


def _ranks_by_date(ratings: DataFrame, metric: str) -> DataFrame:
    """Rank each distinct value of ``metric`` within its date, as 1 plus the number of teams with a lower value."""
    value_counts = (
        ratings.dropna(subset=[metric])
        .groupBy("game_date", metric)
        .agg(count("*").alias("n"))
    )
    running_counts = (
        Series.of(value_counts, ["game_date"], [metric])
        .with_running_sums({"so_far": "n"})
        .to_rows()
    )
    return running_counts.selectExpr(
        "game_date", metric, f"int(so_far - n + 1) AS {metric}_rank"
    )
