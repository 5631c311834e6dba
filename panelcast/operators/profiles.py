"""Data profiling and quality checks to run on game logs before training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, percentile_approx

from panelcast.functions.names import LABEL_KEYS, WINDOW_STATS, quote_identifier
from panelcast.functions.reshape import stack_records, text
from panelcast.operators.folds import QUANTILE_ACCURACY
from panelcast.operators.labels import find_target_column
from panelcast.operators.normalize import normalize_logs
from panelcast.workspace import materialize

COUNT_STATS = ("targets", "receptions", "carries", "rec_tds")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A distinct-count sketch keeps 2 ** 14 hashes, for a standard error below 1%.
SKETCH_SIZE_LOG2 = 14


def count_quality_issues(logs_df: DataFrame) -> DataFrame:
    """Count rows with null keys, duplicate label keys, missing stats and negative counts per season."""
    count_exprs = {
        "n_rows": "count(*)",
        "n_no_player": "count_if(player_id IS NULL)",
        "n_no_game": "count_if(game_id IS NULL)",
        "n_no_date": "count_if(game_date IS NULL)",
        "n_shared_label_key": "if(count(*) > 1, count(*), 0)",
        "n_missing_stat": f"count_if({' OR '.join(f'{stat} IS NULL' for stat in WINDOW_STATS)})",
        "n_negative_count": f"count_if(least({', '.join(COUNT_STATS)}) < 0)",
    }
    per_key_df = logs_df.groupBy("season", *LABEL_KEYS).agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items())
    )
    return per_key_df.groupBy("season").agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )


def profile_labels(feed_df: DataFrame, model_types: Mapping[str, str]) -> DataFrame:
    """Report the model type, presence in the feed and label statistics for each target in ``model_types``."""
    target_cols = {
        target: find_target_column(feed_df.columns, target) for target in model_types
    }

    def build_profile_expr(target: str) -> str:
        value = f"double({quote_identifier(target_cols[target]) if target_cols[target] else 'NULL'})"
        label = f"coalesce({value}, 0D)"
        return f"""named_struct(
            'target', {text(target)}, 'model_type', {text(model_types[target])}, 'is_present', {bool(target_cols[target])},
            'n_missing', count_if({value} IS NULL),
            'label_min', min({label}), 'label_mean', avg({label}), 'label_max', max({label}))"""

    profiles_df = normalize_logs(feed_df).agg(
        F.expr(f"array({', '.join(map(build_profile_expr, model_types))}) AS profiles")
    )
    return profiles_df.select(inline("profiles"))


def stat_quantiles(
    logs_df: DataFrame, by: Sequence[str], stats: Sequence[str] = WINDOW_STATS
) -> DataFrame:
    """Compute the exact non-null count and approximate quantiles per group and ``stat``, omitting all-null stats."""
    probabilities = list(QUANTILES.values())
    quantiles_df = logs_df.groupBy(*by).agg(
        *(count(stat).alias(f"n_{stat}") for stat in stats),
        *(
            percentile_approx(stat, probabilities, QUANTILE_ACCURACY).alias(stat)
            for stat in stats
        ),
    )
    records = (
        {
            "stat": text(stat),
            "n_values": f"n_{stat}",
            **{name: f"{stat}[{i}]" for i, name in enumerate(QUANTILES)},
        }
        for stat in stats
    )
    return stack_records(quantiles_df, records, keep=by).filter("n_values > 0")


def estimate_panel_size(logs_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct players, games and teams per season, plus an overall row with a null season.

    The overall estimates merge the per-season sketches, so the logs are scanned only once.
    """
    distinct_cols = {"n_players": "player_id", "n_games": "game_id", "n_teams": "team"}
    # Hash the values first because the sketch ignores empty strings.
    sketch_exprs = (
        F.expr(
            f"theta_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_SIZE_LOG2}) AS {name}"
        )
        for name, column in distinct_cols.items()
    )
    sketches_df = materialize(
        logs_df.groupBy("season").agg(count("*").alias("n_rows"), *sketch_exprs)
    )
    overall_df = sketches_df.agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(
            F.expr(f"theta_union_agg({name}, {SKETCH_SIZE_LOG2}) AS {name}")
            for name in distinct_cols
        ),
    )
    estimate_exprs = (
        f"theta_sketch_estimate({name}) AS {name}" for name in distinct_cols
    )
    return sketches_df.unionByName(overall_df, allowMissingColumns=True).selectExpr(
        "season", "n_rows", *estimate_exprs
    )
