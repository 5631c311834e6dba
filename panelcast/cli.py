"""Command-line interface: ``train``, ``train-feed``, ``tune``, ``predict``, ``forecast`` and ``grade``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.dates import has_string_dates, with_game_date
from panelcast.models.targets import DEFAULT_TARGETS, split_targets
from panelcast.models.trees import TreeSettings
from panelcast.operators.features import FeatureSettings
from panelcast.operators.folds import DEFAULT_FOLDS
from panelcast.operators.windows import DEFAULT_WIDTHS
from panelcast.season import (
    run_feed_training,
    run_forecast,
    run_grading,
    run_prediction,
    run_training,
    run_tuning,
)
from panelcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "games": _read_optional_table(spark, args, "games"),
        "resume": args.resume,
        **_get_training_options(spark, args),
    }
    run_training(
        spark, args.data, args.season, args.targets, args.models, **options
    ).show(truncate=False)


def _train_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    feed_df = spark.read.parquet(args.feed).withColumnRenamed(args.id_column, "row_id")
    report_df = run_feed_training(
        feed_df,
        args.targets,
        args.models,
        args.quarantine,
        **_get_training_options(spark, args),
    )
    report_df.show(truncate=False)


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    candidates = [
        TreeSettings(max_depth=depth, n_trees=count)
        for depth in args.depths
        for count in args.tree_counts
    ]
    options = {"n_folds": args.folds, **_get_input_options(spark, args)}
    run_tuning(
        spark, args.data, args.season, args.target, candidates, args.models, **options
    ).show(len(candidates))


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        name: getattr(args, name)
        for name in ("next_only", "slate_only", "probabilities")
    }
    options.update(
        _get_input_options(spark, args),
        games=_read_optional_table(spark, args, "games"),
    )
    options.update(targets=args.targets and split_targets(args.targets))
    run_prediction(
        spark, args.data, args.season, args.models, args.slate, args.output, **options
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        name: getattr(args, name)
        for name in ("both_sides", "next_only", "slate_only", "as_of")
    }
    options.update(_get_training_options(spark, args))
    forecast = run_forecast(
        spark, args.data, args.season, args.targets, args.models, args.output, **options
    )
    forecast.report.show(truncate=False)


def _grade(spark: SparkSession, args: argparse.Namespace) -> None:
    run_grading(
        args.predictions, _read_optional_table(spark, args, "stats"), args.output
    )


def _get_input_options(spark: SparkSession, args: argparse.Namespace) -> dict[str, Any]:
    return {
        "defense": _read_optional_table(spark, args, "defense"),
        "date_formats": args.date_formats,
    }


def _get_training_options(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, Any]:
    return {
        **_get_input_options(spark, args),
        "settings": FeatureSettings(
            widths=tuple(args.widths), include_current=not args.pregame
        ),
        "trees": TreeSettings(
            **{field.name: getattr(args, field.name) for field in fields(TreeSettings)}
        ),
        "n_folds": args.folds,
    }


def _read_optional_table(
    spark: SparkSession, args: argparse.Namespace, option: str
) -> DataFrame | None:
    if not getattr(args, option):
        return None
    df = spark.read.parquet(getattr(args, option))
    return with_game_date(df, args.date_formats) if has_string_dates(df) else df


def _build_parser() -> argparse.ArgumentParser:
    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument(
        "--date-formats",
        nargs="+",
        default=(),
        help="further forms of text dates: 'DD.MM.YYYY hh:mm'",
    )

    models = argparse.ArgumentParser(add_help=False, parents=[dates])
    models.add_argument("--models", required=True, help="folder of the stored models")
    models.add_argument(
        "--defense", help="Parquet table of defense ratings, dated or not"
    )

    inputs = argparse.ArgumentParser(add_help=False, parents=[models])
    inputs.add_argument("--data", required=True, help="folder of the input tables")
    inputs.add_argument("--season", type=int, required=True)

    games = argparse.ArgumentParser(add_help=False)
    games.add_argument("--games", help="Parquet table of game context, dated or not")

    training = argparse.ArgumentParser(add_help=False)
    training.add_argument(
        "--targets",
        nargs="+",
        default=DEFAULT_TARGETS,
        help="separated by spaces or commas",
    )
    training.add_argument(
        "--widths",
        nargs="+",
        type=int,
        default=DEFAULT_WIDTHS,
        help="window widths, in games",
    )
    training.add_argument(
        "--pregame",
        action="store_true",
        help="keep each game's own stats out of its features",
    )
    training.add_argument(
        "--folds",
        type=int,
        default=DEFAULT_FOLDS,
        help="validation folds; 0 skips validation",
    )
    trees = training.add_argument_group("boosted trees")
    for field in fields(TreeSettings):
        trees.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )

    scoring = argparse.ArgumentParser(add_help=False)
    scoring.add_argument(
        "--output", required=True, help="folder for the predictions as CSV"
    )
    scoring.add_argument(
        "--next-only",
        action="store_true",
        help="score only each player's first future game",
    )
    scoring.add_argument(
        "--slate-only",
        action="store_true",
        help="leave out history rows of the slate's games",
    )

    parser = argparse.ArgumentParser(
        prog="panelcast", description="Forecast players' next-game statistics."
    )
    commands = parser.add_subparsers(required=True)

    train = commands.add_parser(
        "train",
        parents=[inputs, games, training],
        help="train and store one model per target",
    )
    train.add_argument(
        "--resume",
        action="store_true",
        help="keep the models that this same training already stored",
    )
    train.set_defaults(run=_train)

    feed = commands.add_parser(
        "train-feed", parents=[models, training], help="train on all of a raw feed"
    )
    feed.add_argument(
        "--feed",
        required=True,
        help="Parquet table of stat lines, under any known column names",
    )
    feed.add_argument(
        "--id-column",
        default="row_id",
        help="the column that orders a player's lines of one date",
    )
    feed.add_argument(
        "--quarantine",
        required=True,
        help="new folder for the lines with an invalid date",
    )
    feed.set_defaults(run=_train_feed)

    tune = commands.add_parser(
        "tune", parents=[inputs], help="choose the depth and number of a target's trees"
    )
    tune.add_argument("--target", default="rec_yards")
    tune.add_argument("--depths", nargs="+", type=int, default=(3, 6))
    tune.add_argument("--tree-counts", nargs="+", type=int, default=(50, 100, 300))
    tune.add_argument(
        "--folds", type=int, default=DEFAULT_FOLDS, help="validation folds"
    )
    tune.set_defaults(run=_tune)

    predict = commands.add_parser(
        "predict", parents=[inputs, games, scoring], help="score a CSV slate"
    )
    predict.add_argument(
        "--slate", required=True, help="CSV file or folder of the rows to score"
    )
    predict.add_argument("--targets", nargs="+", help="default: every stored model")
    predict.add_argument(
        "--probabilities",
        action="store_true",
        help="also give the classifiers' probabilities",
    )
    predict.set_defaults(run=_predict)

    forecast = commands.add_parser(
        "forecast", parents=[inputs, training, scoring], help="run a season end to end"
    )
    forecast.add_argument(
        "--both-sides",
        action="store_true",
        help="fill each game with both teams' latest rosters",
    )
    forecast.add_argument(
        "--as-of", help="use only the stats loaded before this date or time"
    )
    forecast.set_defaults(run=_forecast)

    grade = commands.add_parser(
        "grade",
        parents=[dates],
        help="settle published predictions against the results",
    )
    grade.add_argument(
        "--predictions",
        required=True,
        help="CSV file or folder of the published predictions",
    )
    grade.add_argument(
        "--stats",
        required=True,
        help="Parquet table of the stat lines, corrections included",
    )
    grade.add_argument(
        "--output", required=True, help="folder for the graded rows as CSV"
    )
    grade.set_defaults(run=_grade)
    return parser
