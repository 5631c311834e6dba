"""Evaluation metrics for scored :class:`~panelcast.operators.labels.Examples`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from panelcast.functions.names import LABEL_KEYS, quote_identifier
from panelcast.functions.reshape import stack_records, text
from panelcast.operators.joins import join_null_safe
from panelcast.operators.labels import WEIGHT, Examples, label_column_name
from panelcast.operators.series import Series
from panelcast.workspace import materialize


def mean_absolute_errors(
    scored: Examples, forecasts: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pairs`` and ``mae`` per ``forecast``, ``target`` and group.

    ``forecasts`` maps each forecast column to its target. The result is exact, even though the
    prediction-label pairs for a duplicate (player, date) key are never materialized.
    """
    records = (
        {
            "forecast": text(column),
            "target": text(target),
            "value": quote_identifier(column),
            "label": quote_identifier(label_column_name(target)),
        }
        for column, target in forecasts.items()
    )
    predictions_df = stack_records(
        scored.rows, records, keep=(*by, *LABEL_KEYS, WEIGHT)
    )
    by = ("target", *by)
    unique_key_errors_df = predictions_df.filter(f"{WEIGHT} = 1").selectExpr(
        "forecast", *by, WEIGHT, "abs(label - value) AS error"
    )
    duplicate_key_errors_df = _errors_for_repeated_keys(
        predictions_df.filter(f"{WEIGHT} > 1"), scored, forecasts, by
    )
    return (
        unique_key_errors_df.unionByName(duplicate_key_errors_df)
        .groupBy("forecast", *by)
        .agg(F.sum(WEIGHT).alias(WEIGHT), (F.sum("error") / F.sum(WEIGHT)).alias("mae"))
    )


def _errors_for_repeated_keys(
    predictions_df: DataFrame,
    scored: Examples,
    forecasts: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    """Compute each prediction's total absolute error from running sums over its key's sorted labels and predictions.

    The total is the signed difference to all labels, plus twice the distance to the labels below the prediction.
    """
    group_cols = ("forecast", *LABEL_KEYS)
    duplicate_keys_df = (
        scored.rows.filter(f"{WEIGHT} > 1").select(*LABEL_KEYS).distinct()
    )
    records = (
        {"forecast": text(column), "value": quote_identifier(label_column_name(target))}
        for column, target in forecasts.items()
    )
    labels_df = stack_records(
        join_null_safe(scored.labels.rows, duplicate_keys_df, LABEL_KEYS, "left_semi"),
        records,
        keep=LABEL_KEYS,
    )
    value_counts_df = (
        predictions_df.unionByName(labels_df, allowMissingColumns=True)
        .groupBy(*group_cols, "value", *by)
        .agg(
            expr(f"count_if({WEIGHT} IS NULL) AS n_labels"),
            expr(f"count({WEIGHT}) AS n_guesses"),
            expr(f"sum({WEIGHT} * (label - value)) AS difference"),
            expr(f"sum({WEIGHT}) AS {WEIGHT}"),
        )
    )
    series = Series.of(
        value_counts_df, group_cols, ["value"], longest=2 * scored.heaviest
    )
    cumulative = series.with_running_sums(
        {"n_below": "n_labels", "below": "n_labels * value"}
    )
    error_expr = "difference + 2 * n_guesses * (n_below * value - below) AS error"
    return (
        cumulative.to_rows()
        .filter("n_guesses > 0")
        .selectExpr("forecast", *by, WEIGHT, error_expr)
    )


def area_under_curve(
    df: DataFrame, score: str, label: str, by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ROC ``auc`` per group, counting ties as half.

    ``score``, ``label`` and ``weight`` are SQL expressions; the label is the positive fraction of a
    row's weight. The AUC is null if either class is absent.
    """
    return _auc_from_histogram(
        _build_score_histogram(df, score, label, by, weight, level=score), by
    ).drop("doubt")


def approximate_area_under_curve(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str],
    bin_width: float = 1e-3,
    tolerance: float = 5e-3,
) -> DataFrame:
    """Approximate :func:`area_under_curve` from a score histogram, so that only bins are shuffled and sorted.

    Only pairs within the same bin can be misranked, which bounds the error. Falls back to the exact
    computation if that bound exceeds ``tolerance`` times the AUC in any group.
    """
    auc_df = _auc_from_histogram(
        _build_score_histogram(
            df, score, label, by, "1", level=f"rint(({score}) / {bin_width!r}D)"
        ),
        by,
    )
    if auc_df.filter(col("doubt") > tolerance * col("auc")).isEmpty():
        return auc_df.drop("doubt")
    return area_under_curve(df, score, label, by)


def summarize_folds(metrics_df: DataFrame) -> DataFrame:
    """Return the unweighted mean ``mae`` and ``auc`` across folds per ``target``; null if any fold lacks the metric."""
    mean_exprs = (
        expr(f"if(count({name}) = count(*), avg({name}), NULL) AS cv_{name}")
        for name in ("mae", "auc")
    )
    return metrics_df.groupBy("target").agg(
        count("*").cast("int").alias("n_folds"), *mean_exprs
    )


def _build_score_histogram(
    df: DataFrame, score: str, label: str, by: Sequence[str], weight: str, level: str
) -> DataFrame:
    """Count positives and negatives per score bin (``level``), and flag bins with more than one distinct score."""
    positives_expr = f"bigint(rint({weight} * {label}))"
    projected_df = df.selectExpr(
        *by,
        f"{level} AS level",
        f"{score} AS score",
        f"{positives_expr} AS hits",
        f"{weight} AS n",
    )
    return materialize(
        projected_df.groupBy(*by, "level").agg(
            expr("sum(hits) AS positives"),
            expr("sum(n - hits) AS negatives"),
            expr("min(score) < max(score) AS is_mixed"),
        )
    )


def _auc_from_histogram(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the AUC per group, along with ``doubt``, an upper bound on the error from bins with mixed scores."""
    ranked_df = (
        Series.of(histogram_df, by, ["level"])
        .with_running_sums({"outranked": "negatives"})
        .to_rows()
    )
    pair_count_expr = "double(sum(positives)) * sum(negatives)"
    return ranked_df.groupBy(*by).agg(
        expr("sum(positives) AS n_positive"),
        expr("sum(negatives) AS n_negative"),
        expr(
            f"try_divide(sum(positives * (outranked - negatives / 2)), {pair_count_expr}) AS auc"
        ),
        expr(
            f"try_divide(sum(if(is_mixed, positives * (negatives / 2), 0)), {pair_count_expr}) AS doubt"
        ),
    )
