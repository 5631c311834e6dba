"""Test window features against hand-computed values and pandas, with and without slicing."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from panelcast.operators.series import (
    SLICE_ROWS_SETTING,
    Series,
    find_rows_at_positions,
)
from panelcast.operators.windows import (
    WindowFeature,
    add_window_features,
    build_window_features,
)
from tests.support import day, to_pandas, make_game_logs, spark_settings, values

AGGREGATIONS = ("mean", "std", "ewm")


def with_form_features(logs, width=3, include_current=True):
    return add_window_features(
        logs, build_window_features(AGGREGATIONS, [width], ["x"], include_current)
    )


def assert_equals_pandas(logs, width, include_current):
    result = to_pandas(with_form_features(logs, width, include_current)).sort_values(
        ["game_date", "row_id"]
    )
    by_player = result.groupby("player_id").x
    shift = 0 if include_current else 1
    reference_fns = {
        f"x_roll{width}_mean": lambda x: x.rolling(width, min_periods=1)
        .mean()
        .shift(shift),
        f"x_roll{width}_std": lambda x: x.rolling(width, min_periods=1)
        .apply(pd.Series.std)
        .shift(shift)
        .fillna(0),
        f"x_ewm{width}": lambda x: x.ewm(span=width, adjust=False).mean().shift(shift),
    }
    has_player = result.player_id.notna()
    for name, fn in reference_fns.items():
        np.testing.assert_allclose(
            result[name][has_player],
            by_player.transform(fn)[has_player],
            atol=1e-9,
            err_msg=name,
        )
        assert result[name][~has_player].isna().all()


def test_nulls_count_toward_window_size(spark):
    df = with_form_features(make_game_logs(spark, x=[10, 20, 60, 30, None, None, None]))
    assert values(df, "x_roll3_mean") == pytest.approx(
        [10, 15, 30, 36.666667, 45, 30, None]
    )
    assert values(df, "x_roll3_std") == pytest.approx(
        [0, 7.071068, 26.457513, 20.816660, 21.213203, 0, 0]
    )
    assert values(df, "x_ewm3") == pytest.approx(
        [10, 15, 37.5, 33.75, 33.75, 33.75, 33.75]
    )


def test_ewm_weights_decay_across_nulls(spark):
    df = with_form_features(
        make_game_logs(spark, x=[None, 10, 20, None, 40, None, None, None, 8])
    )
    assert values(df, "x_ewm3") == pytest.approx(
        [None, 10, 15, 15, *[31.666667] * 4, 10.629630]
    )


def test_std_is_numerically_stable_with_large_offset(spark):
    df = with_form_features(
        make_game_logs(spark, x=[1e9 + 1, 1e9 + 2, 1e9 + 3, 1e9 + 3, 1e9 + 3])
    )
    assert values(df, "x_roll3_std")[2::2] == [1.0, 0.0]


@pytest.mark.parametrize("width", [3, 20])
def test_std_of_constant_values_is_exactly_zero(spark, width):
    assert set(
        values(
            with_form_features(make_game_logs(spark, x=[1e9 + 0.1] * 50), width),
            f"x_roll{width}_std",
        )
    ) == {0.0}


def test_empty_input_returns_no_rows(spark):
    assert with_form_features(make_game_logs(spark, x=[1]).where("x > 1")).count() == 0


@pytest.mark.parametrize("measure, width", [("median", 3), ("mean", 0)])
def test_rejects_invalid_window_features(measure, width):
    with pytest.raises(ValueError):
        WindowFeature("x", measure, width)


# Shrinking is disabled because every example runs a Spark job.
@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "A", None]),
            st.none() | st.integers(1, 6).map(day),
            st.none() | st.floats(-500, 500),
        ),
        min_size=20,
        max_size=60,
    ),
    width=st.sampled_from([1, 2, 3, 8, 20, 21]),
    include_current=st.booleans(),
    slice_rows=st.sampled_from([1, 2, 5, 1000]),
)
def test_window_features_match_pandas_for_any_slice_size(
    spark, rows, width, include_current, slice_rows
):
    players, dates, x_values = zip(("a", None, 1.0), *rows)
    with spark_settings(
        spark,
        {
            SLICE_ROWS_SETTING: slice_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        },
    ):
        assert_equals_pandas(
            make_game_logs(spark, player_id=players, game_date=dates, x=x_values),
            width,
            include_current,
        )


@pytest.mark.parametrize("include_current", [True, False])
def test_windows_span_multiple_slices_and_long_null_runs(
    spark, short_slices, include_current
):
    x_values = [
        None if n < 50 or 200 < n < 330 or n % 7 == 0 else float(n * n % 101)
        for n in range(600)
    ]
    assert_equals_pandas(
        make_game_logs(spark, x=x_values).repartition(5), 150, include_current
    )


def test_skewed_key_is_split_into_small_slices(spark):
    df = spark.range(600_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id div 10) AS player"
    )
    series = Series.of(df, ["player"], ["id"])
    assert (
        series.source.groupBy(*series.partition)
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < 50_000
    )
    numbered_df = series.with_position("nth").to_rows()
    assert numbered_df.where("player IS NULL AND nth = id / 3 + 1").count() == 200_000
    assert not Series.of(df.dropna(), ["player"], ["id"]).is_sliced


def test_finds_rows_by_weighted_position(spark, short_slices):
    df = spark.range(400).selectExpr("id div 2 AS key", "5L AS weight")
    assert sorted(
        find_rows_at_positions(
            df, ["key"], "weight", [0, 9, 10, 1234, 1999], 400
        ).collect()
    ) == [
        (0, 0, 0),
        (9, 0, 0),
        (10, 1, 10),
        (1234, 123, 1230),
        (1999, 199, 1990),
    ]
