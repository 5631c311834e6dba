"""Test the Parquet row group size of stored training examples, which determines how much a task must buffer."""

import pyarrow.parquet as pq

from panelcast.operators.labels import Examples, Labels
from tests.support import make_game_logs


def test_wide_examples_are_written_in_small_row_groups_without_row_loss(spark):
    feature_exprs = (f"rand({i}) AS x{i}" for i in range(46))
    df = spark.range(0, 80_000, 1, 1).selectExpr(
        "id AS row_id", "1L AS n_pairs", *feature_exprs
    )
    (path,) = Examples.of(
        df, Labels.of(make_game_logs(spark, x=[1]), [])
    ).rows.inputFiles()
    footer = pq.read_metadata(path)
    row_groups = list(map(footer.row_group, range(footer.num_row_groups)))
    assert sum(group.num_rows for group in row_groups) == 80_000
    assert max(group.total_byte_size for group in row_groups) < 10 << 20
