"""Test boosting pass optimizations against naive reference computations."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal

from panelcast.models import boosting, histograms, trees
from panelcast.models.histograms import Block, Histogram, LevelRequest
from panelcast.models.trees import DEFAULT_TREES, Tree


def random_block(size: int) -> Block:
    rng = np.random.default_rng(1)
    bins = rng.integers(32, size=(5, size), dtype=np.uint8)
    keys = rng.integers(1 << 63, size=size, dtype="u8")
    return Block(
        0, bins, keys, rng.integers(1, 4, size).astype(float), rng.normal(size=size)
    )


def random_tree(depth: int) -> Tree:
    rng = np.random.default_rng(2)
    n_splits = 2**depth - 1
    return Tree(
        rng.integers(5, size=n_splits),
        rng.integers(32, size=n_splits, dtype=np.uint8),
        np.zeros(n_splits + 1),
    )


def test_paired_feature_histograms_match_single_feature_sums():
    request = LevelRequest(
        0,
        random_tree(2),
        np.array([0, 2, 4]),
        np.array([True, False, False, True]),
        2.0**-20,
    )
    single, paired = (
        Histogram(request, DEFAULT_TREES, n_rows) for n_rows in (1, 1_000_000)
    )
    for histogram in (single, paired):
        histogram.add(random_block(5_000))
    assert (len(single.tables), len(paired.tables)) == (3, 2)
    assert_array_equal(paired.sums(), single.sums())


def test_shards_are_balanced_and_span_few_fits(spark):
    blocks = spark.range(600).selectExpr(
        "int(id % 6) AS fit", "(id div 6 + 0.5D) / 100 AS place"
    )
    shards = boosting._build_shards(blocks, [600_000] * 6, 500_000).glom().collect()
    assert len(shards) >= 8 and sum(map(len, shards)) == 600
    assert max(map(len, shards)) - min(map(len, shards)) <= 2
    assert max(len(set(shard)) for shard in shards) <= 2


@pytest.mark.parametrize("depth", [0, 1, 6, 9])
@pytest.mark.parametrize("size", [0, 1001])
def test_vectorized_leaf_assignment_matches_tree_traversal(depth, size):
    tree = random_tree(depth)
    bins = random_block(size).bins
    node = np.zeros(size, int)
    for _ in range(depth):
        node = (
            2 * node
            + 1
            + (bins[tree.features[node], np.arange(size)] > tree.cuts[node])
        )
    assert_array_equal(tree.leaves(bins), node - len(tree.features))


def test_repeated_apply_trees_bounds_block_size_and_preserves_data():
    block = random_block(150_000)
    shard = [chunk.cells() for chunk in block.pieces()]
    for _ in range(3):
        shard = list(histograms.apply_trees([[random_tree(3)]], shard))
    assert max(sum(map(len, record[1:])) for record in shard) < 1 << 19
    assert Block.joined(Block.of(*record) for record in shard).cells() == block.cells()


def test_feature_sketch_preserves_quantiles_and_minimum():
    ranks = np.random.default_rng(3).permutation(200_000).reshape(20, -1)
    batches = (
        pa.record_batch(
            {"key": part, "numbers": [[1.0, 0.0, float(rank)] for rank in part]}
        )
        for part in ranks
    )
    sketch = pa.Table.from_batches(
        histograms.sketch_features([[0, 1, 2]], [16], batches)
    )
    samples = np.ravel(sketch["inputs"].to_pylist())
    probabilities = np.linspace(0, 1, 65)
    assert len(samples) == 200_000 // 16 + 1 and samples.min() == 0
    assert (
        np.abs(np.quantile(samples, probabilities) / 200_000 - probabilities).max()
        < 1 / boosting.EDGE_CANDIDATES
    )


def test_staged_predictions_evaluate_each_tree_once(monkeypatch):
    ensemble = [
        random_tree(2)._replace(values=np.arange(4) / (i + 3)) for i in range(6)
    ]
    bins = random_block(100).bins
    tree_counts = [6, 1, 2]
    calls = []
    original_predict = Tree.predict
    expected = [
        sum((tree.predict(bins) for tree in ensemble[:count]), 0.1)
        for count in tree_counts
    ]
    monkeypatch.setattr(
        Tree,
        "predict",
        lambda tree, inputs: calls.append(tree) or original_predict(tree, inputs),
    )
    assert_array_equal(
        trees._staged_predictions(0.1, ensemble, bins, tree_counts).T, expected
    )
    assert len(calls) == 6
