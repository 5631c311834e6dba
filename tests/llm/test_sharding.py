"""Test shard assignment against the optimal partitioning computed by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from panelcast.functions.reshape import create_small_dataframe
from panelcast.llm import jobs
from panelcast.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    has_same_rows,
    read_table_rows,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def optimal_capacity(sizes, n_shards):
    prefix_sums = np.array([0, *accumulate(sizes)])
    capacities = prefix_sums
    for _ in range(n_shards - 1):
        capacities = np.array(
            [
                np.maximum(capacities[: i + 1], end - prefix_sums[: i + 1]).min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return capacities[-1]


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(
    "sizes, shards",
    [
        ([int(random.Random(seed).paretovariate(1.1) * 20) for seed in range(300)], 8),
        ([3] * 100 + [250] + [2] * 100, 6),
        ([1] * 9, 8),
        ([2**40, 1, 2**40 + 1, 5], 2),
        ([4, 9], 5),
        ([4, 9], 1),
    ],
)
@pytest.mark.parametrize("outline_bits", [7, 16])
def test_boundaries_are_optimal_regardless_of_outline_bits(
    spark, sizes, shards, outline_bits
):
    prefix_sums = list(accumulate(sizes))
    boundaries = find_minimax_boundaries(
        create_small_dataframe(spark, [(end,) for end in prefix_sums], "end BIGINT"),
        shards,
        outline_bits,
    )
    shard_sizes = np.diff([0, *boundaries, prefix_sums[-1]])
    assert set(boundaries) <= set(prefix_sums)
    assert len(shard_sizes) == shards
    assert shard_sizes.max() == optimal_capacity(sizes, shards)
    assert np.count_nonzero(shard_sizes) == min(shards, len(sizes))


def test_assigns_shards_with_edge_cases_and_clashing_columns(spark):
    sharded_df = assign_shards(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)), 3
    )
    rows = collect_tuples(sharded_df, "doc_id", "text", "size", "shard", "slot")
    assert has_same_rows(
        [row[:3] for row in rows], [(*row, "theirs") for row in EDGE_CASE_ROWS]
    )
    assert_contiguous_slots([row[3:] for row in rows])
    assert len({(text or "", shard) for _, text, _, shard, _ in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert assign_shards(make_documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_documents(spark, []), 0)


def test_skewed_null_group_is_written_to_one_shard_in_order(spark, tmp_path):
    docs = make_documents(spark, [generate_text(5, seed) for seed in range(600)])
    group_key = when(col("doc_id") % 3 > 0, col("doc_id"))
    write_shards(
        assign_shards(docs, 3, group=group_key, size=lit(None)),
        str(tmp_path / "shards"),
    )
    rows = sorted(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "shards")), "shard", "slot", "doc_id"
        )
    )
    assert rows[:200] == [(0, slot, 3 * slot) for slot in range(200)]
    assert Counter(shard for shard, _, _ in rows) == {0: 200, 1: 200, 2: 200}


def test_job_builds_contiguous_optimal_shards_without_udfs(spark, medium_dir):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    ids_by_text = defaultdict(list)
    for doc_id in sorted(texts):
        ids_by_text[texts[doc_id].encode()].append(doc_id)
    result = jobs.balanced_shards(spark, medium_dir)
    rows = result.orderBy("shard", "slot").collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert [row[:4] for row in rows] == expected
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for _, shard_rows in groupby(rows, key=lambda row: row.shard)
    ]
    assert len(shard_sizes) == 8
    assert max(shard_sizes) == optimal_capacity(
        [(len(text) + 1) * len(ids) for text, ids in ids_by_text.items()], 8
    )
    assert min(shard_sizes) > 0.9 * max(shard_sizes)
    assert "Python" not in get_physical_plan(result)
