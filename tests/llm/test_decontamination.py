"""Tests that compare pigeonhole matching with a full dynamic-programming edit distance."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.functions.reshape import create_small_dataframe
from panelcast.llm import jobs
from panelcast.llm.decontamination import (
    PieceIndex,
    find_closest_passage,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    generate_text,
    has_same_rows,
    read_table_rows,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan

WORDS = st.lists(st.sampled_from(["a", "b", "ab", "c"]), max_size=90)


def edit_distance_last_row(pattern, words, free_start=True):
    row = [0 if free_start else j for j in range(len(words) + 1)]
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (word != pattern_word),
                )
            )
    return row


def items(spark, rows):
    return create_small_dataframe(spark, rows, "item_id BIGINT, text STRING")


@given(WORDS.filter(bool), WORDS)
@settings(max_examples=300, deadline=None)
def test_bit_parallel_distance_matches_reference(pattern, words):
    distances = edit_distance_last_row(pattern, words)
    assert find_closest_passage(pattern, words) == (
        min(distances),
        distances.index(min(distances)),
    )


@given(WORDS.filter(bool), WORDS, st.sampled_from([0, 20, 35, 99]))
@settings(max_examples=500, deadline=None)
def test_no_false_negatives_within_edit_threshold(pattern, words, max_edit_percent):
    index = PieceIndex(
        pa.table({"item_id": [7], "text": [" ".join(pattern)]}), max_edit_percent, 1
    )
    matches = index.matches(" ".join(words))
    min_distance = min(edit_distance_last_row(pattern, words))
    assert [match[:2] for match in matches] == [(7, min_distance)] * (
        min_distance <= len(pattern) * max_edit_percent // 100
    )
    for _, distance, start, end in matches:
        assert (
            edit_distance_last_row(pattern, words[start:end], free_start=False)[-1]
            == distance
        )


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_finds_perturbed_items_regardless_of_block_size(spark, block_bytes):
    short_item = generate_text(20, 1)
    long_item = generate_text(150, 2)
    cjk_item = "今日は天気がとても良いので散歩に行きます"
    reformatted_item = short_item.upper().replace(" ", ",\n")
    passages = [
        reformatted_item,
        replace_random_words(short_item, 4),
        replace_random_words(short_item, 5),
        replace_random_words(long_item, 30),
        "",
        cjk_item[1:],
    ]
    docs = make_documents(
        spark,
        [
            f"{generate_text(100, 7)} {passage} {generate_text(100, 8)}"
            for passage in passages
        ],
    )
    matches_df = find_contamination(
        docs,
        items(spark, [(1, short_item), (2, long_item), (3, cjk_item)]),
        block_bytes=block_bytes,
    )
    assert sorted(collect_tuples(matches_df, "doc_id", "item_id", "distance")) == [
        (0, 1, 0),
        (1, 1, 4),
        (3, 2, 30),
        (5, 3, 1),
    ]
    assert collect_tuples(
        matches_df.filter("doc_id = 0"), "start_word", "end_word"
    ) == [(100, 120)]
    assert "Exchange" not in get_physical_plan(matches_df)


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    suffix = " ".join(generate_text(60_000, 5).split()[-12:])
    rows = [
        (1, generate_text(80, 2)),
        (1, generate_text(80, 2)),
        (None, generate_text(70, 1)),
        (2, suffix),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    benchmark = with_clashing_columns(items(spark, rows))
    matches = collect_tuples(find_contamination(docs, benchmark), "doc_id", "item_id")
    assert has_same_rows(matches, [(5, 1), (5, 1), (None, None), (2**62, 2)])
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    contaminated_texts = (
        generate_text(80, 2),
        generate_text(70, 1),
        generate_text(60_000, 5),
    )
    assert has_same_rows(
        collect_tuples(clean_df, "doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts],
    )
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(docs, items(spark, [])).count() == len(EDGE_CASE_ROWS)


def test_job_finds_all_exact_matches(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    benchmark = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    exact_matches = {
        (doc_id, item_id, 0)
        for item_id, item in benchmark
        for doc_id, text in docs
        if item in text
    }
    matches = set(
        collect_tuples(
            jobs.benchmark_contamination(spark, medium_dir),
            "doc_id",
            "item_id",
            "distance",
        )
    )
    assert exact_matches and exact_matches <= matches
    assert len(matches) <= 1.2 * len(exact_matches)
