"""Pipeline tests on a synthetic corpus with one targeted case per stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from panelcast.functions.reshape import create_small_dataframe
from panelcast.sources.files import list_names
from panelcast.workspace import materialize, ensure_checkpoint_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    generate_text,
    has_same_rows,
    load_tiktoken_encoding,
    collect_tuples,
)
from tests.llm.corpora import with_clashing_columns

BENCHMARK_ITEM = generate_text(30, 50)
# The password below is a dummy test value.
SYNTHETIC_ROWS = [
    (100, f"{generate_text(200, 51)}\nHome | News | Contact"),
    (101, replace_random_words(generate_text(200, 51), 1)),
    (102, generate_text(200, 51)),
    (103, f"{generate_text(100, 52)} {replace_random_words(BENCHMARK_ITEM, 2)}"),
    (104, f"Use password=madeUp12345 here. {generate_text(100, 53)}"),
    (105, " | ".join(generate_text(100, 54).split())),
]
EXPECTED_RETAINED_ROWS = [
    (None, generate_text(70, 1)),
    (5, generate_text(80, 2)),
    (6, generate_text(60, 3)),
    (6, generate_text(60, 4)),
    (2**62, generate_text(60_000, 5)),
    (100, generate_text(200, 51)),
    (104, f"Use password=[REDACTED] here. {generate_text(100, 53)}"),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def make_corpus(spark, rows):
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "source": lit("web"),
        "n_chars": length("text").cast("long"),
    }
    return with_clashing_columns(make_documents(spark, rows).withColumns(metadata_cols))


def test_stages_transform_documents_and_preserve_schema(spark, folder):
    docs = make_corpus(spark, EDGE_CASE_ROWS + SYNTHETIC_ROWS)
    input_dtypes, row_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        assert docs.filter("n_chars <> length(text)").isEmpty()
        docs = materialize(stage(spark, docs, folder))
        row_counts.append(docs.count())
    assert row_counts == [11, 8, 7, 7, 7]
    encode = load_tiktoken_encoding().encode_ordinary
    assert has_same_rows(
        collect_tuples(docs),
        [
            (doc_id, encode(text), len(encode(text)), True)
            for doc_id, text in EXPECTED_RETAINED_ROWS
        ],
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder):
    row_counts = [
        len(stage(spark, make_corpus(spark, EDGE_CASE_ROWS), folder).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [6, 9, 13, 13, 13]


@pytest.mark.parametrize(
    "rows, kept", [([], []), (SYNTHETIC_ROWS, [100, 104])], ids=["empty", "planted"]
)
def test_run_applies_all_stages_and_cleans_up_intermediate_results(
    spark, folder, rows, kept
):
    make_corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    entries_before = list_names(spark, ensure_checkpoint_dir(spark))
    assert (
        sorted(row.doc_id for row in corpus_pipeline.run(spark, folder).collect())
        == kept
    )
    assert (
        len(list_names(spark, ensure_checkpoint_dir(spark))) == len(entries_before) + 1
    )
