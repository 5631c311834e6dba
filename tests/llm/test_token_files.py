"""Test Simple-8b packing against a greedy reference encoder, and token files against the tokenizers library."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from panelcast.llm import jobs
from panelcast.llm.pieces import vocabulary_path
from panelcast.llm.simple8b import BLOCK_VALUES, COUNTS, ESCAPE, WIDTHS, pack
from panelcast.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    has_same_rows,
    read_table_rows,
    collect_tuples,
    with_clashing_columns,
)

EDGE_VALUES = [
    0,
    1,
    -1,
    -100,
    2**63 - 1,
    -(2**63),
    *(2**width + offset for width in WIDTHS[2:] for offset in (-2, -1, 0)),
]
RUNS = st.lists(
    st.tuples(
        st.sampled_from(EDGE_VALUES), st.sampled_from([1, 1, 2, 7, 61, 250, 1024])
    ),
    max_size=12,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path(jobs.TOKENIZER_FILE)


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_words_greedily(values):
    words = []
    for start in range(0, len(values), BLOCK_VALUES):
        remaining = [
            value if 0 <= value < ESCAPE else ESCAPE
            for value in values[start : start + BLOCK_VALUES]
        ]
        while remaining:
            selector = next(
                s
                for s in range(16)
                if len(remaining) >= COUNTS[s]
                and max(remaining[: COUNTS[s]]) < 2 ** WIDTHS[s]
            )
            chunk, remaining = (
                remaining[: COUNTS[selector]],
                remaining[COUNTS[selector] :],
            )
            words.append(
                (selector << 60)
                + sum(
                    value << slot * WIDTHS[selector] for slot, value in enumerate(chunk)
                )
            )
    return words


@given(RUNS, st.data())
@settings(max_examples=150, deadline=None)
def test_pack_matches_greedy_reference_and_any_range_decodes(runs, data):
    values = [value for value, run_length in runs for _ in range(run_length)]
    packed = pack(np.array(values, np.int64))
    assert packed.words.view(np.uint64).tolist() == pack_words_greedily(values)
    assert packed.unpack(0, len(values)).tolist() == values
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert packed.unpack(start, stop).tolist() == values[start:stop]


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, tokenizer_file
):
    rows = EDGE_CASE_ROWS + [(1000 - i, generate_text(30, i)) for i in range(100)]
    path = str(tmp_path / "token files")
    write_token_files(
        with_clashing_columns(make_documents(spark, rows)),
        path,
        tokenizer_file,
        end_id=2,
        file_tokens=500,
    )
    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    expected = zip(
        rows, reference_token_ids(tokenizer_file, [text for _, text in rows])
    )
    assert has_same_rows(
        [(row.doc_id, row.token_ids) for row in stored_rows],
        [(row[0], [*ids, 2]) for row, ids in expected],
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]
    assert len(list(Path(path).glob("*.s8b"))) > 16


def test_empty_input_round_trips_and_existing_directory_raises(
    spark, tmp_path, tokenizer_file
):
    path = str(tmp_path / "tokens")
    write_token_files(make_documents(spark, []), path, tokenizer_file, end_id=2)
    assert read_token_files(spark, path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, ["text"]), path, tokenizer_file, end_id=2
        )


def test_escaped_ids_round_trip_and_corruption_is_detected(
    spark, tmp_path, tokenizer_file
):
    path = tmp_path / "tokens"
    write_token_files(
        make_documents(spark, ["Some text"]), str(path), tokenizer_file, end_id=-100
    )
    assert read_token_files(spark, str(path)).first().token_ids[-1] == -100
    (file,) = path.glob("*.s8b")
    # Simulate corruption by overwriting the last byte.
    file.write_bytes(file.read_bytes()[:-1] + b"\x01")
    with pytest.raises(PythonException, match=f"Damaged token file .*{file.name}"):
        read_token_files(spark, str(path)).collect()


def test_encodes_whole_texts_when_pre_tokenizer_differs():
    path = vocabulary_path("word_bpe_49k.json")
    texts = ["Don't SPLIT me, 12.5  times", ""]
    assert TextEncoder(Path(path).read_bytes()).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(path, texts)


def test_job_reports_stored_offsets_token_counts_and_checksums(
    spark, small_dir, tokenizer_file
):
    doc_ids, texts = zip(
        *sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    )
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(tokenizer_file, texts)):
        expected.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 2)),
            )
        )
        start += len(ids) + 1
    assert (
        sorted(collect_tuples(jobs.token_file_round_trip(spark, small_dir))) == expected
    )
