"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.functions.reshape import create_small_dataframe
from panelcast.llm import jobs
from panelcast.llm.bpe import MAX_SQL_WORD_LENGTH, Codec, decode_ids, encode_texts
from panelcast.llm.pieces import (
    SPLIT_PATTERN,
    PieceCache,
    split_into_pieces,
    vocabulary_path,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    has_same_rows,
    read_table_rows,
    load_tiktoken_encoding,
    collect_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　",
    *"aZ09.,'é€あ😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "\n\n",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def rank_file():
    return vocabulary_path(jobs.RANK_FILE)


@pytest.fixture(scope="module")
def codec(rank_file):
    return Codec(Path(rank_file).read_bytes())


@pytest.fixture(scope="module")
def encode():
    return load_tiktoken_encoding().encode_ordinary


@given(TEXTS)
@settings(max_examples=500, deadline=None)
def test_split_into_pieces_preserves_pretokenization(texts):
    pieces, offsets = split_into_pieces(pa.array(["skipped", *texts])[1:])
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        words = [
            word
            for piece in pieces[start:end].to_pylist()
            for word in regex.findall(SPLIT_PATTERN, piece)
        ]
        assert words == regex.findall(SPLIT_PATTERN, text)


@given(TEXTS)
@settings(max_examples=100, deadline=None)
def test_token_ids_match_tiktoken_and_round_trip(codec, encode, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(encode, texts))
    assert codec.decode(token_ids) == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "length", [7, MAX_SQL_WORD_LENGTH, MAX_SQL_WORD_LENGTH + 1, 5000]
)
def test_long_words_and_tied_pairs_merge_leftmost_first(codec, encode, length):
    words = [
        "".join(random.Random(length).choices(letters, k=length))
        for letters in ("a", "ab", "etaoin", "=-", "01")
    ]
    assert codec.encode(pa.array(words)).to_pylist() == list(map(encode, words))


def test_cache_overflow_does_not_change_results(encode):
    cache = PieceCache(lambda pieces: pa.array(map(encode, pieces)), capacity=100)
    for seed in (0, 1, 0):
        assert cache.encode(pa.array([generate_text(200, seed)])).to_pylist() == [
            encode(generate_text(200, seed))
        ]


def test_multilingual_vocabulary_matches_tiktoken():
    file_name = "byte_bpe_multi_50k.tiktoken"
    text = "Größenwahn, 日本語の文章 и кириллица."
    token_ids = Codec(Path(vocabulary_path(file_name)).read_bytes()).encode(
        pa.array([text])
    )
    assert token_ids.to_pylist() == [
        load_tiktoken_encoding(file_name).encode_ordinary(text)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, rank_file, encode):
    encoded_df = encode_texts(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)),
        rank_file,
        round_trip=True,
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "theirs")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert has_same_rows(
        collect_tuples(encoded_df, "doc_id", "token_ids", "decoded", "a.b"), expected
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert encode_texts(make_documents(spark, []), rank_file).collect() == []


def test_decode_handles_null_and_unknown_ids(spark, rank_file, encode):
    id_lists = [encode("two words"), None, [], [5, None], [5, 10**6], [-1]]
    df = create_small_dataframe(
        spark, [(token_ids,) for token_ids in id_lists], "token_ids ARRAY<INT>"
    ).coalesce(1)
    assert [row.decoded for row in decode_ids(df, rank_file).collect()] == [
        b"two words",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_job_returns_expected_digests(spark, small_dir, encode):
    def compute_digests(text):
        token_ids = encode(text)
        return (
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert has_same_rows(
        collect_tuples(jobs.bpe_round_trip(spark, small_dir)), expected
    )
