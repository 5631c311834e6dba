"""Test the secret scanner against reference regexes, and its model on held-out strings. All credentials are fake."""

import random
import re
import string
from hashlib import sha256

import numpy as np
import pyspark.ml.param.shared
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length

from panelcast.functions.reshape import create_small_dataframe
from panelcast.llm import jobs
from panelcast.llm.secret_model import fit_secret_model, generate_labelled_samples
from panelcast.llm.secret_scan import (
    MIN_BITS,
    find_secrets,
    redact_secrets,
    find_secret_spans,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    has_same_rows,
    read_table_rows,
    collect_tuples,
    with_clashing_columns,
)

# Fake test credentials; none of them grants access to anything.
ACCESS_KEY = "AKIA" + "MADEUP0" * 2
HEX_KEY = "0123456789abcdef" * 2
BARE_KEY = "q7Zx0Kd9VbT3mWj5RfY8pLc2"

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return fit_secret_model(
        generate_labelled_samples(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    )


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_are_always_detected(model):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "short",
    ]
    fragments += ["AKIA", ACCESS_KEY, HEX_KEY[1:], "f"]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=10))
        assert [
            span[:3] for span in find_secret_spans(text, model) if span.kind != "random"
        ] == reference_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_held_out_random_strings_are_flagged(model, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 40))) for _ in range(1000)]
    assert np.mean([model.score(key) >= MIN_BITS for key in keys]) >= 0.97


def test_held_out_real_identifiers_are_not_flagged(model):
    names = {
        name
        for namespace in (F, np, DataFrame, pyspark.ml.param.shared, pytest)
        for name in dir(namespace)
    }
    scores = [model.score(name) for name in names if len(name) >= 16]
    assert len(scores) > 100
    assert np.mean(np.array(scores) < MIN_BITS) >= 0.98


def test_model_scores_reflect_training_labels(spark):
    rows = [("abababab", True), ("aabbaabb", False)] * 50 + [
        (None, True),
        ("zzzz", None),
        ("", False),
        ("é\n", False),
    ]
    samples = create_small_dataframe(spark, rows, "value STRING, is_secret BOOLEAN")
    model = fit_secret_model(samples)
    assert model.score("bababa") > 1 > -1 > model.score("bbaabb")
    assert fit_secret_model(samples.limit(0)).score("anything") == 0


def test_samples_are_bounded_and_balanced(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, *(generate_text(20, seed) for seed in range(200))]
    )
    counts = dict(
        generate_labelled_samples(docs, max_samples=1000)
        .groupBy("is_secret")
        .count()
        .collect()
    )
    assert 250 < counts[True] == counts[False] <= 500


def test_finds_and_redacts_secrets_with_edge_cases_and_clashing_columns(spark, model):
    text_with_secrets = f'😀 token = "{HEX_KEY}" {ACCESS_KEY} {BARE_KEY} getCustomerAccountBalance 4000000000000002'
    docs = with_clashing_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (99, text_with_secrets)]).withColumn(
            "n_chars", length("text")
        )
    )
    findings_df = find_secrets(docs, model).select("doc_id", inline("secrets"))
    expected = [
        (99, "assign", 2, 43),
        (99, "hex", 11, 43),
        (99, "access", 45, 63),
        (99, "random", 64, 88),
    ]
    assert has_same_rows(
        collect_tuples(findings_df, "doc_id", "kind", "start", "end"),
        [*expected, (8, "hex", 0, 50_000)],
    )

    redacted_df = redact_secrets(docs, model)
    redacted_text = '😀 token = "[REDACTED]" [REDACTED] [REDACTED] getCustomerAccountBalance 4000000000000002'
    rows = [*EDGE_CASE_ROWS[:-1], (8, "[REDACTED]"), (99, redacted_text)]
    assert redacted_df.dtypes == docs.dtypes
    expected_redacted = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
    ]
    assert has_same_rows(
        collect_tuples(redacted_df, "doc_id", "text", "n_chars"), expected_redacted
    )
    assert find_secrets(make_documents(spark, []), model).collect() == []


def test_job_reports_known_patterns_without_flagging_prose(spark, medium_dir):
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        counts = (serialized_spans.count(kind) for kind, *_ in REFERENCE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(collect_tuples(jobs.secret_findings(spark, medium_dir))) == sorted(
        expected
    )
