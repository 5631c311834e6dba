"""Test quality metrics against a pure-Python reference, and filter decisions against the labels."""

import random
import re
from collections import Counter

from pyspark.sql.functions import length

from panelcast.llm import jobs
from panelcast.llm.quality import evaluate_quality, filter_by_quality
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

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LINES = {
    "A plain sentence, with a comma.": None,
    "“Is it quoted?”": None,
    "这是一个句子。": None,
    "The list follows:": None,
    "It ends well. But then it breaks": None,
    "Call +1 (555) 010-0000 now!": None,
    "": None,
    "Home | News | Sports | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Previous page": "navigation",
    "Read more...": "navigation",
    "This site uses cookies.": "boilerplate",
    "Copyright 2020 Example. All rights reserved.": "boilerplate",
    f"They discussed the privacy policy at length. {generate_text(39)}": None,
    "A heading without an end": "punctuation",
    "WIN!! BIG!! NOW!!": "punctuation",
    "cheap$$$ pills### today.": "punctuation",
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_with_edge_cases_and_clashing_columns(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "\t",
        "\r\n",
        "\x0b",
        "é😀 ",
        " ",
        "<#>",
        "\x1f ",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(150)
    ]
    rows += [
        (0, "same " * 100_000),
        (0, generate_text(50) + " x y z" * 16 + " x y"),
        (0, generate_text(49)),
    ]
    # Long enough to cause 32-bit hash collisions between distinct trigrams.
    rows += [(0, generate_text(300_000))]
    quality_df = evaluate_quality(with_clashing_columns(make_documents(spark, rows)))
    assert has_same_rows(
        collect_tuples(quality_df, *METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows],
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").count() == 0
    assert evaluate_quality(make_documents(spark, [])).collect() == []


def test_lines_are_classified_independently(spark):
    row = evaluate_quality(make_documents(spark, ["\n".join(LINES)])).first()
    assert dict(zip(LINES, row.line_faults, strict=True)) == LINES
    assert row.clean_text == "\n".join(
        line for line, fault in LINES.items() if not fault
    )


def test_filter_drops_bad_lines_then_documents_that_lose_too_much_text(spark):
    menu = " | ".join(generate_text(30, 9).split())
    docs = make_documents(
        spark,
        [
            f"{menu}\n{generate_text(100)}\nAll rights reserved.",
            f"{menu}\n{generate_text(30)}",
            None,
            generate_text(50),
        ],
    )
    docs = with_clashing_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text, len(text), "theirs")
        for doc_id, text in ((0, generate_text(100)), (3, generate_text(50)))
    ]
    assert (
        sorted(collect_tuples(filtered_df, "doc_id", "text", "n_chars", "kept"))
        == expected
    )


def test_job_matches_labels_without_udfs_or_shuffles(spark, medium_dir):
    result = jobs.quality_verdicts(spark, medium_dir)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert has_same_rows([row[:-1] for row in rows_by_id.values()], expected)
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    is_correct = [
        rows_by_id[doc_id].kept == bool(label)
        for doc_id, label in labels
        if rows_by_id[doc_id].n_words >= 50
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
