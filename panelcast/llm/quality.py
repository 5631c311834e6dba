"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

All rules are per-row Spark SQL expressions, so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelcast.llm.columns import (
    let,
    to_valid_utf8,
    pack_row,
    with_struct_fields,
    with_text,
)

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"

SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?!\S)|[。！？؟।]|:\s*+$"""
UNUSUAL_MARK = r"[!#$%&*+<=>?@\\^_`{|}~•·►▶★☆■□●◆]"
MENU_SEPARATOR = r"\s[|•·»›>/](?=\s)"
NAVIGATION_LINE = (
    r"(?i)^\W*+(?:home|menu|main menu|search|share|print|next|previous|(?:next|previous) (?:page|post|article)"
    r"|back to top|skip to (?:main )?content|(?:read|learn|show|load) more|click here|continue reading"
    r"|(?:log|sign) ?(?:in|out|up)|contact us|about us|page \d+(?: of \d+)?)\W*+$"
)
BOILERPLATE_PHRASE = (
    r"(?i)all rights reserved|©|copyright (?:\(c\) )?\d{4}|privacy policy|cookie policy|terms of (?:use|service)"
    r"|uses? (?:of )?cookies|accept (?:all )?cookies|enable javascript|javascript is (?:disabled|required)"
    r"|(?:subscribe to|sign up for) our|follow us on|share (?:this )?on (?:facebook|twitter)|lorem ipsum"
    r"|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level rules (first three fields) and the line-level rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_mark_share: float = 0.15
    max_menu_entry_chars: int = 30
    max_boilerplate_chars: int = 200


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, column: str = "text"
) -> DataFrame:
    """Add quality metrics, cleaned text and a pass/fail flag to each document.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated word trigram.
    - ``base_failed``: the document has too few words or too much repetition.
    - ``clean_text``, ``line_faults``: the passing lines, and each line's failure reason (null if it passes).
    - ``lost_share``: fraction of characters removed by line filtering.
    - ``kept``: ``base_failed`` is false and ``lost_share`` is within the threshold.

    Null text is treated as empty: all metrics are zero and the document is rejected. Each row, including duplicates,
    is evaluated independently in near-linear time. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        docs, let(to_valid_utf8(column), lambda text: _evaluate_text(text, rules))
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with their original columns and failing lines removed."""
    evaluated = evaluate_quality(docs.select(pack_row(docs), "text"), rules)
    return with_text(evaluated.filter("kept"), col("clean_text"))


def get_line_failure_reason(
    line: Column, rules: QualityRules = DEFAULT_RULES
) -> Column:
    """Return the first failed rule ('navigation', 'boilerplate' or 'punctuation'), or null for prose or blank lines."""
    length = F.length(line)
    is_menu = regexp_count(line, lit(MENU_SEPARATOR)) >= greatest(
        lit(2), length / rules.max_menu_entry_chars
    )
    is_noisy = regexp_count(line, lit(UNUSUAL_MARK)) > greatest(
        lit(2), length * rules.max_mark_share
    )
    return (
        when(~line.rlike(WORD_CHARACTER), lit(None))
        .when(is_menu | line.rlike(NAVIGATION_LINE), "navigation")
        .when(
            (length <= rules.max_boilerplate_chars) & line.rlike(BOILERPLATE_PHRASE),
            "boilerplate",
        )
        .when(~line.rlike(SENTENCE_END) | is_noisy, "punctuation")
    )


def _evaluate_text(text: Column, rules: QualityRules) -> Column:
    word_metrics = let(array_remove(split(text, SPACES), ""), _compute_word_metrics)
    line_metrics = let(
        split(text, "\n"), lambda lines: _compute_line_metrics(lines, rules)
    )

    def build_result(metrics: Column) -> Column:
        words, lines = metrics["words"], metrics["lines"]
        too_repetitive = (
            100 * words["repeated"] > rules.max_repeat_percent * words["count"]
        )
        base_failed = (words["count"] < rules.min_words) | too_repetitive
        lost_share = coalesce(
            1 - try_divide(F.length(lines["passing"]), F.length(text)), lit(0.0)
        )
        return struct(
            words["count"].alias("n_words"),
            words["chars"].alias("word_chars"),
            regexp_count(text, lit(SYMBOL)).cast("long").alias("n_symbols"),
            lines["duplicates"].alias("n_dup_lines"),
            words["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            lines["passing"].alias("clean_text"),
            lines["faults"].alias("line_faults"),
            lost_share.alias("lost_share"),
            (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        )

    return let(
        struct(word_metrics.alias("words"), line_metrics.alias("lines")), build_result
    )


def _compute_word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("count"),
        F.length(concat_ws("", words)).cast("long").alias("chars"),
        _count_repeated_words(words).cast("long").alias("repeated"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Hashes sort faster, so only trigrams sharing a hash are sorted as text."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def has_same_hash(left: Column, right: Column) -> Column:
        return shiftright(left.bitwiseXOR(right), 32) == 0

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    keys = transform(
        start_words,
        lambda _, start: shiftleft(xxhash64(*get_trigram(start)), 32) + start,
    )
    candidates = transform(_find_duplicate_values(keys, has_same_hash), decode_key)
    starts = _find_duplicate_values(
        candidates, lambda left, right: left["text"] == right["text"]
    )["start"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: sequence(start, start + 2)))
        )
    )


def _find_duplicate_values(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and return the elements that match an adjacent element according to ``is_match``."""

    def find_adjacent_matches(sorted_values: Column) -> Column:
        indices = sequence(lit(0), size(sorted_values))
        pair_starts = F.filter(
            indices,
            lambda i: is_match(get(sorted_values, i), get(sorted_values, i + 1)),
        )
        indices = array_distinct(
            flatten(transform(pair_starts, lambda i: array(i, i + 1)))
        )
        return transform(indices, lambda i: sorted_values[i])

    return let(sort_array(values), find_adjacent_matches)


def _compute_line_metrics(lines: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_CHARACTER))
    n_duplicates = let(
        non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
    ).cast("long")

    def build_metrics(failure_reasons: Column) -> Column:
        clean_text = concat_ws(
            "\n", F.filter(lines, lambda _, i: failure_reasons[i].isNull())
        )
        return struct(
            n_duplicates.alias("duplicates"),
            failure_reasons.alias("faults"),
            clean_text.alias("passing"),
        )

    return let(
        transform(lines, lambda line: get_line_failure_reason(line, rules)),
        build_metrics,
    )
