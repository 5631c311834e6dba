"""Detect licenses with prioritized regex rules.

Each text is split into words. A rule's regex runs only if the text contains one of its keywords, so most texts skip
regex matching entirely. Overlapping detections are resolved by priority, then match length, then rule order.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from panelcast.llm.batches import map_texts, cache_per_worker
from panelcast.llm.license_rules import RULES, Rule

FIELDS = """
    n_words BIGINT, licenses ARRAY<STRING>, license_score DOUBLE,
    detections ARRAY<STRUCT<
        label: STRING, start_word: BIGINT, end_word: BIGINT, tier: STRING, confidence: DOUBLE, suppressed: BOOLEAN>>"""

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class Detection(NamedTuple):
    """A rule match spanning ``[start_word, end_word)``. Negation matches have no label."""

    label: str | None
    start_word: int
    end_word: int
    tier: str
    confidence: float
    suppressed: bool


def detect_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, column: str = "text"
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``licenses``, ``license_score`` and ``detections`` columns.

    ``detections`` lists all matches by position. A detection is ``suppressed`` if it is contained in an accepted
    detection or overlaps an accepted detection of higher priority. ``licenses`` holds the sorted distinct labels of
    the accepted detections, and ``license_score`` is their highest confidence, or 0 if there are none.
    Null and empty texts have no words and no detections. All rows are preserved, including duplicates, and existing
    columns with the same name as an output column are overwritten.
    """
    get_scanner = cache_per_worker(docs.sparkSession, lambda: LicenseScanner(rules))

    def scan(text: str) -> tuple:
        words = split_words(text)
        detections = get_scanner().detect(words)
        accepted = [
            detection
            for detection in detections
            if detection.label and not detection.suppressed
        ]
        score = max((detection.confidence for detection in accepted), default=0.0)
        return (
            len(words),
            sorted({detection.label for detection in accepted}),
            score,
            detections,
        )

    return map_texts(docs, column, scan, FIELDS)


def split_words(text: str) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return text.encode().translate(_WORD_BYTES).split()


class LicenseScanner:
    """Matches compiled license rules, using a keyword index as a prefilter."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [
            re.compile(f"(?<![^ ])(?:{rule.pattern})(?![^ ])".encode())
            for rule in rules
        ]
        self._gates: dict[bytes, list[int]] = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gates[keyword.encode()].append(rule_index)
        self._keywords = frozenset(self._gates)

    def detect(self, words: list[bytes]) -> list[Detection]:
        """Return all detections in ``words``, sorted by position."""
        detections, accepted = [], defaultdict(list)
        for _, _, rule_index, start, end in sorted(self._matches(words)):
            label, tier = self._rules[rule_index].label, self._rules[rule_index].tier
            contained = any(other_end >= end for other_end, _ in accepted[start])
            outranked = any(
                priority > tier.priority
                for pos in range(start, end)
                for _, priority in accepted[pos]
            )
            detections.append(
                Detection(
                    label,
                    start,
                    end,
                    tier.name,
                    tier.confidence,
                    contained or outranked,
                )
            )
            if not (contained or outranked):
                for pos in range(start, end):
                    accepted[pos].append((end, tier.priority))
        return sorted(detections, key=lambda detection: detection.start_word)

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(-priority, -length, rule_index, start_word, end_word)`` tuples, which sort by precedence."""
        candidate_rules = {
            index
            for keyword in self._keywords.intersection(words)
            for index in self._gates[keyword]
        }
        text = b" ".join(words) if candidate_rules else b""
        for rule_index in candidate_rules:
            start, byte_offset = 0, 0
            for match in self._patterns[rule_index].finditer(text):
                start = start + text.count(b" ", byte_offset, match.start())
                byte_offset = match.start()
                length = match[0].count(b" ") + 1
                yield -self._rules[
                    rule_index
                ].tier.priority, -length, rule_index, start, start + length
