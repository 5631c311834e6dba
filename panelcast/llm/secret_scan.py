"""Detect and redact secrets, using regexes for known formats and a Markov model for other random-looking tokens."""

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from panelcast.llm.batches import map_texts
from panelcast.llm.columns import pack_row, with_text
from panelcast.llm.secret_model import SecretModel

# Maps each known format to a regex, whose only capture group is the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
MODEL_KIND = "random"
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,})={0,2}")
LETTER = re.compile("[A-Za-z]")
MIN_BITS = 0.5
PLACEHOLDER = "[REDACTED]"

SPAN_FIELDS = "secrets ARRAY<STRUCT<kind: STRING, start: INT, end: INT, value_start: INT, bits: DOUBLE>>"


class Span(NamedTuple):
    """A detected secret, as end-exclusive code point offsets. In an assignment, ``value_start`` follows the key."""

    kind: str
    start: int
    end: int
    value_start: int
    bits: float


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_bits: float = MIN_BITS,
    column: str = "text",
) -> DataFrame:
    """Add ``secrets``, the spans detected in each full text, sorted by start offset, then ``SECRET_PATTERNS`` order.

    Pattern matches are always reported. A token of 16 or more characters containing a letter is reported as 'random'
    if it scores at least ``min_bits`` per character and no pattern match covers it. Null and empty texts have no
    spans, duplicate rows are preserved, and an existing ``secrets`` column is overwritten.
    """
    return map_texts(
        docs,
        column,
        lambda text: (find_secret_spans(text, model, min_bits),),
        SPAN_FIELDS,
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, min_bits: float = MIN_BITS
) -> DataFrame:
    """Replace each value detected by ``find_secrets`` with a placeholder. All rows are kept; null texts stay null."""

    def redact(text: str) -> tuple[str | None]:
        parts, cursor = [], 0
        for start, end in sorted(
            (span.value_start, span.end)
            for span in find_secret_spans(text, model, min_bits)
        ):
            if start >= cursor:
                parts += [text[cursor:start], PLACEHOLDER]
            cursor = max(cursor, end)
        return ("".join(parts) + text[cursor:] if parts else None,)

    redacted = map_texts(
        docs.select(pack_row(docs), "text"), "text", redact, "redacted STRING"
    )
    return with_text(redacted, coalesce("redacted", "text"))


def find_secret_spans(
    text: str, model: SecretModel, min_bits: float = MIN_BITS
) -> list[Span]:
    """Return the secret spans in ``text``, sorted by start offset."""
    spans = [
        Span(kind, *match.span(), match.start(1), model.score(match[1]))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    spans.sort(key=lambda span: span.start)
    starts = [span.start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    for token in TOKEN.finditer(text):
        is_covered = max_ends[bisect_right(starts, token.start())] >= token.end(1)
        if (
            not is_covered
            and LETTER.search(token[1])
            and (bits := model.score(token[1])) >= min_bits
        ):
            spans.append(Span(MODEL_KIND, *token.span(), token.start(), bits))
    return sorted(spans, key=lambda span: span.start)
