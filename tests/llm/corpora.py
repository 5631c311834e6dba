"""Small test corpora and helpers. All texts are synthetic."""

import base64
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from panelcast.functions.names import quote_identifier
from panelcast.functions.reshape import create_small_dataframe
from panelcast.llm.jobs import RANK_FILE
from panelcast.llm.pieces import SPLIT_PATTERN, vocabulary_path

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa".split()

# Names of the operators' intermediate and output columns, plus one that requires quoting in SQL.
CLASHING_NAMES = """row node root key load rank range size group shard Slot kept n_words clean_text token_ids decoded
    secrets redacted matches licenses digest payload start a.b""".split()


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate sentences of random synthetic words that rarely repeat."""
    rng = random.Random(seed)
    separators = [
        ".\n" if i % 40 == 39 else ". " if i % 10 == 9 else " "
        for i in range(n_words - 1)
    ] + ["."]
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) + separator
        for separator in separators
    )


def replace_random_words(text: str, n_edits: int, seed: int = 0) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (4, "one"),
    (None, generate_text(70, 1)),
    (None, None),
    (5, generate_text(80, 2)),
    (5, generate_text(80, 2)),
    (6, generate_text(60, 3)),
    (6, generate_text(60, 4)),
    (-7, "Ünïcödé İß 日本語のテキスト 😀  x\x00y <|endoftext|> it's  \n\n  done "),
    (2**62, generate_text(60_000, 5)),
    (8, "a" * 50_000),
]


def make_documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs, or from texts assigned IDs starting at 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, pairs, "doc_id BIGINT, text STRING").coalesce(
        2
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names to ``df``, plus a map column, which Spark cannot sort or group by."""
    extra_cols = (lit("theirs").alias(name) for name in CLASHING_NAMES)
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples."""
    return [
        tuple(row)
        for row in df.select(*map(quote_identifier, columns or df.columns)).collect()
    ]


def has_same_rows(actual: Sequence[tuple], expected: Iterable[tuple]) -> bool:
    """Return whether both inputs contain the same rows with the same counts, ignoring order."""
    return Counter(map(repr, actual)) == Counter(map(repr, expected))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a test table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def load_tiktoken_encoding(file_name: str = RANK_FILE) -> tiktoken.Encoding:
    """Build the reference tiktoken encoder from a rank file."""
    fields = Path(vocabulary_path(file_name)).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
