"""Bloom filters on key columns, which let most rows of a wide table skip the shuffle for a join or ranking.

Each predicate may return false positives but never false negatives. It depends only on the key and is never
null, so it splits a table in two, and only the matching side needs the exact computation.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from panelcast.functions.names import quote_identifier

# Maximum filter size in 64-bit words (8 MB), regardless of key count. The false positive rate rises as it fills.
MAX_WORDS = 1 << 20


def bloom_contains_predicate(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> Column:
    """Build a predicate that is true for every row of ``df`` whose ``keys`` occur in ``other_df`` (null-safe)."""
    if any(df.schema[key].dataType != other_df.schema[key].dataType for key in keys):
        # Equal values of different types hash differently.
        return lit(True)
    return _might_contain(other_df.select(_hash_keys(keys).alias("hash")), keys)


def bloom_duplicate_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that is true for every row of ``df`` with duplicate ``keys`` (null-safe)."""
    return _might_contain(
        df.groupBy(_hash_keys(keys).alias("hash")).count().filter("count > 1"), keys
    )


def _might_contain(hashes_df: DataFrame, keys: Sequence[str]) -> Column:
    build_hash = col("hash")
    probe_hash = _hash_keys(keys)
    nonzero_words = (
        hashes_df.groupBy(pmod(build_hash, MAX_WORDS))
        .agg(bit_or(_bit_mask(build_hash)))
        .toArrow()
    )
    if not len(nonzero_words):
        return lit(False)
    words = np.zeros(
        min(MAX_WORDS, 1 << (len(nonzero_words) // 2).bit_length()), np.int64
    )
    np.bitwise_or.at(
        words, nonzero_words[0].to_numpy() % len(words), nonzero_words[1].to_numpy()
    )
    bitset_df = hashes_df.sparkSession.createDataFrame(pa.table({"words": [words]}))
    word = get(bitset_df.scalar(), pmod(probe_hash, len(words)).cast("int"))
    return _bit_mask(probe_hash).bitwiseAND(bitwise_not(word)) == 0


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quote_identifier, keys))


def _bit_mask(key_hash: Column) -> Column:
    """Build a mask from three bit positions, taken from parts of the hash not used for the word index."""
    bit_positions = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (32, 40, 48)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
