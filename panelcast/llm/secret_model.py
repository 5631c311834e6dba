"""Distinguish random strings from identifiers using the log-likelihood ratio of two character-level Markov models."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    get,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    stack,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from panelcast.llm.batches import to_python_list
from panelcast.llm.columns import to_valid_utf8

# The space represents both start-of-string padding and any out-of-vocabulary character.
ALPHABET = " " + string.ascii_letters + string.digits + "+/_-"
ORDER = 2
PRIOR_WEIGHT = 64
BACKOFF_WEIGHT = 0.3
MAX_SAMPLES = 200_000
NAMES_PER_DOCUMENT = 25

# Common words in source code identifiers, so the model learns code naming even from a prose-only corpus.
CODE_WORDS = """
    abstract access account action adapter add address api application array async attribute authentication
    backup base batch buffer build button cache callback channel check class client column command component
    config connection container content context controller count create current customer data database default
    delete description directory display document download element email enable environment error event exception
    execute export factory field file filter find for format from function get global group handler header helper
    http image import index initialize input instance interface internal invalid item java json key layout length
    library limit list load local logger main manager map maximum memory message method model module name network
    node null number object of on option order output package page parameter parser password path payment pointer
    policy process product profile project property provider public query queue read record reference register
    repository request resource response result retry schedule search security server service session set settings
    size source start status storage stream string support system table template test thread timeout to token
    transaction type update user util validate value variable version view window with worker wrapper write
""".split()

_CODES = bytes(max(ALPHABET.find(chr(byte)), 0) for byte in range(256))


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratios of secrets to identifiers, indexed by context and next character."""

    log_ratios: np.ndarray

    def score(self, value: str) -> float:
        """Return the log-likelihood ratio of a non-empty ``value`` in bits per character. Higher means more random."""
        order = self.log_ratios.ndim - 1
        codes = _encode_chars(" " * order + value)
        return float(
            self.log_ratios[
                tuple(codes[shift : shift + len(value)] for shift in range(order + 1))
            ].mean()
        )


def fit_secret_model(samples: DataFrame, order: int = ORDER) -> SecretModel:
    """Fit the model on character transitions in ``samples`` (``value``, ``is_secret``), skipping rows with nulls.

    Only n-gram counts are collected to the driver, so the alphabet bounds their size. With no samples, all scores are 0.
    """
    padded = concat(lit(" " * order), regexp_replace("value", f"[^{ALPHABET}]", " "))
    ngrams = explode(regexp_extract_all(padded, lit(f"(?=(.{{{order + 1}}}))")))
    ngram_counts = (
        samples.select("is_secret", ngrams.alias("gram"))
        .dropna()
        .groupBy("is_secret", "gram")
        .count()
        .toArrow()
    )
    codes = _encode_chars("".join(to_python_list(ngram_counts["gram"]))).reshape(
        -1, order + 1
    )
    counts = np.zeros((2, *[len(ALPHABET)] * (order + 1)))
    counts[ngram_counts["is_secret"].to_numpy().astype(int), *codes.T] = ngram_counts[
        "count"
    ]
    return SecretModel(
        np.log2(
            _compute_transition_probs(counts[1]) / _compute_transition_probs(counts[0])
        ).astype(np.float32)
    )


def generate_labelled_samples(
    docs: DataFrame, max_samples: int = MAX_SAMPLES, column: str = "text"
) -> DataFrame:
    """Generate up to ``max_samples`` synthetic training samples from an unlabelled corpus.

    Identifiers are built in common naming conventions from ``CODE_WORDS`` or the words of hash-sampled documents.
    Each is paired with a random string: a digest in one of the encodings commonly used for keys.
    """
    n_sources = max_samples // (4 * NAMES_PER_DOCUMENT)
    texts = docs.select(to_valid_utf8(column).alias("text")).withColumn(
        "seed", xxhash64("text")
    )
    sampled = texts.filter(pmod("seed", max(docs.count(), 1)) < n_sources)
    corpus_words = sampled.select(
        "seed", regexp_extract_all(lower("text"), lit("[a-z]{2,32}"), 0).alias("words")
    )
    code_words = docs.sparkSession.range(n_sources).select(
        col("id").alias("seed"), lit(CODE_WORDS).alias("words")
    )
    corpus_samples = (
        _sample_words(corpus_words.filter("size(words) > 0"))
        .distinct()
        .orderBy("seed")
        .limit(n_sources)
    )
    word_samples = corpus_samples.union(_sample_words(code_words)).select(
        inline("draws")
    )
    stack_args = (lit(2), _random_identifier(), lit(False), _random_string(), lit(True))
    return word_samples.select(stack(*stack_args).alias("value", "is_secret"))


def _sample_words(vocabularies: DataFrame) -> DataFrame:
    """Sample the ``words`` needed for each row's identifiers. Sampling is map-side, so long texts are not shuffled."""

    def draw_sample(sample_index: Column) -> Column:
        seed = xxhash64("seed", sample_index)
        words = array(
            *(_pick_element(col("words"), xxhash64(seed, lit(i))) for i in range(3))
        )
        return struct(seed.alias("seed"), words.alias("words"))

    sample_indices = sequence(lit(1), lit(NAMES_PER_DOCUMENT))
    return vocabularies.select(
        "seed", transform(sample_indices, draw_sample).alias("draws")
    )


def _random_identifier() -> Column:
    pascal = replace(initcap(array_join("words", " ")), lit(" "))
    camel = concat(lower(left(pascal, lit(1))), substr(pascal, lit(2)))
    joined = [array_join("words", separator) for separator in ("_", "-", "/", "")]
    number = pmod(F.hash("seed"), 2100).cast("string")
    suffixes = array(
        *[lit("")] * 5, number, concat(lit("_"), number), concat(lit("-"), number)
    )
    styles = array(pascal, camel, *joined, upper(joined[0]), upper(joined[-1]))
    return concat(
        _pick_element(styles, col("seed")), _pick_element(suffixes, xxhash64("seed"))
    )


def _random_string() -> Column:
    hex_digest = sha2(col("seed").cast("string"), 384)
    base64 = F.base64(unhex(hex_digest))
    base62 = translate(base64, "+/", "")
    encodings = [
        hex_digest,
        upper(hex_digest),
        base64,
        translate(base64, "+/", "-_"),
        base62,
    ]
    encodings += [upper(base62), lower(base62)]
    return left(_pick_element(array(*encodings), col("seed")), lit(24))


def _pick_element(choices: Column, seed: Column) -> Column:
    return get(choices, pmod(seed, size(choices)).cast("int"))


def _compute_transition_probs(counts: np.ndarray) -> np.ndarray:
    """Compute P(character | context), smoothed by interpolating with the next lower-order model.

    Identifiers reuse words, so large counts overstate the evidence. The lower-order model therefore retains a
    weight of at least ``BACKOFF_WEIGHT`` regardless of sample size.
    """
    backoff_probs = (
        1 / len(ALPHABET)
        if counts.ndim == 1
        else _compute_transition_probs(counts.sum(axis=0))
    )
    probs = (counts + PRIOR_WEIGHT * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + PRIOR_WEIGHT
    )
    return (
        probs if counts.ndim == 1 else probs + BACKOFF_WEIGHT * (backoff_probs - probs)
    )


def _encode_chars(value: str) -> np.ndarray:
    return np.frombuffer(value.encode("ascii", "replace").translate(_CODES), np.uint8)
