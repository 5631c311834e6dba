"""Predefined jobs that each apply one operator to a full table in a data directory and return row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    transform,
)

from panelcast.llm.bpe import encode_texts
from panelcast.llm.columns import text_digest, to_valid_utf8
from panelcast.llm.decontamination import find_contamination
from panelcast.llm.html_text import extract_main_text
from panelcast.llm.license_rules import PHRASE
from panelcast.llm.licenses import detect_licenses
from panelcast.llm.near_duplicates import cluster_near_duplicates
from panelcast.llm.pieces import vocabulary_path
from panelcast.llm.quality import evaluate_quality
from panelcast.llm.secret_model import fit_secret_model, generate_labelled_samples
from panelcast.llm.secret_scan import MODEL_KIND, SECRET_PATTERNS, find_secrets
from panelcast.llm.sharding import assign_shards, text_size
from panelcast.llm.token_files import read_token_files, write_token_files
from panelcast.llm.warc import archive_pages, read_archive
from panelcast.sources import files
from panelcast.sources.tables import table_path
from panelcast.workspace import make_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SHARDS = 8

# A Parquet file up to UNSPLIT_BYTES is usually one row group; less than TASK_BYTES is not worth the task overhead.
UNSPLIT_BYTES, TASK_BYTES = 128 << 20, 2 << 20


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    encoded_df = encode_texts(
        _documents(spark, data_dir), vocabulary_path(RANK_FILE), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the WARC records back, and report whether each is a response or a revisit."""
    path = make_scratch_path(spark)
    archive_pages(_pages(spark, data_dir), path)
    return read_archive(spark, path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        length("record").cast("long").alias("record_bytes"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match between a document and a benchmark item, with its edit distance and word offsets."""
    return find_contamination(
        _documents(spark, data_dir),
        spark.read.parquet(table_path(data_dir, "benchmark")),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size, keeping identical texts adjacent."""
    sized_df = _documents(spark, data_dir).select(
        "doc_id",
        text_size().alias("size"),
        crc32(to_valid_utf8("text").cast("binary")).alias("text_crc32"),
        text_digest("text").alias("digest"),
    )
    sharded_df = assign_shards(sized_df, SHARDS, group=col("digest"), size=col("size"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(_pages(spark, data_dir))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus the spans of all detected secrets."""
    docs = _documents(spark, data_dir)
    findings_df = find_secrets(docs, fit_secret_model(generate_labelled_samples(docs)))

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != MODEL_KIND)
    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        digest,
        format_spans(col("secrets")).alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document offsets and labels of phrase-tier license matches, plus the labels from all rules."""
    findings_df = detect_licenses(_documents(spark, data_dir))
    phrases = F.filter("detections", lambda detection: detection["tier"] == PHRASE.name)

    def format_labels(labels: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(labels)))

    return findings_df.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start_word"]).alias("first_word"),
        array_max(phrases["start_word"]).alias("last_word"),
        format_labels(phrases["label"]).alias("base_labels"),
        format_labels(concat(phrases["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return evaluate_quality(_documents(spark, data_dir)).select("doc_id", *metric_cols)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    path = make_scratch_path(spark)
    write_token_files(
        _documents(spark, data_dir),
        path,
        vocabulary_path(TOKENIZER_FILE),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table, repartitioning it if it is too small for Spark to split, since rows are costly to process."""
    path = table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) < parallelism
        and TASK_BYTES < (size := files.total_bytes(spark, path)) < UNSPLIT_BYTES
    ):
        return df.repartition(min(parallelism, 1 + size // TASK_BYTES))
    return df


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
