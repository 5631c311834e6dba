"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves the columns of ``docs``, including extra ones.
All columns are nullable, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from panelcast.llm.bpe import encode_texts
from panelcast.llm.columns import to_valid_utf8
from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.jobs import RANK_FILE, read_corpus_table
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.pieces import vocabulary_path
from panelcast.llm.quality import filter_by_quality
from panelcast.llm.secret_model import fit_secret_model, generate_labelled_samples
from panelcast.llm.secret_scan import redact_secrets
from panelcast.session import build_session
from panelcast.sources.files import TemporaryFolder
from panelcast.sources.tables import table_path
from panelcast.workspace import materialize, scratch_scope, ensure_checkpoint_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, short, repetitive or mostly non-prose."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and texts without secrets are unchanged."""
    return redact_secrets(docs, fit_secret_model(generate_labelled_samples(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text. Null and empty texts have no tokens."""
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), vocabulary_path(RANK_FILE), round_trip=True
    )
    decodes_to_text = col("decoded") == to_valid_utf8("text").cast("binary")
    n_tokens = size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "token_ids",
        n_tokens.alias("n_tokens"),
        decodes_to_text.alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared storage.

    Each result is released once the next is complete, so at most two are stored at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, ensure_checkpoint_dir(spark))
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), f"{folder.path}/{name}")
        if previous_folder:
            previous_folder.release()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
