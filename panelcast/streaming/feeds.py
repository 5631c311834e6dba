"""Read feeds as streams and run streaming jobs over all available data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelcast.sources.tables import FEED_SCHEMAS, table_path
from panelcast.workspace import make_scratch_path

REPLAY_BATCHES = 3
MIN_FILE_ROWS = 10_000


def read_feed_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(FEED_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job.

    A table with at least ``n_batches`` files is streamed in place. Otherwise it is first repartitioned
    into a scratch directory.
    """
    source_dir = table_path(data_dir, table)
    df = spark.read.schema(FEED_SCHEMAS[table]).parquet(source_dir)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        files_per_batch = min(
            spark.sparkContext.defaultParallelism,
            df.count() // (n_batches * MIN_FILE_ROWS),
        )
        source_dir = make_scratch_path(spark)
        n_files = n_batches * max(files_per_batch, 1)
        df.repartition(n_files).write.parquet(source_dir)
    return read_feed_stream(spark, source_dir, table, n_files // n_batches)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all available data, then stop. A later call with the same ``checkpoint_dir`` resumes from there."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
