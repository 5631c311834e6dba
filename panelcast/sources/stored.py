"""Crash-safe Parquet tables updated through atomic batch commits.

Each batch is written to a new directory and becomes visible only once its commit marker exists. Files are
never modified or deleted, so failed writes cannot corrupt the table and concurrent reads stay valid.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from panelcast.operators.joins import join_null_safe
from panelcast.operators.sieve import bloom_duplicate_predicate
from panelcast.sources import files

_BATCH = "_batch"
_PART, _WHOLE = "part", "whole"

Lookup = Callable[[DataFrame], DataFrame]


class _Batch(NamedTuple):
    number: int
    is_whole_table: bool
    folder: str

    @classmethod
    def named(cls, batch_dir: str) -> "_Batch":
        batch_number, kind, _ = batch_dir.split("-")
        return cls(int(batch_number), kind == _WHOLE, batch_dir)


class BatchTable:
    """An append-oriented table that supports one writer at a time.

    Streaming writes pass ``batch_id`` for idempotency: committed batches are skipped, which ties the table
    to that stream's checkpoint. The table is compacted into one batch when it exceeds ``max_batches``.
    Files are sorted by ``cluster_by`` to enable data skipping on selective reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_batches: int = 200,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.max_batches = max_batches
        self.cluster_by = tuple(cluster_by)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._live_batches())

    def read(self, lookup: Lookup | None = None) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes. An optional ``lookup`` filters its scans by key."""
        return self._content(self._live_batches(), lookup)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` as a new batch."""
        self._commit_once(rows, batch_id, _PART)
        if len(self._live_batches()) > self.max_batches:
            self.compact()

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit_once(rows, batch_id, _WHOLE)

    def compact(self) -> None:
        """Rewrite the table as a single batch that supersedes all earlier ones."""
        batches = self._live_batches()
        if len(batches) > 1:
            rows = self._content(batches, None)
            rows = (
                rows.repartitionByRange(*self.cluster_by) if self.cluster_by else rows
            )
            self._commit(rows, batches[-1].number, _WHOLE)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted batch directories, which are safe to delete while no job is running."""
        live_dirs = {batch.folder for batch in self._live_batches()}
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name not in live_dirs
        ]

    def _content(self, batches: Sequence[_Batch], lookup: Lookup | None) -> DataFrame:
        return self._scan(batches, lookup).drop(_BATCH)

    def _scan(self, batches: Sequence[_Batch], lookup: Lookup | None) -> DataFrame:
        if not batches:
            raise FileNotFoundError(f"No batch has been stored in {self.path}")
        rows = self.spark.read.parquet(
            *(f"{self.path}/{batch.folder}" for batch in batches)
        )
        return lookup(rows) if lookup else rows

    def _commit_once(self, rows: DataFrame, batch_id: int | None, kind: str) -> None:
        next_batch_id = max(
            (batch.number + 1 for batch in self._live_batches()), default=0
        )
        if batch_id is None or batch_id >= next_batch_id:
            self._commit(rows, next_batch_id if batch_id is None else batch_id, kind)

    def _commit(self, rows: DataFrame, batch_number: int, kind: str) -> None:
        batch_dir = f"{batch_number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        rows = rows.sortWithinPartitions(*self.cluster_by) if self.cluster_by else rows
        rows.withColumn(_BATCH, lit(batch_number).cast("long")).write.parquet(
            f"{self.path}/{batch_dir}", compression="zstd"
        )
        files.write_text_atomic(self.spark, f"{self.path}/_commits/{batch_dir}", "")

    def _live_batches(self) -> list[_Batch]:
        batches = sorted(
            map(_Batch.named, files.list_names(self.spark, f"{self.path}/_commits"))
        )
        start = max(
            (index for index, batch in enumerate(batches) if batch.is_whole_table),
            default=0,
        )
        return batches[start:]


class KeyedTable(BatchTable):
    """A table that keeps the row with the highest ``version`` per ``key``, breaking ties by latest batch.

    Upsert cost scales with batch size rather than table size, because batches are merged
    on read or during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        max_batches: int = 16,
    ) -> None:
        super().__init__(spark, path, max_batches, cluster_by=key)
        self.key = tuple(key)
        self.version = tuple(version)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows`` with full-row replacement. Without version columns, keys must be unique in ``rows``."""
        if self.version:
            # Rows with unique keys need no deduplication, so they are written without a shuffle.
            maybe_duplicate = bloom_duplicate_predicate(rows, self.key)
            rows = rows.filter(~maybe_duplicate).unionByName(
                self._winners(rows.filter(maybe_duplicate), self.version)
            )
        self.append(rows, batch_id)

    def _content(self, batches: Sequence[_Batch], lookup: Lookup | None) -> DataFrame:
        if lookup or len(batches) < 2:
            return self._reconciled(batches, lookup)
        # Keys written only once need no merging, so their rows skip the shuffle.
        rows = self._scan(batches, None)
        maybe_duplicate = bloom_duplicate_predicate(rows, self.key)
        merged_rows = self._reconciled(batches, lambda df: df.filter(maybe_duplicate))
        return rows.filter(~maybe_duplicate).drop(_BATCH).unionByName(merged_rows)

    def _reconciled(
        self, batches: Sequence[_Batch], lookup: Lookup | None
    ) -> DataFrame:
        rows = self._scan(batches[:1], lookup)
        if len(batches) > 1:
            # The first batch holds most of the table, so only rank keys changed in later batches.
            changes = self._scan(batches[1:], lookup)
            changed_keys = changes.select(*self.key)
            if self.version:
                changes = changes.unionByName(
                    join_null_safe(rows, changed_keys, self.key, "left_semi")
                )
            unchanged_rows = join_null_safe(rows, changed_keys, self.key, "left_anti")
            rows = unchanged_rows.unionByName(
                self._winners(changes, (*self.version, _BATCH))
            )
        return rows.drop(_BATCH)

    def _winners(self, rows: DataFrame, version: Sequence[str]) -> DataFrame:
        # Spark also applies the rank filter before the shuffle, so a hot key shuffles only one row per task.
        latest_first_window = Window.partitionBy(*self.key).orderBy(*map(desc, version))
        return (
            rows.withColumn("_rank", row_number().over(latest_first_window))
            .filter("_rank = 1")
            .drop("_rank")
        )
