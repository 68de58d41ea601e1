"""Exactly-once micro-batch commits into versioned tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from wordmill.sources.store import VersionedTable

# Version 0 of a stream-owned table holds its starting rows; batch ``e`` commits ``e + 1``.
FIRST_BATCH_VERSION = 1


def batch_version(batch_id: int) -> int:
    return batch_id + FIRST_BATCH_VERSION


def ensure_started(table: VersionedTable, initial: DataFrame | None) -> None:
    """Commit the starting rows as version 0 unless the table already has versions."""
    if table.latest() is None:
        table.commit(initial if initial is not None else table.empty(), 0, meta={"start": True})


def once_per_batch(table: VersionedTable, apply: Callable[[DataFrame, int, int | None], None],
                   prepare: Callable[[DataFrame], DataFrame] | None = None):
    """Wrap ``apply(batch_df, batch_id, previous_version)`` so each batch commits at most once.

    ``apply`` must commit version ``batch_version(batch_id)`` of ``table``. A batch whose
    version is already committed, as after a restart between the commit and Spark's own
    batch bookkeeping, is skipped, and so is a batch without rows. ``previous`` is the
    latest committed version, which need not be the one before. With ``prepare``, what it
    makes of the batch is kept and handed on instead of the batch's rows.
    """
    def run(batch_df: DataFrame, batch_id: int) -> None:
        latest = table.latest()
        if latest is not None and latest >= batch_version(batch_id):
            return
        # The batch feeds several actions; persisting it keeps the source and any
        # stateful operator upstream from running more than once per batch.
        batch_df = (prepare(batch_df) if prepare else batch_df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Batches that only advance a watermark carry no rows and change nothing.
            if not batch_df.isEmpty():
                apply(batch_df, batch_id, latest)
        finally:
            batch_df.unpersist()
    return run
