"""Micro-batch output of a streaming aggregation, kept readable as the stream runs for months.

Each micro-batch writes the rows whose aggregate changed to
``updates/gen=G/batch=N/run=R`` (``G = N // every``); a replayed batch writes
the same rows again in a new folder, and merging absorbs the repeat.  When a
generation is complete its rows are merged with the previous compacted table
into a committed snapshot (``compacted/version=G``).  The current table is the latest snapshot merged
with the generations after it, so a read lists one generation of batch
folders, not every batch since the stream started.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakemart.sources.snapshots import SnapshotTable, read_if_present

# Micro-batches per generation: how often the update rows are compacted.
COMPACT_EVERY = 100


class UpdateLog:
    """Update rows of a stream plus the rule that merges them into the current table.

    ``merge`` takes update rows (and compacted rows, which have the same
    columns) and returns one row per key; it must not depend on row order and
    must give the same result when a row is seen twice.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame],
                 every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = merge
        self.every = every
        self.compacted = SnapshotTable(spark, f"{self.root}/compacted")

    def _generation(self, gen: int) -> DataFrame | None:
        rows = read_if_present(self.spark, f"{self.root}/updates/gen={gen}")
        return None if rows is None else rows.drop("batch", "run")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: write the batch's update rows, compacting at the end of a generation.

        Every attempt at a batch writes a folder of its own; a replayed batch
        repeats the same rows, which the merge absorbs, so no write ever
        replaces another.
        """
        gen = batch_id // self.every
        run = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{self.root}/updates/gen={gen}/batch={batch_id}/run={run}")
        if batch_id % self.every == self.every - 1:
            current = self.current()
            if current is not None:
                self.compacted.commit(current, gen)

    def current(self) -> DataFrame | None:
        """The merged table: the latest compacted snapshot plus every generation written after it."""
        base = self.compacted.latest_version()
        parts = [] if base is None else [self.compacted.read(base)]
        gen = 0 if base is None else base + 1
        while True:
            rows = self._generation(gen)
            if rows is None:
                break
            parts.append(rows)
            gen += 1
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self.merge(rows)
