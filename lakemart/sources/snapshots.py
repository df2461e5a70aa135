"""Parquet tables replaced by whole snapshots, committed with a marker.

A table is a folder of numbered snapshots.  Each write goes to a folder of its
own (``version=N/run=R``) and becomes visible only when a one-row commit
marker naming that folder is written under ``_commits``.  A job stopped
halfway leaves the previous snapshot current; running it again writes a new
folder, so no run ever overwrites or removes another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/_commits")

    def latest_version(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def _marker(self, version: int):
        commits = self._commits()
        if commits is None:
            return None
        return commits.where(F.col("version") == F.lit(version)).orderBy("run").first()

    def folder(self, version: int, run: str | None = None) -> str:
        """Folder of one write of snapshot ``version``; the committed one when ``run`` is not given."""
        if run is None:
            marker = self._marker(version)
            run = marker["run"] if marker is not None else None
        base = f"{self.root}/version={version}"
        return base if run is None else f"{base}/run={run}"

    def new_folder(self, version: int) -> tuple[str, str]:
        """A fresh folder for writing snapshot ``version``, and the run name to commit it with."""
        run = uuid.uuid4().hex[:12]
        return self.folder(version, run), run

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.folder(version))

    def mark_committed(self, version: int, run: str, label: str | None = None) -> None:
        """Make the ``run`` folder of ``version`` visible; call only after everything in it is written.

        ``label`` names what the version applied (such as a batch key).
        """
        marker = self.spark.range(1).select(
            F.lit(version).alias("version"),
            F.lit(run).cast("string").alias("run"),
            F.lit(label).cast("string").alias("label"),
        )
        marker.write.mode("errorifexists").parquet(f"{self.root}/_commits/at={version}/by={run}")

    def label(self, version: int) -> str | None:
        """The label a committed version was marked with."""
        marker = self._marker(version)
        return None if marker is None else marker["label"]

    def committed_labels(self) -> set[str]:
        """What every committed version was labelled with; a label may list several things, one a line."""
        commits = self._commits()
        if commits is None:
            return set()
        labels = commits.select("label").where(F.col("label").isNotNull()).collect()
        return {part for r in labels for part in r[0].split("\n")}

    def commit(self, df: DataFrame, version: int, label: str | None = None) -> DataFrame:
        """Write ``df`` as snapshot ``version`` in a new folder and commit it; returns it as read back."""
        folder, run = self.new_folder(version)
        df.write.mode("errorifexists").parquet(folder)
        self.mark_committed(version, run, label)
        return self.spark.read.parquet(folder)
