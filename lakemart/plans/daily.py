"""The daily entry point: land, clean, model and report one load date, safely restartable.

Landing replaces only the folders of the load date (dynamic partition
overwrite), so runs for other dates never touch them.  The trusted and
refined tables of a run are written into a folder of their own under the
date's numbered attempt and become visible only when the attempt is marked
committed (naming that folder), after its last table is written.  A run
stopped anywhere leaves the previous committed attempt current; running
again starts a new folder and never touches the stopped run's files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans import lake, reports
from lakemart.sources.landing import land_credit_files, landed_credits_for
from lakemart.sources.snapshots import SnapshotTable


def landed_catalog_for(spark: SparkSession, root: str, load_date: str) -> DataFrame:
    """Landed film records of one load date; the filter prunes every other date folder."""
    date = F.to_date(F.lit(load_date))
    rows = lake.read_landed_catalog_folders(spark, root)
    cond = (F.col("year") == F.year(date)) & (F.col("month") == F.month(date)) & (F.col("day") == F.dayofmonth(date))
    return rows.filter(cond).drop("year", "month", "day")


def daily_run(spark: SparkSession, credit_lines: DataFrame, catalog_records: DataFrame, lake_root: str,
              load_date: str, decades: Sequence[int] | None = None) -> DataFrame:
    """Run the whole lake for ``load_date`` and return its subgenre report."""
    root = lake_root.rstrip("/")
    day = F.to_date(F.lit(load_date))
    raw_credits, raw_catalog = f"{root}/raw/credits", f"{root}/raw/catalog"
    land_credit_files(credit_lines.filter(F.col("load_date") == day), raw_credits)
    lake.land_catalog_records(catalog_records.filter(F.col("load_date") == day), raw_catalog)

    attempts = SnapshotTable(spark, f"{root}/runs/load_date={load_date}")
    attempt = (attempts.latest_version() or 0) + 1
    folder, run = attempts.new_folder(attempt)
    built = lake.build_lake(
        spark,
        landed_credits_for(spark, raw_credits, load_date),
        landed_catalog_for(spark, raw_catalog, load_date),
        folder,
        land=False,
    )
    attempts.mark_committed(attempt, run)
    return reports.subgenre_report(built.define_view(spark), decades)


def committed_run(spark: SparkSession, lake_root: str, load_date: str) -> str | None:
    """Folder of the latest committed run for ``load_date`` (its trusted and refined tables)."""
    attempts = SnapshotTable(spark, f"{lake_root.rstrip('/')}/runs/load_date={load_date}")
    version = attempts.latest_version()
    return None if version is None else attempts.folder(version)


def latest_load_date(credit_lines: DataFrame) -> str:
    """The newest load date of the movie credits (the date a scheduled run would process)."""
    newest = credit_lines.filter(F.col("category") == "Movies").agg(F.max("load_date")).first()[0]
    return newest.isoformat()
