"""The film lake jobs end to end: raw zone to trusted, refined star and view.

Each job reads what the previous one wrote, as the scheduled jobs would.
Row counts of every stage are recorded with ``DataFrame.observe`` while the
stages run, so auditing costs no extra pass over the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.plans import refined, trusted
from lakemart.plans.refined import Star
from lakemart.schemas import CATALOG_RECORD_SCHEMA
from lakemart.session import run_together
from lakemart.sources.catalog import register_tables
from lakemart.sources.files import read_json_lines, read_parquet, write_json_lines, write_table
from lakemart.sources.landing import date_parts, land_credit_files, read_landed_credits

log = logging.getLogger(__name__)

STAR_TABLES = ["dim_genre", "dim_film", "dim_date", "dim_artist", "fact"]

STAGES = [
    "raw_credits",
    "complete_credits",
    "trusted_credits",
    "raw_catalog",
    "titled_catalog",
    "trusted_catalog",
    "joined",
    "exploded",
    "wide",
    "dim_film",
    "dim_date",
    "dim_artist",
    "fact",
    "subgenre_view",
]

# Columns of a landed catalog record file, then the date partitions of its folder.
LANDED_CATALOG_SCHEMA = T.StructType(
    CATALOG_RECORD_SCHEMA.fields
    + [T.StructField("load_date", T.DateType()), T.StructField("fetched_at", T.TimestampNTZType())]
)
LANDED_CATALOG_FOLDER_SCHEMA = T.StructType(
    LANDED_CATALOG_SCHEMA.fields
    + [T.StructField(part, T.IntegerType()) for part in ("year", "month", "day")]
)


@dataclass
class StageCounts:
    """Row counts observed while stages run."""

    observations: dict[str, Observation] = field(default_factory=dict)

    def watch(self, df: DataFrame, stage: str) -> DataFrame:
        obs = Observation(stage)
        self.observations[stage] = obs
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def counts(self, *stages: str) -> dict[str, int]:
        """Observed rows of the named stages (all watched stages when none is named).

        A stage's count is available once an action has run through it.
        """
        names = stages or tuple(self.observations)
        return {stage: int(self.observations[stage].get["rows"]) for stage in names}


@dataclass
class Audit:
    """What a trusted job reports about its output: rows, schema and a preview."""

    rows: int
    schema: str
    preview: list


def audit(df: DataFrame, rows: int, key: str, n: int, name: str = "dataset") -> Audit:
    """Row count (already observed), schema and the first ``n`` rows by ``key``; also logged."""
    preview = [r.asDict() for r in df.orderBy(F.col(key).asc_nulls_last()).limit(n).collect()]
    result = Audit(rows, df.schema.simpleString(), preview)
    log.info("%s: %d rows, schema %s, first %d rows %s", name, rows, result.schema, n, preview)
    return result


# ------------------------------------------------------------------ landing


def land_catalog_records(records: DataFrame, root: str, new_root: bool = False) -> None:
    """Land film records as JSON Lines under ``year=/month=/day=`` of their load date.

    Only the dates present are replaced; ``new_root`` says ``root`` does not exist yet.
    """
    rows = records.select(*records.columns, *date_parts(F.col("load_date")))
    write_json_lines(rows, root, partition_by=["year", "month", "day"], new_root=new_root)


def read_landed_catalog(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Landed film records, or only those in ``files``."""
    return read_landed_catalog_folders(spark, root, files).drop("year", "month", "day")


def read_landed_catalog_folders(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Landed film records with their ``year``, ``month`` and ``day`` folder columns."""
    return read_json_lines(spark, files or root, LANDED_CATALOG_FOLDER_SCHEMA, basePath=root)


# ------------------------------------------------------------ trusted jobs


def trusted_credits_job(spark: SparkSession, raw_credits: DataFrame, out: str,
                        stages: StageCounts | None = None) -> Audit:
    """Landed credits to the trusted credits dataset (replaced on every run)."""
    stages = stages or StageCounts()
    rows = stages.watch(trusted.movie_credits(raw_credits), "raw_credits")
    complete = stages.watch(trusted.complete_credits(rows), "complete_credits")
    credits = stages.watch(trusted.typed_credits(trusted.surviving_credits(complete)), "trusted_credits")
    write_table(credits, out, "overwrite")
    written = read_parquet(spark, out)
    return audit(written, stages.counts("trusted_credits")["trusted_credits"], "artist_name", 5, "trusted credits")


def trusted_catalog_job(spark: SparkSession, raw_records: DataFrame, out: str,
                        stages: StageCounts | None = None) -> Audit:
    """Landed film records to the trusted catalog dataset (replaced on every run)."""
    stages = stages or StageCounts()
    rows = stages.watch(raw_records, "raw_catalog")
    titled = stages.watch(trusted.titled_catalog(rows.select(*trusted.TRUSTED_CATALOG_COLUMNS)), "titled_catalog")
    catalog = trusted.surviving_records(titled)
    catalog = stages.watch(catalog, "trusted_catalog")
    write_table(catalog, out, "overwrite")
    written = read_parquet(spark, out)
    return audit(written, stages.counts("trusted_catalog")["trusted_catalog"], "film_name", 20, "trusted catalog")


# ------------------------------------------------------------- refined job


def wide_job(spark: SparkSession, credits_path: str, catalog_path: str, out: str,
             stages: StageCounts | None = None) -> DataFrame:
    """Trusted datasets to the wide rows, written once and shared by every star table.

    Credits are read recursively, so files in nested folders are included.
    """
    stages = stages or StageCounts()
    credits = read_parquet(spark, credits_path, recursive=True)
    catalog = read_parquet(spark, catalog_path)
    joined = stages.watch(refined.join_on_title(credits, catalog), "joined")
    exploded = stages.watch(refined.explode_genres(joined), "exploded")
    wide = refined.with_decade(refined.drop_genre(exploded)).select(*refined.WIDE_COLUMNS)
    wide = stages.watch(wide, "wide")
    write_table(wide, out, "overwrite")
    return read_parquet(spark, out)


def star_job(spark: SparkSession, wide: DataFrame, root: str, mode: str = "error",
             stages: StageCounts | None = None) -> Star:
    """Wide rows to four dimensions and the fact, each in its own folder under ``root``.

    Writes fail when a table exists unless ``mode='overwrite'``.  The fact is
    written last and its keys are looked up in the dimensions as written.
    """
    stages = stages or StageCounts()
    paths = {name: f"{root.rstrip('/')}/{name}" for name in STAR_TABLES}
    builders = {"dim_film": refined.dim_film, "dim_date": refined.dim_date, "dim_artist": refined.dim_artist}

    def dimension(name):
        return lambda: write_table(stages.watch(builders[name](wide), name), paths[name], mode)

    run_together(
        lambda: write_table(refined.dim_genre(spark), paths["dim_genre"], mode),
        *[dimension(name) for name in builders],
    )
    films = read_parquet(spark, paths["dim_film"])
    artists = read_parquet(spark, paths["dim_artist"])
    dates = read_parquet(spark, paths["dim_date"])
    fact = stages.watch(refined.fact_rows(wide, films, artists, dates), "fact")
    write_table(fact, paths["fact"], mode)
    return read_star(spark, root)


def read_star(spark: SparkSession, root: str) -> Star:
    tables = {name: read_parquet(spark, f"{root.rstrip('/')}/{name}") for name in STAR_TABLES}
    return Star(**tables)


# ------------------------------------------------------------- whole lake


@dataclass
class Lake:
    """Paths and results of one full build of the lake."""

    root: str
    paths: dict[str, str]
    star: Star
    stages: StageCounts
    audits: dict[str, Audit]

    def register(self, spark: SparkSession) -> DataFrame:
        """Register the trusted and refined datasets by name; returns each one's row count."""
        names = ["trusted_credits", "trusted_catalog", *STAR_TABLES]
        return register_tables(spark, {n: self.paths[n] for n in names})

    def define_view(self, spark: SparkSession, name: str = "subgenre_view") -> DataFrame:
        """Define the reporting view by name over the registered star tables."""
        self.register(spark)
        registered = Star(*(spark.table(n) for n in STAR_TABLES))
        view = refined.subgenre_view(registered)
        view.createOrReplaceTempView(name)
        return spark.table(name)


def build_lake(spark: SparkSession, credit_lines: DataFrame, catalog_records: DataFrame, root: str,
               mode: str = "error", land: bool = True, new_root: bool = False) -> Lake:
    """Run the trusted and refined jobs into ``root``.

    With ``land`` both raw sources are first landed under ``root/raw`` (CSV and
    JSON Lines in dated folders; ``new_root`` when that zone does not exist
    yet) and the trusted jobs read the landed files; otherwise they read the
    given DataFrames directly.
    """
    root = root.rstrip("/")
    paths = {
        "raw_credits": f"{root}/raw/credits",
        "raw_catalog": f"{root}/raw/catalog",
        "trusted_credits": f"{root}/trusted/credits",
        "trusted_catalog": f"{root}/trusted/catalog",
        "wide": f"{root}/refined/_wide",
        **{name: f"{root}/refined/{name}" for name in STAR_TABLES},
    }
    if land:
        run_together(
            lambda: land_credit_files(credit_lines, paths["raw_credits"], new_root),
            lambda: land_catalog_records(catalog_records, paths["raw_catalog"], new_root),
        )
        credit_lines = read_landed_credits(spark, paths["raw_credits"])
        catalog_records = read_landed_catalog(spark, paths["raw_catalog"])
    stages = StageCounts()
    credit_audit, catalog_audit = run_together(
        lambda: trusted_credits_job(spark, credit_lines, paths["trusted_credits"], stages),
        lambda: trusted_catalog_job(spark, catalog_records, paths["trusted_catalog"], stages),
    )
    audits = {"trusted_credits": credit_audit, "trusted_catalog": catalog_audit}
    wide = wide_job(spark, paths["trusted_credits"], paths["trusted_catalog"], paths["wide"], stages)
    star = star_job(spark, wide, f"{root}/refined", mode, stages)
    return Lake(root, paths, star, stages, audits)
