"""Streaming variants of the ingest jobs.

Each job is a stateful streaming aggregation in update mode.  Every
micro-batch writes the rows whose aggregate changed through ``foreachBatch``
into an update log (see ``updates.UpdateLog``); a replayed batch writes the
same rows again, which merging absorbs, so the result is exactly once.  The aggregates
only move one way (a survivor only gets smaller, a count only grows, a record
only gets newer), so the current table is the per-key extreme over all update
rows, which also makes a partially written batch harmless.  No watermark is
set: late rows are never dropped, and the state holds one row per key
(artist, load date or film).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.operators.dedup import keep_first
from lakemart.plans import refined, reports, trusted
from lakemart.schemas import TRUSTED_CREDITS_SCHEMA
from lakemart.session import checkpoint_root
from lakemart.sources.landing import page_fetch_errors, response_records
from lakemart.sources.snapshots import SnapshotTable
from lakemart.streaming.updates import COMPACT_EVERY, UpdateLog

CREDIT_ORDER = trusted.CREDIT_SURVIVOR_ORDER


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ credit survivors


def credit_survivor_updates(credit_lines: DataFrame) -> DataFrame:
    """Running survivor per artist of a stream of credit lines (raw strings)."""
    complete = trusted.complete_credits(trusted.movie_credits(credit_lines))
    best = F.min(F.struct(*[F.col(c) for c in CREDIT_ORDER])).alias("s")
    return complete.groupBy("artist_name").agg(best).select("artist_name", *[F.col(f"s.{c}").alias(c) for c in CREDIT_ORDER])


def credit_log(spark: SparkSession, root: str, every: int = COMPACT_EVERY) -> UpdateLog:
    """Update log of running survivors; merged, it holds one raw survivor per artist."""
    return UpdateLog(spark, root, lambda rows: trusted.surviving_credits(rows.select("artist_name", *CREDIT_ORDER)),
                     every)


def current_credits(log: UpdateLog) -> DataFrame:
    """Trusted credits as of the last written micro-batch."""
    survivors = log.current()
    if survivors is None:
        return log.spark.createDataFrame([], TRUSTED_CREDITS_SCHEMA)
    return trusted.typed_credits(survivors)


def start_credit_ingest(credit_lines: DataFrame, checkpoint: str, log: UpdateLog,
                        on_batch: Callable[[DataFrame, int], None] | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest of credit lines into trusted credits.

    ``on_batch`` runs after each micro-batch's updates are written (used to
    refresh downstream reports).
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    writer = (
        credit_survivor_updates(credit_lines).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(each)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def credits_stream_ingest(credit_lines: DataFrame, checkpoint: str, updates: str,
                          every: int = COMPACT_EVERY) -> DataFrame:
    """Run the ingest over everything available and return the resulting trusted credits."""
    log = credit_log(credit_lines.sparkSession, updates, every)
    _run(start_credit_ingest(credit_lines, checkpoint, log))
    return current_credits(log)


# ------------------------------------------------------- live subgenre report


def stream_subgenre_counts(credit_lines: DataFrame, catalog: DataFrame, checkpoint: str, root: str,
                           every: int = COMPACT_EVERY) -> DataFrame:
    """Keep the subgenre report current while credit lines stream in.

    After each micro-batch the report is recomputed from the current
    survivors and the fixed catalog and committed as a snapshot numbered by
    the batch; the latest committed report is the current one.
    """
    spark = credit_lines.sparkSession
    checkpoint_root(spark)
    log = credit_log(spark, f"{root}/updates", every)
    report = SnapshotTable(spark, f"{root}/report")
    # The catalog is fixed while credits stream in: clean it once, not once per micro-batch.
    trusted_catalog = trusted.trusted_catalog(catalog).checkpoint(eager=True)

    def refresh(_: DataFrame, batch_id: int) -> None:
        view = refined.view_from_wide(
            refined.refined_wide(current_credits(log), trusted_catalog), refined.dim_genre(spark)
        )
        report.commit(reports.subgenre_report(view), batch_id)

    _run(start_credit_ingest(credit_lines, checkpoint, log, on_batch=refresh))
    current = report.read()
    if current is None:
        return spark.createDataFrame([], "genre string, films bigint, avg_rating double, avg_popularity double")
    return current


# ---------------------------------------------------------- late arrivals


def late_flag(landed_at: Column, load_date: Column, days: int = 2) -> Column:
    """True when a row landed at or after midnight starting ``load_date + days``."""
    return landed_at >= F.date_add(load_date, days).cast("timestamp_ntz")


def _latest_counts(rows: DataFrame) -> DataFrame:
    """Counts only grow, so the latest count of a key is its largest."""
    return rows.groupBy("category", "load_date").agg(F.max("rows").alias("rows"), F.max("late_rows").alias("late_rows"))


def late_rows_by_load_date(credit_lines: DataFrame, checkpoint: str, updates: str,
                           every: int = COMPACT_EVERY) -> DataFrame:
    """Per (category, load_date): rows and late rows, kept current as rows stream in."""
    spark = credit_lines.sparkSession
    counts = credit_lines.groupBy("category", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late_flag(F.col("landed_at"), F.col("load_date")), 1)).alias("late_rows"),
    )
    log = UpdateLog(spark, updates, _latest_counts, every)
    query = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(log.write).trigger(availableNow=True).start()
    )
    _run(query)
    current = log.current()
    if current is None:
        return spark.createDataFrame([], "category string, load_date date, rows bigint, late_rows bigint")
    return current


# ------------------------------------------------------- response records


def newest_records(records: DataFrame) -> DataFrame:
    """Per film: the record of the latest response (fetched_at, then response_id), earliest position."""
    newest = F.max(
        F.struct(
            "fetched_at",
            "response_id",
            (-F.col("position")).alias("neg_position"),
            "film_name",
            "original_title",
            "genre_ids",
            "vote_count",
            "popularity",
        )
    ).alias("r")
    return records.groupBy("film_ref").agg(newest).select(
        "film_ref", "r.film_name", "r.original_title", "r.genre_ids", "r.vote_count", "r.popularity",
        "r.response_id", "r.fetched_at",
    )


def _newest_per_film(rows: DataFrame) -> DataFrame:
    """A response is identified by (fetched_at, response_id), so the newest record per film is unique."""
    return keep_first(rows, ["film_ref"], [F.col("fetched_at").desc(), F.col("response_id").desc()])


def catalog_pages_stream(pages: DataFrame, checkpoint: str, root: str, every: int = COMPACT_EVERY) -> DataFrame:
    """Parse a stream of captured responses into a current record per film.

    Responses that yield no records are set aside under ``root/rejects`` by a
    second, stateless query on the same stream.
    """
    spark = pages.sparkSession
    rejects = f"{root}/rejects"
    log = UpdateLog(spark, f"{root}/updates", _newest_per_film, every)
    records = response_records(pages).filter(F.col("film_ref").isNotNull())
    current = (
        newest_records(records).writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/records")
        .foreachBatch(log.write).trigger(availableNow=True).start()
    )
    set_aside = (
        page_fetch_errors(pages).writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .format("parquet").option("path", rejects).trigger(availableNow=True).start()
    )
    _run(current)
    _run(set_aside)
    newest = log.current()
    if newest is None:
        return spark.createDataFrame(
            [], "film_ref bigint, film_name string, original_title string, genre_ids array<int>, "
            "vote_count int, popularity double, response_id bigint, fetched_at timestamp_ntz"
        )
    return newest
