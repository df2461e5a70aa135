"""Streaming jobs: a stop and restart from the checkpoint ends with exactly the batch result."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemart.operators.dedup import keep_first
from lakemart.plans import reports, trusted
from lakemart.plans.queries import catalog_pages, catalog_records, credit_lines, report_view
from lakemart.sources.landing import response_records
from lakemart.streaming import jobs
from tests.compare import spark_rows
from tests.conftest import data_dir


def _write_parts(df, order, parts):
    """Cut ``df`` into ``parts`` pieces in ``order``; each piece is written as new files for the stream."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    return [ranked.filter(F.col("__part") == i).drop("__part") for i in range(1, parts + 1)]


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_credit_ingest_survives_a_restart_and_late_rows(spark, scratch):
    lines = credit_lines(spark, data_dir("sf0.001"))
    chunks = _write_parts(lines, "landed_at", 4)
    source, checkpoint, updates = f"{scratch}/source", f"{scratch}/checkpoint", f"{scratch}/updates"
    for i, chunk in enumerate(chunks[:2]):
        chunk.write.parquet(f"{source}/chunk={i}")
    # Compact every two micro-batches, so the result also goes through compacted snapshots.
    jobs.credits_stream_ingest(_stream(spark, source, lines.schema), checkpoint, updates, every=2)
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.write.parquet(f"{source}/chunk={i}")
    # The earliest chunk lands again (a repeated landing): nothing may change.
    chunks[0].write.parquet(f"{source}/chunk=9")
    result = jobs.credits_stream_ingest(_stream(spark, source, lines.schema), checkpoint, updates, every=2)
    assert spark_rows(result) == spark_rows(trusted.trusted_credits(lines))
    assert spark.read.parquet(f"{updates}/compacted/_commits").count() >= 2


def test_late_row_counts_match_a_batch_count(spark, scratch):
    lines = credit_lines(spark, data_dir("sf0.001"))
    source = f"{scratch}/source"
    for i, chunk in enumerate(_write_parts(lines, "landed_at", 3)):
        chunk.write.parquet(f"{source}/chunk={i}")
    got = jobs.late_rows_by_load_date(_stream(spark, source, lines.schema), f"{scratch}/cp", f"{scratch}/out", every=2)
    expected = lines.groupBy("category", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("landed_at") >= F.date_add("load_date", 2).cast("timestamp_ntz"), 1)).alias("late_rows"),
    )
    assert spark_rows(got) == spark_rows(expected)


def test_response_stream_keeps_the_newest_record_per_film(spark, scratch):
    pages = catalog_pages(spark, data_dir("sf0.001"))
    source = f"{scratch}/source"
    for i, chunk in enumerate(_write_parts(pages, "fetched_at", 3)):
        chunk.write.parquet(f"{source}/chunk={i}")
    got = jobs.catalog_pages_stream(_stream(spark, source, pages.schema), f"{scratch}/cp", f"{scratch}/out", every=2)
    records = response_records(pages).filter(F.col("film_ref").isNotNull())
    expected = keep_first(records, ["film_ref"], [F.col("fetched_at").desc(), F.col("response_id").desc(),
                                                  F.col("position").asc()]).select(
        "film_ref", "film_name", "original_title", "genre_ids", "vote_count", "popularity", "response_id", "fetched_at")
    assert spark_rows(got) == spark_rows(expected)
    assert spark.read.parquet(f"{scratch}/out/rejects").count() == pages.filter("status_code <> 200").count() + \
        pages.filter("status_code = 200").count() - response_records(pages).select("response_id").distinct().count()


def test_live_report_ends_at_the_batch_report(spark, scratch):
    sf_dir = data_dir("sf0.001")
    lines = credit_lines(spark, sf_dir)
    source = f"{scratch}/source"
    for i, chunk in enumerate(_write_parts(lines, "landed_at", 3)):
        chunk.write.parquet(f"{source}/chunk={i}")
    got = jobs.stream_subgenre_counts(_stream(spark, source, lines.schema), catalog_records(spark, sf_dir),
                                      f"{scratch}/cp", scratch)
    assert spark_rows(got) == spark_rows(reports.subgenre_report(report_view(spark, sf_dir)))


def test_update_log_absorbs_replayed_batches_across_compactions(spark, scratch):
    from lakemart.streaming.updates import UpdateLog

    def newest(rows):
        return rows.groupBy("k").agg(F.max("n").alias("n"))

    log = UpdateLog(spark, f"{scratch}/log", newest, every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 3)], [("a", 4)]]
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, n long")
        log.write(df, batch_id)
        if batch_id in (1, 2):
            log.write(df, batch_id)  # the same micro-batch replayed after a failure
    assert sorted(tuple(r) for r in log.current().collect()) == [("a", 4), ("b", 3), ("c", 5)]
    assert log.compacted.latest_version() == 1
