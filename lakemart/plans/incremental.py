"""Incremental maintenance: upserts, merges, version history and key-preserving refresh.

Every merge here is "keep the first row per key under a total order" applied
to the stored rows plus the new batch.  Such a merge is associative,
commutative and idempotent, so the stored table ends the same whatever the
batch order or size, and re-applying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import nulls_last_key
from lakemart.operators.dedup import keep_first
from lakemart.operators.ids import dense_ids
from lakemart.plans import refined, trusted
from lakemart.plans.lake import read_landed_catalog
from lakemart.plans.refined import Star
from lakemart.session import checkpoint_root
from lakemart.sources.landing import read_landed_credits
from lakemart.sources.snapshots import SnapshotTable, read_if_present

# ------------------------------------------------------------- landed files


def new_files(table: SnapshotTable, landed: DataFrame) -> list[str]:
    """Files behind ``landed`` that no committed version of ``table`` has merged.

    This lists folders and reads no rows.  A landed file never changes: late
    rows come in further files, and a reloaded date gets new ones.
    """
    return sorted({unquote(file) for file in landed.inputFiles()} - table.committed_labels())


def _merge_new_files(table: SnapshotTable, root: str, read: Callable[..., DataFrame],
                     merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Merge the files landed under ``root`` since the last commit of ``table``, and commit them by name."""
    landed = read(table.spark, root)
    files, version = new_files(table, landed), table.latest_version()
    if files or version is None:
        rows = read(table.spark, root, files) if files else landed
        table.commit(merge(table.read(), rows), (version or 0) + 1, "\n".join(files))
    return table.read()


def merge_landed_catalog(table: SnapshotTable, root: str) -> DataFrame:
    """The newest record of every film, after upserting the record files that are new under ``root``."""
    return _merge_new_files(table, root, read_landed_catalog, upsert_catalog)


def merge_landed_credits(table: SnapshotTable, root: str) -> DataFrame:
    """Trusted credits after merging the credit files that are new under ``root``; ``table`` holds the raw survivors."""
    return trusted.typed_credits(_merge_new_files(
        table, root, read_landed_credits, lambda stored, lines: merge_credits(stored, credit_survivors(lines))))


# ------------------------------------------------------------ catalog upsert

CATALOG_COLUMNS = [
    "film_ref",
    "film_name",
    "original_title",
    "genre_ids",
    "vote_count",
    "popularity",
    "vote_average",
    "release_date",
    "original_language",
    "overview",
    "source_ref",
    "load_date",
    "fetched_at",
]


def newest_record_order(records: DataFrame) -> list:
    """Latest fetch, then latest load date, then the remaining columns ascending, NULLs last."""
    types = {f.name: f.dataType for f in records.schema.fields}
    rest = [c for c in CATALOG_COLUMNS if c not in ("film_ref", "load_date", "fetched_at")]
    return [F.col("fetched_at").desc_nulls_last(), F.col("load_date").desc_nulls_last()] + [
        nulls_last_key(c, types[c]).asc() for c in rest
    ]


def upsert_catalog(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current catalog after applying ``batch``: the newest record of every film_ref."""
    rows = batch.select(*CATALOG_COLUMNS)
    if current is not None:
        rows = current.select(*CATALOG_COLUMNS).unionByName(rows)
    return keep_first(rows, ["film_ref"], newest_record_order(rows))


def apply_catalog(table: SnapshotTable, records: DataFrame) -> DataFrame:
    """Upsert those load dates of ``records`` into ``table`` that it does not hold as they are now."""
    dates, label = _changed_dates(table, records)
    if label:
        table.commit(upsert_catalog(table.read(), records.filter(dates)), (table.latest_version() or 0) + 1, label)
    return table.read()


def _changed_dates(table: SnapshotTable, rows: DataFrame) -> tuple[Column, str]:
    """A filter on ``load_date`` for the dates that ``table`` has yet to merge, and the label to commit them with.

    A date counts as merged with the rows it had: their number and the sum of
    their hashes, in any order.  A row that arrives late makes its date new
    again, and a stopped merge commits none of its dates.  One small row per
    date comes to the driver.
    """
    rows_hash = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)")
    states = rows.groupBy("load_date").agg(F.count("*").alias("rows"), F.sum(rows_hash).alias("hash")).collect()
    done = table.committed_labels()
    pending = {f"{r['load_date']} {r['rows']} {r['hash']}": r["load_date"] for r in states}
    pending = {label: date for label, date in pending.items() if label not in done}
    chosen = F.col("load_date").isin([d for d in pending.values() if d is not None])
    return (chosen | F.col("load_date").isNull() if None in pending.values() else chosen), "\n".join(sorted(pending))


# ------------------------------------------------------------ credits merge

RAW_SURVIVOR_COLUMNS = ["artist_name", *trusted.CREDIT_SURVIVOR_ORDER]


def credit_survivors(credit_lines: DataFrame) -> DataFrame:
    """Raw surviving credit per artist of a batch of credit lines (trusted credits before typing)."""
    complete = trusted.complete_credits(trusted.movie_credits(credit_lines))
    return trusted.surviving_credits(complete.select(*RAW_SURVIVOR_COLUMNS))


def merge_credits(stored: DataFrame | None, batch_survivors: DataFrame) -> DataFrame:
    """Replace an artist's stored credit only by one that comes first in survivor order."""
    rows = batch_survivors.select(*RAW_SURVIVOR_COLUMNS)
    if stored is not None:
        rows = stored.select(*RAW_SURVIVOR_COLUMNS).unionByName(rows)
    return trusted.surviving_credits(rows)


def merge_credit_lines(table: SnapshotTable, credit_lines: DataFrame) -> DataFrame:
    """Merge those load dates of ``credit_lines`` into the stored raw survivors that changed; returns typed trusted credits."""
    dates, label = _changed_dates(table, credit_lines)
    if label:
        merged = merge_credits(table.read(), credit_survivors(credit_lines.filter(dates)))
        table.commit(merged, (table.latest_version() or 0) + 1, label)
    return trusted.typed_credits(table.read())


# --------------------------------------------------------- artist versions

STATE_COLUMNS = ["artist_sex", "birth_year", "death_year"]


def daily_artist_states(credit_lines: DataFrame) -> DataFrame:
    """Per (artist, load date): the least (sex, birth, death) raw triple that day, NULLs last."""
    rows = trusted.without_null_marker(trusted.movie_credits(credit_lines)).filter(
        F.col("artist_name").isNotNull()
    )
    state = F.struct(*[nulls_last_key(c) for c in STATE_COLUMNS], *[F.col(c) for c in STATE_COLUMNS])
    return (
        rows.groupBy("artist_name", "load_date")
        .agg(F.min(state).alias("s"))
        .select("artist_name", "load_date", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS])
    )


def merge_states(stored: DataFrame | None, batch_states: DataFrame) -> DataFrame:
    """Stored daily states plus a batch's; a day seen twice keeps its least state."""
    rows = batch_states if stored is None else stored.unionByName(batch_states)
    order = [nulls_last_key(c).asc() for c in STATE_COLUMNS]
    return keep_first(rows, ["artist_name", "load_date"], order)


def artist_versions(states: DataFrame) -> DataFrame:
    """One row per version: a state and the dates it is valid from and to.

    A version starts on an artist's first date and whenever the state differs
    from the previous date's (NULL equal to NULL).  The windows run per artist
    over that artist's load dates only, a bounded group.
    """
    by_date = Window.partitionBy("artist_name").orderBy("load_date")
    same = None
    for c in STATE_COLUMNS:
        cond = F.col(c).eqNullSafe(F.lag(c).over(by_date))
        same = cond if same is None else (same & cond)
    first = F.row_number().over(by_date) == 1
    starts = states.withColumn("starts", first | ~same).filter("starts")
    next_start = Window.partitionBy("artist_name").orderBy("load_date")
    return starts.select(
        "artist_name",
        *STATE_COLUMNS,
        F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(next_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_artist_history(states_root: str, credit_lines: DataFrame, batch_column: str = "load_batch",
                         folder_unit: str = "day") -> DataFrame:
    """Merge batches of load dates into the stored daily states; returns the version history.

    Daily states are stored in folders of one ``folder_unit`` ('day' or
    'month') of load dates, so a batch reads and replaces only the folders of
    the dates it carries (dynamic partition overwrite): its cost follows the
    batch, not the history.  Pick the unit of the batches (daily loads, day
    folders).  A date delivered again keeps its least state, so re-merging a
    batch or resuming after a stop changes nothing.
    """
    spark = credit_lines.sparkSession
    checkpoint_root(spark)
    folder = F.trunc("load_date", "month") if folder_unit == "month" else F.col("load_date")
    batches = credit_lines.groupBy(batch_column).agg(F.min("load_date"), F.max("load_date")).collect()
    for key, first, last in sorted(batches):
        # The dates reach the scan; the batch column may be computed from them.
        lines = credit_lines.filter(F.col("load_date").between(first, last) & (F.col(batch_column) == F.lit(key)))
        states = daily_artist_states(lines.drop(batch_column))
        states = states.withColumn("folder", folder)
        stored = _read_states(spark, states_root)
        if stored is not None:
            folders = states.select("folder").distinct()
            stored = stored.join(F.broadcast(folders), "folder", "left_semi").select(*states.columns)
        merged = merge_states(stored, states).checkpoint(eager=True)
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("folder").parquet(states_root))
    return artist_versions(_read_states(spark, states_root).drop("folder"))


def _read_states(spark, root: str) -> DataFrame | None:
    stored = read_if_present(spark, root)
    return None if stored is None else stored.select("artist_name", "load_date", *STATE_COLUMNS, "folder")


# ------------------------------------------------- key-preserving refresh


def extend_ids(issued: DataFrame, keys: DataFrame, key: str, id_col: str) -> DataFrame:
    """A dimension that keeps every key ever issued an id and numbers new keys after the largest.

    ``issued`` holds ``key, id_col`` and attributes; ``keys`` holds the
    current rows (one per key).  New keys get ids max+1.. in ascending key
    order, NULL last.  Attributes come from ``keys``; a key that is not there
    now keeps its last ones, so its id is its own if it returns.
    """
    known = issued.select(F.col(key).alias("__key"), id_col)
    top = issued.agg(F.max(id_col)).first()[0] or 0
    old = keys.join(known, keys[key].eqNullSafe(known["__key"]), "inner").drop("__key")
    new = keys.join(known, keys[key].eqNullSafe(known["__key"]), "left_anti")
    numbered = dense_ids(new, [F.col(key).asc_nulls_last()], "__n")
    numbered = numbered.withColumn(id_col, F.col("__n") + F.lit(top)).drop("__n")
    current = keys.select(F.col(key).alias("__current"))
    absent = issued.join(current, issued[key].eqNullSafe(current["__current"]), "left_anti")
    return old.unionByName(numbered.select(*old.columns)).unionByName(absent.select(*old.columns))


def refresh_star(issued: Star, wide: DataFrame) -> Star:
    """The star for new wide rows, keeping every dimension id already issued.

    Film, date and artist keys seen before keep their ids; new keys are
    numbered after the largest issued id.  Facts are rebuilt from the wide
    rows against the refreshed dimensions.
    """
    films = extend_ids(issued.dim_film, refined.film_rows(wide), "film_name", "film_id")
    dates = extend_ids(issued.dim_date, refined.year_rows(wide), "release_year", "date_id")
    artists = extend_ids(issued.dim_artist, refined.artist_rows(wide), "artist_name", "artist_id")
    fact = refined.fact_rows(wide, films, artists, dates)
    return refined.Star(issued.dim_genre, films, dates, artists, fact)


def _changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose row is new, gone or different; both tables have one row per key."""
    return before.subtract(after).unionByName(after.subtract(before)).select(key).distinct()


def refresh_changed_facts(issued: Star, credits_before: DataFrame, catalog_before: DataFrame,
                          credits: DataFrame, catalog: DataFrame) -> Star:
    """The star for the trusted ``credits`` and ``catalog``, updated from the one ``issued`` for those before.

    A fact stays, with its id, if neither its artist's credit nor its film's
    record changed.  Only the others are joined anew, and new facts are
    numbered after the largest id.  Dimensions keep every id, as in
    ``refresh_star``.  Facts without a film name have no key to find them by,
    so they are always replaced.
    """
    checkpoint_root(credits.sparkSession)
    artists = _changed_keys(credits_before, credits, "artist_name").checkpoint()
    films = _changed_keys(catalog_before, catalog, "film_name").checkpoint()
    changed_films = catalog.join(films, "film_name", "left_semi").unionByName(catalog.filter("film_name IS NULL"))
    wide = refined.refined_wide(credits.join(artists, "artist_name", "left_semi"), catalog).unionByName(
        refined.refined_wide(credits.join(artists, "artist_name", "left_anti"), changed_films)).checkpoint()
    star = refresh_star(issued, wide)
    kept = issued.fact.filter("film_id IS NOT NULL").join(
        issued.dim_film.join(films, "film_name").select("film_id"), "film_id", "left_anti").join(
        issued.dim_artist.join(artists, "artist_name").select("artist_id"), "artist_id", "left_anti")
    top = issued.fact.agg(F.max("fact_id")).first()[0] or 0
    added = star.fact.withColumn("fact_id", F.col("fact_id") + F.lit(top))
    return Star(star.dim_genre, star.dim_film, star.dim_date, star.dim_artist, kept.select(*added.columns).unionByName(added))
