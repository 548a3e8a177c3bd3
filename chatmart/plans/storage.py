"""Jobs that write and read landing files, stored tables and views."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart import schemas
from chatmart.operators import dimensions as dims
from chatmart.operators import facts, quality, reports, sharing
from chatmart.operators.ingest import parse_chats
from chatmart.plans.ingest import land_exports
from chatmart.sources import csv_landing, tables
from chatmart.sources.catalog import ensure_checkpoint_dir, publish_view, store_table, work_location

LANDING_DB = "landing"
WAREHOUSE_DB = "warehouse"


def write_chats_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the chats as a CSV landing file and return what reads back."""
    path = path or work_location(spark, "write_chats_csv", "chats_csv")
    csv_landing.write_chats_csv(tables.chats(spark, tables_dir), path)
    return csv_landing.read_chats_csv(spark, path)


def write_calendar_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the landing calendar as a CSV file and return what reads back."""
    path = path or work_location(spark, "write_calendar_csv", "calendar_csv")
    csv_landing.write_calendar_csv(tables.landing_calendar(spark, tables_dir), path)
    return csv_landing.read_calendar_csv(spark, path)


def load_landing(spark: SparkSession, path: str, schema, table: str, location: str) -> DataFrame:
    """Load a landing CSV file with an explicit schema into a stored table, replacing it."""
    frame = spark.read.schema(schema).options(**csv_landing.READ_OPTIONS).csv(path)
    return store_table(frame, table, location)


def seed_landing_tables(
    spark: SparkSession, chats_csv: str, calendar_csv: str, root: str, database: str = LANDING_DB
) -> DataFrame:
    """Load chats and calendar CSV files into ``{database}.chats`` and ``{database}.calendar``.

    Both are read with explicit schemas and stored as Parquet tables under
    ``root``, replacing earlier content. Returns the stored chats.
    """
    load_landing(spark, calendar_csv, schemas.CALENDAR, f"{database}.calendar", f"{root}/calendar")
    load_landing(spark, chats_csv, schemas.CHATS, f"{database}.chats", f"{root}/chats")
    return spark.table(f"{database}.chats")


def materialize_fact_chat(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the message fact partitioned by date_key, replacing it in full; read it back."""
    location = location or work_location(spark, "materialize_table", "fact_chat")
    fact = facts.fact_chat(tables.chats(spark, tables_dir), dims.dim_date(tables.landing_calendar(spark, tables_dir)))
    stored = store_table(fact, f"{WAREHOUSE_DB}.fact_chat_by_day", location, partition_by=["date_key"])
    return stored.select("date_key", "hour_key", "sender", "message", "timestamp")


def _table(database: str, name: str) -> str:
    return f"{database}.{name}"


def build_tables(
    spark: SparkSession, chats: DataFrame, calendar: DataFrame, root: str, database: str = WAREHOUSE_DB
) -> dict[str, DataFrame]:
    """Store the three dimensions and two facts under ``root`` and publish the report views.

    Dimensions are stored first, the facts are built from the stored date
    dimension, and the views are defined over the stored tables last. Each
    table is replaced in full, so a rerun after a stop gives the same tables.
    """
    built = {}
    built["dim_date"] = store_table(dims.dim_date(calendar), _table(database, "dim_date"), f"{root}/dim_date")
    built["dim_hour"] = store_table(dims.dim_hour(spark), _table(database, "dim_hour"), f"{root}/dim_hour")
    built["dim_topic"] = store_table(dims.dim_topic(spark), _table(database, "dim_topic"), f"{root}/dim_topic")
    dim_date = built["dim_date"]
    built["fact_chat"] = store_table(
        facts.fact_chat(chats, dim_date), _table(database, "fact_chat"), f"{root}/fact_chat"
    )
    built["fact_word_count"] = store_table(
        facts.fact_word_count(chats, dim_date), _table(database, "fact_word_count"), f"{root}/fact_word_count"
    )
    names = {k: _table(database, k) for k in ("dim_date", "dim_hour", "dim_topic", "fact_chat", "fact_word_count")}
    built["report_member_rankings"] = publish_view(
        spark, _table(database, "report_member_rankings"), reports.REPORT_MEMBER_RANKINGS.format(**names)
    )
    built["report_topic_rankings"] = publish_view(
        spark, _table(database, "report_topic_rankings"), reports.REPORT_TOPIC_RANKINGS.format(**names)
    )
    built["report_animal_types"] = publish_view(
        spark, _table(database, "report_animal_types"), reports.REPORT_ANIMAL_TYPES.format(**names)
    )
    return built


def relation_counts(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    """One row per relation: its name and row count."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in built.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build and store the warehouse from the chats and the landing calendar; row count per relation."""
    root = root or work_location(spark, "build_warehouse")
    built = build_tables(spark, tables.chats(spark, tables_dir), tables.landing_calendar(spark, tables_dir), root)
    return relation_counts(spark, built)


def run_warehouse_checks(
    spark: SparkSession, built: dict[str, DataFrame], location: str, database: str = WAREHOUSE_DB
) -> DataFrame:
    """Evaluate the sixteen warehouse rules on stored tables and record the results as a table."""
    results = quality.run_checks(
        spark,
        {k: built[k] for k in ("dim_date", "dim_hour", "fact_word_count")},
        quality.WAREHOUSE_RULES,
    )
    return store_table(results, _table(database, "check_results"), location)


def warehouse_test_suite(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse, run the sixteen declared checks, record and return the results."""
    root = root or work_location(spark, "warehouse_test_suite")
    built = build_tables(spark, tables.chats(spark, tables_dir), tables.landing_calendar(spark, tables_dir), root)
    return run_warehouse_checks(spark, built, f"{root}/check_results")


def publish_member_rankings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store fact_chat and dim_date, publish the member ranking view over them, and query it."""
    root = root or work_location(spark, "publish_view")
    dim_date = store_table(
        dims.dim_date(tables.landing_calendar(spark, tables_dir)), _table(WAREHOUSE_DB, "pv_dim_date"), f"{root}/dim_date"
    )
    store_table(facts.fact_chat(tables.chats(spark, tables_dir), dim_date), _table(WAREHOUSE_DB, "pv_fact_chat"),
                f"{root}/fact_chat")
    names = {"fact_chat": _table(WAREHOUSE_DB, "pv_fact_chat"), "dim_date": _table(WAREHOUSE_DB, "pv_dim_date")}
    view = _table(WAREHOUSE_DB, "member_rankings")
    publish_view(spark, view, reports.REPORT_MEMBER_RANKINGS.format(**names))
    return spark.sql(f"SELECT * FROM {view}")


def full_refresh_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Parse exports, land chats, build and check the warehouse; return the daily member ranking.

    Every step replaces its outputs in full, so running again (or again after
    a stop at any point) gives the same tables and rows.
    """
    root = root or work_location(spark, "full_refresh_run")
    chats = land_exports(spark, tables.export_lines(spark, tables_dir), f"{root}/landing", "fr_landing")
    built = build_tables(spark, chats, tables.landing_calendar(spark, tables_dir), f"{root}/warehouse", "fr_warehouse")
    run_warehouse_checks(spark, built, f"{root}/warehouse/check_results", "fr_warehouse")
    return spark.sql("SELECT * FROM fr_warehouse.report_member_rankings")


#: Copies of a row are generated in blocks of this length, to bound the memory they take.
COPY_BLOCK = 1 << 20


def expand_copies(df: DataFrame, count_col: str, block: int = COPY_BLOCK) -> DataFrame:
    """Repeat each row ``count_col`` times, then drop ``count_col``."""
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    starts = df.select(*cols, n.alias("_n"), F.explode(F.sequence(F.lit(1).cast("long"), n, F.lit(block).cast("long"))).alias("_from"))
    last = F.least(F.col("_n"), F.col("_from") + block - 1)
    return starts.select(*cols, F.explode(F.sequence("_from", last)).alias("_k")).drop("_k")


def merge_chats(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two multisets of chat rows without doubling their overlap.

    Each distinct (timestamp, sender, message), NULL equal to NULL, occurs
    max(count in existing, count in incoming) times. Rows are counted per
    side with map-side combining, so a heavily repeated row travels as one
    count, and its copies are generated back block by block.
    """
    cols = ["timestamp", "sender", "message"]
    tagged = existing.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_i")).unionByName(
        incoming.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_i"))
    )
    counts = tagged.groupBy(*cols).agg(F.greatest(F.sum("_e"), F.sum("_i")).cast("long").alias("_n"))
    return expand_copies(counts, "_n")


def merge_overlapping_exports(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Merge messages parsed from the exports into the existing chats, storing the merged landing table."""
    location = location or work_location(spark, "merge_overlapping_exports", "chats")
    parsed, _, _ = parse_chats(tables.export_lines(spark, tables_dir))
    merged = merge_chats(tables.chats(spark, tables_dir), parsed)
    return store_table(merged, _table(LANDING_DB, "merged_chats"), location)


def calendar_landing_build(
    spark: SparkSession, tables_dir: str, location: str | None = None, start: str = "2020-01-01", end: str = "2026-12-31"
) -> DataFrame:
    """Generate the landing calendar for [start, end] with the caller's holidays; store and read it back."""
    location = location or work_location(spark, "calendar_landing_build", "calendar")
    calendar = dims.landing_calendar(spark, tables.public_holidays(spark, tables_dir), start, end)
    return store_table(calendar, _table(LANDING_DB, "generated_calendar"), location)


def merge_into_stored_chats(spark: SparkSession, incoming: DataFrame, name: str, location: str) -> DataFrame:
    """Merge ``incoming`` chat rows into the stored chats table at ``location`` in place.

    The merged rows are checkpointed into the shared folder before the table
    is replaced, because they are computed from the files being replaced.
    Merging the same rows again leaves the table unchanged.
    """
    ensure_checkpoint_dir(spark)
    if spark.catalog.tableExists(name):
        existing = spark.table(name).select("timestamp", "sender", "message")
    else:
        existing = spark.createDataFrame([], incoming.select("timestamp", "sender", "message").schema)
    merged = merge_chats(existing, incoming).checkpoint(eager=True)
    return store_table(merged, name, location)


def kept_secret(spark: SparkSession, name: str) -> str:
    """A random secret in the shared work folder, made on first use and the same ever after."""
    path = work_location(spark, "secrets", name)
    spark.createDataFrame([(secrets.token_hex(32),)], "secret string").coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.schema("secret string").parquet(path).first().secret


def shareable_chats(spark: SparkSession, tables_dir: str, key: str | None = None, location: str | None = None) -> DataFrame:
    """Store a copy of the chats under pseudonyms and with masked texts, and return it.

    `key` defaults to the environment variable PSEUDONYM_KEY, or else to a secret that is
    kept in the shared work folder.
    """
    key = key or os.environ.get("PSEUDONYM_KEY") or kept_secret(spark, "pseudonyms")
    copy = sharing.shareable_chats(tables.chats(spark, tables_dir), key)
    return store_table(copy, "shared.chats", location or work_location(spark, "shared", "chats"))


def update_holidays(
    spark: SparkSession, holidays: DataFrame, chats: DataFrame, calendar: str, dim_date: str, root: str
) -> DataFrame:
    """Apply a corrected holiday list to the stored table `calendar`, and rebuild `dim_date` from it.

    Returns each day whose holiday changed, whether it thereby became or stopped being a
    working day, and how many messages its reports count. Reports are views over the date
    dimension, so they follow. Applying a list again gives no rows and leaves the tables as
    they are; after a stop, a second run finishes the first.
    """
    before = spark.table(calendar)
    after = dims.tag_holidays(before.drop("holiday"), holidays).select(before.columns)
    old, new = F.col("old_holiday"), F.col("new_holiday")
    changed = before.select("date", "day_name", F.col("holiday").alias("old_holiday")).join(after.select("date", F.col("holiday").alias("new_holiday")), "date")
    working = ~F.col("day_name").isin("Saturday", "Sunday") & (old.isNull() != new.isNull())
    ensure_checkpoint_dir(spark)
    changed = changed.where(~old.eqNullSafe(new)).select("date", "old_holiday", "new_holiday", working.alias("working_day_changed")).checkpoint()
    if not changed.isEmpty():
        store_table(after, calendar, f"{root}/calendar")
    dimension = dims.dim_date(spark.table(calendar))
    if not spark.catalog.tableExists(dim_date) or not dimension.exceptAll(spark.table(dim_date)).isEmpty():
        store_table(dimension, dim_date, f"{root}/dim_date")
    days = F.broadcast(changed.select(F.col("date").alias("_changed")))
    messages = chats.join(days, F.to_date("timestamp") == F.col("_changed")).groupBy("_changed").agg(F.count("*").alias("n_messages"))
    return changed.join(messages, F.col("date") == F.col("_changed"), "left").select(*changed.columns, F.coalesce("n_messages", F.lit(0)).alias("n_messages"))


def holiday_list_update(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the landing calendar, then apply the caller's holiday list to it."""
    root = root or work_location(spark, "holiday_list_update")
    names = _table(LANDING_DB, "corrected_calendar"), _table(WAREHOUSE_DB, "corrected_dim_date")
    store_table(tables.landing_calendar(spark, tables_dir), names[0], f"{root}/calendar")
    return update_holidays(spark, tables.public_holidays(spark, tables_dir), tables.chats(spark, tables_dir), *names, root)
