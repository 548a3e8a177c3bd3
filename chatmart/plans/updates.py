"""Keeping a stored warehouse up to date with new exports, day by day."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.operators import dimensions as dims
from chatmart.operators import facts, quality, reports
from chatmart.operators.ingest import parse_chats
from chatmart.plans.storage import expand_copies
from chatmart.sources import tables
from chatmart.sources.catalog import ensure_checkpoint_dir, publish_view, store_table, work_location
from chatmart.sources.versions import DayVersions

CHAT = ["timestamp", "sender", "message"]
#: Tables kept by day, with the columns that readers see.
BY_DAY = {
    "chats": CHAT,
    "fact_chat": ["date_key", "hour_key", "sender", "message", "timestamp"],
    "fact_word_count": ["date_key", "sender", "word", "count"],
}
#: How messages are partitioned before their words are counted.
MEMBER_DAY = ["date_key", "sender"]
DIMENSIONS = ("dim_date", "dim_hour", "dim_topic")
REPORTS = {
    "report_member_rankings": reports.REPORT_MEMBER_RANKINGS,
    "report_topic_rankings": reports.REPORT_TOPIC_RANKINGS,
    "report_animal_types": reports.REPORT_ANIMAL_TYPES,
}


def _with_day(chats: DataFrame, dim_date: DataFrame) -> DataFrame:
    return chats.join(facts.calendar_keys(dim_date), F.to_date(chats["timestamp"]) == F.col("date_key"), "left").select("date_key", *CHAT)


def _on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of the given days; `days` has at most one row per calendar day, and one for NULL."""
    days = F.broadcast(days.select(F.col("date_key").alias("_day")))
    return rows.join(days, F.col("date_key").eqNullSafe(F.col("_day")), "left_semi")


def _write_days(store: DayVersions, chats: DataFrame, version: str) -> None:
    """Store chats (date_key, timestamp, sender, message) and both facts of their days.

    The chats are read three times, so they should be kept, partitioned by `MEMBER_DAY`.
    """
    dim_date = store.spark.table(f"{store.database}.dim_date")
    store.write(chats, "chats", version)
    store.write(facts.fact_chat(chats.select(*CHAT), dim_date), "fact_chat", version)
    store.write(facts.keyed_word_count(chats), "fact_word_count", version)


def _partition_and_write_days(store: DayVersions, chats: DataFrame, version: str) -> None:
    chats = chats.repartition(*MEMBER_DAY).persist(StorageLevel.DISK_ONLY)
    try:
        _write_days(store, chats, version)
    finally:
        chats.unpersist()


def _finish(store: DayVersions, version: str) -> None:
    """Check the new version, let it take effect, and publish everything that reads it."""
    checked = {name: store.spark.table(f"{store.database}.{name}") for name in ("dim_date", "dim_hour")}
    checked["fact_word_count"] = store.read("fact_word_count", BY_DAY["fact_word_count"], version)
    store.write(quality.run_checks(store.spark, checked, quality.WAREHOUSE_RULES), "check_results", version)
    store.switch(version)
    publish_warehouse(store)


def publish_warehouse(store: DayVersions) -> None:
    """Publish chats, facts, check results and the three reports as views; nothing is computed."""
    for table, columns in BY_DAY.items():
        store.publish(table, columns)
    results = [c for c in store.spark.read.parquet(f"{store.root}/check_results").columns if c != "version"]
    store.publish_whole("check_results", results)
    names = {name: f"{store.database}.{name}" for name in (*DIMENSIONS, *BY_DAY)}
    for report, query in REPORTS.items():
        publish_view(store.spark, f"{store.database}.{report}", query.format(**names))


def build_by_day(store: DayVersions, chats: DataFrame, calendar: DataFrame) -> None:
    """Build the whole warehouse from chats and a calendar, as its first version."""
    spark = store.spark
    for name, rows in zip(DIMENSIONS, (dims.dim_date(calendar), dims.dim_hour(spark), dims.dim_topic(spark)), strict=True):
        store_table(rows, f"{store.database}.{name}", f"{store.root}/{name}")
    version = store.new()
    _partition_and_write_days(store, _with_day(chats, spark.table(f"{store.database}.dim_date")), version)
    store.list_days(spark.read.parquet(f"{store.root}/chats/version={version}").select("date_key").distinct(), version)
    _finish(store, version)


def merge_into_warehouse(store: DayVersions, incoming: DataFrame) -> DataFrame:
    """Merge newly exported chats into the warehouse and refresh the days that gained messages.

    A row that both sides have occurs as often as on the side with more copies of it. Only
    stored chats of days that occur in `incoming` are read, and only days that gain messages
    are written again. Returns those days: date (NULL for all days outside the calendar),
    messages_before, messages_added and total_words. Merging the same rows again gives no
    rows and changes nothing; a run that was stopped can simply be repeated.
    """
    spark, earlier, version = store.spark, store.current(), store.new()
    dim_date = spark.table(f"{store.database}.dim_date")
    ensure_checkpoint_dir(spark)
    incoming = _with_day(incoming.select(*CHAT), dim_date).persist(StorageLevel.DISK_ONLY)
    stored = _on_days(store.read("chats", ["date_key", *CHAT], earlier), incoming.select("date_key").distinct())
    both = stored.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(incoming.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    # Partitioned once, for comparing messages as well as for counting their words.
    copies = both.repartition(*MEMBER_DAY).groupBy("date_key", *CHAT).agg(F.sum("_old").alias("before"), F.greatest(F.sum("_old"), F.sum("_new")).alias("copies"))
    copies = copies.persist(StorageLevel.DISK_ONLY)
    try:
        return _merge_copies(store, copies, earlier, version)
    finally:
        copies.unpersist()
        incoming.unpersist()


def _merge_copies(store: DayVersions, copies: DataFrame, earlier: str, version: str) -> DataFrame:
    """Refresh the days with rows that have more `copies` than `before`."""
    spark = store.spark
    gained = copies.groupBy("date_key").agg(F.sum("before").alias("messages_before"), F.sum(F.col("copies") - F.col("before")).alias("messages_added"))
    gained = gained.where("messages_added > 0").checkpoint()
    if gained.isEmpty():
        publish_warehouse(store)
        return gained.select(F.col("date_key").alias("date"), "messages_before", "messages_added", F.lit(0).cast("long").alias("total_words"))

    _write_days(store, expand_copies(_on_days(copies, gained).select("date_key", *CHAT, "copies"), "copies"), version)
    store.list_days(gained, version, earlier)
    words = spark.read.parquet(f"{store.root}/fact_word_count/version={version}").groupBy("date_key").agg(F.sum("count").alias("total_words"))
    words = F.broadcast(words.withColumnRenamed("date_key", "_day"))
    changes = gained.join(words, gained.date_key.eqNullSafe(F.col("_day")), "left").select(
        F.col("date_key").alias("date"), "messages_before", "messages_added", F.coalesce("total_words", F.lit(0)).alias("total_words")
    )
    changes = store.write(changes, "changes", version)
    _finish(store, version)
    return changes


def incremental_warehouse_run(spark: SparkSession, tables_dir: str, root: str | None = None, database: str = "live_warehouse") -> DataFrame:
    """Build the warehouse from the stored chats, then bring it up to date with the exports."""
    store = DayVersions(spark, root or work_location(spark, "live_warehouse", uuid.uuid4().hex), database)
    build_by_day(store, tables.chats(spark, tables_dir), tables.landing_calendar(spark, tables_dir))
    return merge_into_warehouse(store, parse_chats(tables.export_lines(spark, tables_dir))[0])


def extend_calendar(store: DayVersions, calendar: str, holidays: DataFrame, until: str) -> DataFrame:
    """Add the days up to `until` that the stored table `calendar` lacks, and give waiting messages their day.

    Messages outside the calendar have no day in the facts. Only those are read and written
    again; the ones that still have no day stay as they are. Returns the added days with their
    holiday and number of messages. The calendar is stored last, so a run that was stopped can
    simply be repeated; another run for the same day gives no rows and changes nothing.
    """
    spark, earlier, version = store.spark, store.current(), store.new()
    ensure_checkpoint_dir(spark)
    before = spark.table(calendar)
    added = dims.landing_calendar(spark, holidays, end=until).join(F.broadcast(before.select("date")), "date", "left_anti").checkpoint()
    if added.isEmpty():
        return added.withColumn("n_messages", F.lit(0).cast("long"))
    extended = before.unionByName(added)
    dim_date = store_table(dims.dim_date(extended), f"{store.database}.dim_date", f"{store.root}/dim_date")
    waiting = store.read("chats", ["date_key", *CHAT], earlier).where("date_key IS NULL").select(*CHAT)
    _partition_and_write_days(store, _with_day(waiting, dim_date), version)
    written = spark.read.parquet(f"{store.root}/chats/version={version}").select("date_key")
    # The messages without a day are listed anew even if none is left.
    store.list_days(written.unionByName(spark.createDataFrame([(None,)], "date_key date")).distinct(), version, earlier)
    _finish(store, version)
    store_table(extended, calendar, f"{store.root}/calendar")
    messages = F.broadcast(store.read("chats", ["date_key"], version).join(F.broadcast(added), F.col("date_key") == F.col("date")).groupBy("date").agg(F.count("*").alias("n_messages")))
    return added.join(messages, "date", "left").fillna(0, ["n_messages"])


def calendar_rollover(spark: SparkSession, tables_dir: str, until: str = "2027-01-10", root: str | None = None, database: str = "rolled_warehouse") -> DataFrame:
    """Build the warehouse with the landing calendar, then extend that to the day of the run."""
    store = DayVersions(spark, root or work_location(spark, "rolled_warehouse", uuid.uuid4().hex), database)
    calendar = store_table(tables.landing_calendar(spark, tables_dir), "landing.rolled_calendar", f"{store.root}/calendar")
    build_by_day(store, tables.chats(spark, tables_dir), calendar)
    return extend_calendar(store, "landing.rolled_calendar", tables.public_holidays(spark, tables_dir), until)
