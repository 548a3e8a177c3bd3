"""Streaming jobs over the message feed: messages with the time at which phones delivered them.

Files of the feed must arrive in the order of `received_at`; rows with the same `received_at`
are one delivery, which may be spread over several batches. Each batch writes folders named by
its id, so a batch that is repeated after a stop writes the same rows again, and results don't
depend on how the feed is cut into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from chatmart import schemas
from chatmart.sources.catalog import point_table
from chatmart.streaming.jobs import arriving, run_available
from chatmart.streaming.sinks import PART, month_part, read_or_empty

COPY = ["timestamp", "sender", "message"]


def first_deliveries(incoming: DataFrame, kept: DataFrame, within: dt.timedelta) -> DataFrame:
    """The messages of `incoming` that don't repeat one kept from a delivery at most `within` earlier.

    Messages are the same if timestamp, sender and text are, NULL equal to NULL. A repeat does not
    prolong the time: what counts is the last delivery that was kept. `kept` holds messages kept
    before, all of them delivered no later than those of `incoming`.
    """
    rows = incoming.select("received_at", *COPY, F.lit(None).cast("timestamp_ntz").alias("earlier"))
    rows = rows.unionByName(kept.select(F.lit(None).cast("timestamp_ntz").alias("received_at"), *COPY, F.col("received_at").alias("earlier")))
    messages = rows.groupBy(*COPY).agg(F.max("earlier").alias("last"), F.array_sort(F.collect_set("received_at")).alias("deliveries"))

    def keep(state, delivery):
        new = state["last"].isNull() | (delivery > state["last"] + F.lit(within))
        return F.when(new, F.struct(delivery.alias("last"), F.array_append(state["kept"], delivery).alias("kept"))).otherwise(state)

    start = F.struct("last", F.array().cast("array<timestamp_ntz>").alias("kept"))
    return messages.select(F.explode(F.aggregate("deliveries", start, keep, lambda state: state["kept"])).alias("received_at"), *COPY)


def feed_ingest(
    spark: SparkSession, source: str, out: str, table: str = "landing.feed_chats", within: dt.timedelta = dt.timedelta(hours=24), files_per_batch: int = 1
) -> DataFrame:
    """Append the feed's messages to the landing table `table`, each once even if it is delivered again.

    A message counts as delivered again if it was kept from a delivery at most `within` earlier.
    The landing table itself is the memory: each batch reads back only the days on which such
    deliveries can have come in, so a long feed doesn't slow it down.
    """
    path = f"{out}/chats"
    stored = StructType([*schemas.MESSAGE_FEED.fields, StructField("batch", LongType()), StructField("received_on", DateType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("received_at")).first()[0]
        if first is None:
            return
        since = first - within
        recent = (F.col("received_on") >= F.lit(since.date())) & (F.col("received_at") >= F.lit(since)) & (F.col("batch") < batch_id)
        new = first_deliveries(batch, read_or_empty(spark, path, stored).where(recent), within)
        new.withColumn("received_on", F.to_date("received_at")).write.mode("overwrite").partitionBy("received_on").parquet(f"{path}/batch={batch_id}")
        point_table(spark, table, stored, ["batch", "received_on"], path)

    run_available(arriving(spark, source, schemas.MESSAGE_FEED, files_per_batch).writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    return read_or_empty(spark, path, stored).select("received_at", *COPY)


def published_counts(counts: DataFrame, deliveries: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """When the daily counts of each member are published, from counts per delivery.

    `counts` has date, sender, received_at and n; `deliveries` has received_at and latest, the
    latest time of a message in it. A day is final after the first delivery that leaves the latest
    time seen more than `lateness` behind the day's end. What came until then is published with
    that delivery, later messages as corrections with their own. Returns date, sender,
    published_at (the last delivery for days that aren't final), is_correction, added,
    total_messages and is_open.
    """
    in_order = Window.orderBy("received_at")
    # Days before `open_from` are final once the delivery is in. One row per delivery.
    steps = deliveries.select("received_at", F.to_date(F.max("latest").over(in_order) - F.lit(lateness)).alias("open_from"))
    known = steps.where("open_from IS NOT NULL").withColumn("before", F.lag("open_from").over(in_order))
    closing = known.where("open_from > before").select(F.explode(F.expr("sequence(before, date_sub(open_from, 1))")).alias("date"), F.col("received_at").alias("final_at"))
    last = deliveries.agg(F.max("received_at")).first()[0]
    start = known.orderBy("received_at").first()
    if start is not None:
        at_start = F.when(F.col("date") < F.lit(start.open_from), F.lit(start.received_at))
        counts = counts.join(F.broadcast(closing), "date", "left").withColumn("final_at", F.coalesce("final_at", at_start))
    else:
        counts = counts.withColumn("final_at", F.lit(None).cast("timestamp_ntz"))
    known = counts.withColumn("published_at", F.greatest("received_at", F.coalesce("final_at", F.lit(last))))
    published = known.groupBy("date", "sender", "published_at").agg(
        F.coalesce(F.bool_or(F.col("received_at") > F.col("final_at")), F.lit(False)).alias("is_correction"),
        F.sum("n").alias("added"), F.bool_and(F.col("final_at").isNull()).alias("is_open"),
    )
    so_far = Window.partitionBy("date", "sender").orderBy("published_at")
    return published.select("date", "sender", "published_at", "is_correction", "added", F.sum("added").over(so_far).alias("total_messages"), "is_open")


_COUNTS = StructType(
    [StructField("date", DateType()), StructField("sender", StringType()), StructField("received_at", TimestampNTZType()),
     StructField("n", LongType()), StructField("batch", LongType()), StructField(PART, StringType())]
)
_DELIVERIES = StructType([StructField("received_at", TimestampNTZType()), StructField("latest", TimestampNTZType()), StructField("batch", LongType())])
_PUBLISHED = StructType(
    [StructField("date", DateType()), StructField("sender", StringType()), StructField("published_at", TimestampNTZType()),
     StructField("is_correction", BooleanType()), StructField("added", LongType()), StructField("total_messages", LongType())]
)


class _Publisher:
    """Publishes the counts of complete deliveries; one is complete when a later one has begun."""

    def __init__(self, spark: SparkSession, out: str, lateness: dt.timedelta) -> None:
        self.spark, self.out, self.lateness = spark, out, lateness

    def deliveries(self, batch_id: int | None) -> DataFrame:
        """Every delivery up to a batch (None: all), and the latest time of a message in it."""
        rows = read_or_empty(self.spark, f"{self.out}/deliveries", _DELIVERIES)
        rows = rows if batch_id is None else rows.where(F.col("batch") <= batch_id)
        return rows.groupBy("received_at").agg(F.max("latest").alias("latest"))

    def complete(self, batch_id: int | None) -> dt.datetime | None:
        newest = self.deliveries(batch_id).orderBy(F.desc("received_at")).limit(2).collect()
        return newest[1].received_at if len(newest) == 2 else None

    def between(self, after: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
        """What deliveries later than `after` publish, up to `until` (None: the end of the feed).

        Only months that can have a new row are read: those of days that were open before, and
        those for which messages came in.
        """
        counts = read_or_empty(self.spark, f"{self.out}/counts", _COUNTS)
        deliveries = self.deliveries(None)
        if until is not None:
            counts, deliveries = (df.where(F.col("received_at") <= F.lit(until)) for df in (counts, deliveries))
        if after is None:
            return published_counts(counts, deliveries, self.lateness)
        new = F.col("received_at") > F.lit(after)
        months = [row[PART] for row in counts.where(new).select(PART).distinct().collect()]
        latest = deliveries.where(~new).agg(F.max("latest")).first()[0]
        still_open = F.lit(True) if latest is None else F.col(PART) >= f"{latest - self.lateness:%Y-%m}"
        counts = counts.where(still_open | F.col(PART).isin(months))
        return published_counts(counts, deliveries, self.lateness).where(F.col("published_at") > F.lit(after))


def daily_count_corrections(
    spark: SparkSession, source: str, out: str, lateness: dt.timedelta = dt.timedelta(days=1),
    clock_ahead: dt.timedelta = dt.timedelta(days=1), files_per_batch: int = 1,
) -> DataFrame:
    """Daily counts of each member, published when a day is final, with a correction whenever late messages arrive.

    `published_counts` says when a day is final. Messages stamped more than `clock_ahead` after
    their delivery come from a wrong clock; they are kept in `{out}/bad_clock` and not counted.
    Final days and corrections are appended to `{out}/published` while the feed runs. What
    is still open when it ends goes to `{out}/open_days`, which the next run replaces. The
    result has both.
    """
    publisher = _Publisher(spark, out, lateness)
    right_clock = F.col("timestamp") <= F.col("received_at") + F.lit(clock_ahead)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(~right_clock).write.mode("overwrite").parquet(f"{out}/bad_clock/batch={batch_id}")
        counts = batch.where(right_clock).groupBy(F.to_date("timestamp").alias("date"), "sender", "received_at").agg(F.count("*").alias("n"))
        counts.withColumn(PART, month_part("date")).write.mode("overwrite").partitionBy(PART).parquet(f"{out}/counts/batch={batch_id}")
        # A clock that runs ahead must not make a day final early.
        latest = F.max(F.when(right_clock, F.least("timestamp", "received_at"))).alias("latest")
        batch.groupBy("received_at").agg(latest).coalesce(1).write.mode("overwrite").parquet(f"{out}/deliveries/batch={batch_id}")
        after, until = publisher.complete(batch_id - 1), publisher.complete(batch_id)
        if until is not None and until != after:
            new = publisher.between(after, until).where("NOT is_open").drop("is_open")
            new.write.mode("overwrite").parquet(f"{out}/published/batch={batch_id}")

    run_available(arriving(spark, source, schemas.MESSAGE_FEED, files_per_batch).writeStream.foreachBatch(handle), f"{out}/_checkpoint")
    if not publisher.deliveries(None).isEmpty():
        rest = publisher.between(publisher.complete(None), None).drop("is_open")
        rest.write.mode("overwrite").parquet(f"{out}/open_days")
    final, still_open = (read_or_empty(spark, f"{out}/{part}", _PUBLISHED).select(*_PUBLISHED.names) for part in ("published", "open_days"))
    return final.unionByName(still_open)
