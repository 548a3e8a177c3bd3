"""Who-replies-to-whom graph and link-analysis influence scores."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatmart.functions.time import epoch_seconds


def _answered_stamps(msgs: DataFrame, window_minutes: int) -> DataFrame:
    """(timestamp, prev_ts): the latest earlier distinct stamp, where it is close enough.

    The previous stamp is found within gap-sized time buckets (or is the last
    stamp of the bucket before), so no window spans the whole stream.
    """
    gap = window_minutes * 60
    stamps = msgs.select("timestamp").distinct().withColumn("_e", epoch_seconds(F.col("timestamp")))
    stamps = stamps.withColumn("_b", F.floor(F.col("_e") / F.lit(gap)))
    w = Window.partitionBy("_b").orderBy("_e")
    lagged = stamps.withColumn("_pe", F.lag("_e").over(w)).withColumn("_pt", F.lag("timestamp").over(w))
    bucket_last = stamps.groupBy((F.col("_b") + 1).alias("_b")).agg(
        F.max(F.struct("_e", "timestamp")).alias("_last")
    )
    found = lagged.join(bucket_last, "_b", "left").select(
        "timestamp",
        F.coalesce("_pe", F.col("_last._e")).alias("_pe"),
        F.coalesce("_pt", F.col("_last.timestamp")).alias("prev_ts"),
        "_e",
    ).filter(F.col("prev_ts").isNotNull() & (F.col("_e") - F.col("_pe") <= gap))
    return found.select("timestamp", "prev_ts")


def _senders_at(msgs: DataFrame) -> DataFrame:
    return msgs.groupBy("timestamp", "sender").agg(F.count(F.lit(1)).alias("n"))


def reply_edges(chats: DataFrame, window_minutes: int = 30) -> DataFrame:
    """Weighted reply edges (src replies to dst): weight = src's messages that reply to dst.

    A message replies to the senders of the latest earlier distinct stamp,
    if that stamp is at most ``window_minutes`` before it and the sender is
    someone else. This lists every pair of members who met, for groups of few
    members; ``reply_graph_influence`` does without that list.
    """
    msgs = chats.filter(F.col("sender").isNotNull())
    senders_at = _senders_at(msgs)
    replies = senders_at.join(_answered_stamps(msgs, window_minutes), "timestamp")
    targets = senders_at.select(F.col("timestamp").alias("prev_ts"), F.col("sender").alias("dst"))
    return (
        replies.join(targets, "prev_ts")
        .filter(F.col("sender") != F.col("dst"))
        .groupBy(F.col("sender").alias("src"), "dst")
        .agg(F.sum("n").cast("double").alias("weight"))
    )


def pagerank(edges: DataFrame, damping: float = 0.85, iterations: int = 20, checkpoint_every: int = 1) -> DataFrame:
    """Weighted PageRank over (src, dst, weight) edges: (node, score), scores summing to 1.

    Rank flows along edges in proportion to their weight; nodes without out
    edges spread theirs evenly. The rank table (one row per member) is
    checkpointed after each iteration, so neither the plan nor the work of
    an iteration grows with the iteration count.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")
    ).checkpoint(eager=True)
    has_out = links.select(F.col("src").alias("node")).distinct()
    ranks = nodes.withColumn("score", F.lit(1.0 / n))
    for i in range(iterations):
        flow = links.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("p") * F.col("score")).alias("_in"))
        dangling = ranks.join(has_out, "node", "left_anti").agg(F.sum("score")).first()[0] or 0.0
        ranks = nodes.join(flow, "node", "left").select(
            "node",
            (
                F.lit((1.0 - damping) / n + damping * dangling / n)
                + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
            ).alias("score"),
        )
        if (i + 1) % checkpoint_every == 0:
            ranks = ranks.checkpoint(eager=True)
    return ranks


#: Up to so many members, their ranks are sent to every task rather than joined by a shuffle.
BROADCAST_MEMBERS = 2_000_000


def _meetings(msgs: DataFrame, window_minutes: int) -> DataFrame:
    """Who wrote at a stamp and who is answered there: timestamp, sender, n (messages written), heard (0 or 1).

    Partitioned and sorted by timestamp.
    """
    at = _senders_at(msgs)
    before = _answered_stamps(msgs, window_minutes)
    heard = at.select(F.col("timestamp").alias("prev_ts"), "sender").join(before, "prev_ts")
    rows = at.select("timestamp", "sender", "n", F.lit(0).alias("heard")).unionByName(
        heard.select("timestamp", "sender", F.lit(0).cast("long").alias("n"), F.lit(1).alias("heard"))
    )
    together = rows.repartition("timestamp").groupBy("timestamp", "sender").agg(F.sum("n").alias("n"), F.max("heard").alias("heard"))
    return together.sortWithinPartitions("timestamp")


def reply_graph_influence(
    chats: DataFrame, damping: float = 0.85, iterations: int = 20, window_minutes: int = 30
) -> DataFrame:
    """Members scored by PageRank over the reply graph, with reply counts in and out.

    Replies are those of ``reply_edges``, but pairs of members are never listed.
    Rank flows from senders to the stamps they wrote at, and from each stamp to
    the senders of the stamp before, less what a sender would pass to themselves.
    So the work grows with the messages, however many members write at once.
    The senders of a stamp and of the one before it stay together on one task in
    all iterations; only sums per member move between tasks.
    """
    meetings = _meetings(chats.filter(F.col("sender").isNotNull()), window_minutes).persist(StorageLevel.DISK_ONLY)
    try:
        return _influence(meetings, damping, iterations)
    finally:
        meetings.unpersist()


def _influence(meetings: DataFrame, damping: float, iterations: int) -> DataFrame:
    stamp = Window.partitionBy("timestamp")
    met = meetings.select("sender", "n", "heard", F.sum("heard").over(stamp).alias("audience"), F.sum("n").over(stamp).alias("volume"))
    own = F.sum(F.col("n") * F.col("heard"))
    members = met.groupBy("sender").agg(
        own.alias("own"),
        (F.sum(F.col("n") * F.col("audience")) - own).alias("replies_sent"),
        (F.sum(F.col("heard") * F.col("volume")) - own).alias("replies_received"),
    ).where("replies_sent > 0 OR replies_received > 0").checkpoint(eager=True)
    n = members.count()
    share = F.when(F.col("replies_sent") > 0, F.col("influence") / F.col("replies_sent")).otherwise(0.0)
    ranks = members.withColumn("influence", F.lit(1.0 / max(n, 1)))
    for _ in range(iterations if n else 0):
        shares = ranks.select("sender", share.alias("share"))
        shares = F.broadcast(shares) if n <= BROADCAST_MEMBERS else shares
        passed = meetings.join(shares, "sender").select("sender", "heard", F.sum(F.col("n") * F.col("share")).over(stamp).alias("passed"))
        flow = passed.where("heard = 1").groupBy("sender").agg(F.sum("passed").alias("flow"))
        # Members who never reply spread their rank evenly.
        idle = ranks.where("replies_sent = 0").agg(F.sum("influence")).first()[0] or 0.0
        gained = F.greatest(F.coalesce("flow", F.lit(0.0)) - F.col("own") * share, F.lit(0.0))
        ranks = ranks.join(flow, "sender", "left").select(
            *members.columns, (F.lit((1.0 - damping + damping * idle) / n) + damping * gained).alias("influence")
        ).checkpoint(eager=True)
    return ranks.select("sender", "influence", "replies_received", "replies_sent")
