"""Cluster members by their hour-of-day activity profile."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hour_profiles(chats: DataFrame, min_messages: int = 1) -> DataFrame:
    """Per sender: message count and the share of its messages in each hour 0..23."""
    counts = (
        chats.filter(F.col("sender").isNotNull())
        .groupBy("sender", F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_sender = counts.groupBy("sender").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"),
        F.sum("n").cast("long").alias("n_messages"),
    ).filter(F.col("n_messages") >= min_messages)
    shares = F.array(
        *[(F.coalesce(F.col("by_hour")[h], F.lit(0)) / F.col("n_messages")).cast("double") for h in range(24)]
    )
    return per_sender.select("sender", "n_messages", shares.alias("profile"))


# Weight of the circular mean hour against the 24 hourly shares.
CIRCULAR_WEIGHT = 2.0


def profile_features(profile) -> F.Column:
    """The 24 hourly shares plus the weighted circular mean of the hour (cos, sin).

    Hours wrap around midnight, so 23:00 and 01:00 are neighbours; the
    circular mean places members who post around midnight together even
    when they use different hours.
    """
    angle = [2.0 * math.pi * h / 24.0 for h in range(24)]
    cos_mean = sum((profile[h] * F.lit(math.cos(a)) for h, a in enumerate(angle)), F.lit(0.0))
    sin_mean = sum((profile[h] * F.lit(math.sin(a)) for h, a in enumerate(angle)), F.lit(0.0))
    return F.concat(profile, F.array(cos_mean * CIRCULAR_WEIGHT, sin_mean * CIRCULAR_WEIGHT))


def member_hour_profile_clusters(chats: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Group members into ``k`` clusters of similar hour-of-day activity with k-means.

    Features are the 24 hourly shares and the circular mean hour. Returns
    sender, cluster, n_messages, peak_hour (the member's busiest hour) and
    distance (to the cluster centre in feature space).
    """
    profiles = hour_profiles(chats).withColumn("features_arr", profile_features(F.col("profile")))
    profiles = profiles.withColumn("features", array_to_vector("features_arr"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(profiles)
    centers = model.clusterCenters()
    assigned = model.transform(profiles)
    center_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(F.col("features_arr"), center_arr[F.col("cluster")], lambda p, c: (p - c) * (p - c)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    peak = F.array_position(F.col("profile"), F.array_max("profile")) - 1
    return assigned.select(
        "sender",
        F.col("cluster").cast("int").alias("cluster"),
        "n_messages",
        peak.cast("int").alias("peak_hour"),
        distance.alias("distance"),
    )
