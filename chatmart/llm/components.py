"""Connected components of large graphs by repeated joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`, or a folder in the warehouse where none is set."""
    return spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"


def saved(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet to a new folder in the shared one and go on from there.

    Unlike a checkpoint, later steps read only the columns that they need.
    """
    folder = f"{shared_folder(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node can reach, as (node, component).

    A node that is the smallest of its component, or has no links, gets no row. `links` has columns a and b of one type; NULLs and self-links are ignored. In each
    round every node hooks to its smallest smaller neighbour, hooks are followed to their
    end by doubling, and the links between the roots so found go to the next round. Both
    loops take about as many steps as the logarithm of the longest path.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = None
    while True:
        hooks = saved(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")))
        if hooks.isEmpty():
            return found if found is not None else hooks
        moved = True
        while moved:
            above = hooks.select(F.col("node").alias("component"), F.col("component").alias("above"))
            hooks = saved(hooks.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component"), F.col("above").isNotNull().alias("moved")))
            moved = not hooks.where("moved").isEmpty()
            hooks = hooks.drop("moved")
        if found is None:
            found = hooks
        else:
            above = hooks.select(F.col("node").alias("component"), F.col("component").alias("above"))
            found = found.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component"))
            found = saved(found.unionByName(hooks))
        root = hooks.withColumnRenamed("component", "root")
        for end in ("a", "b"):
            links = links.join(root.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        links = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
