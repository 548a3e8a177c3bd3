"""Stored tables and views.

Tables are Parquet folders at explicit locations, registered in the session
catalog under a name, so that SQL and views can refer to them. Locations live
in a shared folder: by default under the folder the session names in
``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared work folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_location(spark: SparkSession, *parts: str) -> str:
    """A location under the shared work folder for this library's outputs."""
    return "/".join([shared_root(spark), "chatmart", *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` writes into the shared work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_location(spark, "_checkpoints"))


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the database if needed, with its folder in the shared work folder."""
    location = work_location(spark, "databases", f"{name}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def store_table(
    df: DataFrame,
    name: str,
    location: str,
    partition_by: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Store ``df`` as the named Parquet table under ``location``, replacing it in full.

    Each call writes a folder of its own. When that is complete, one step in the
    catalog points the name at it, so a stop at any time leaves a whole table, and
    ``df`` may be computed from the table it replaces. Only a change of columns
    takes the table out of the catalog first. Earlier folders are kept.
    """
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    point_table(spark, name, df.schema, partition_by or (), path)
    return spark.table(name)


def point_table(spark: SparkSession, name: str, schema: StructType, partition_by: list[str] | tuple[str, ...], path: str) -> None:
    """Let the named table show the Parquet files under ``path``, which need not be complete yet."""
    if "." in name:
        ensure_database(spark, name.split(".")[0])
    partition_by = list(partition_by)
    columns = [(f.name, f.dataType.simpleString()) for f in schema]
    if spark.catalog.tableExists(name):
        stored = spark.catalog.listColumns(name)
        if {(c.name, c.dataType) for c in stored} == set(columns) and [c.name for c in stored if c.isPartition] == partition_by:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    _create_table(spark, name, columns, partition_by, path)


#: With this off, a table has whatever partitions its folder holds, so they change together with it.
LISTED_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def _create_table(spark: SparkSession, name: str, columns: list[tuple[str, str]], partition_by: list[str], path: str) -> None:
    types = ", ".join(f"`{column}` {kind}" for column, kind in columns)
    partitions = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    before = spark.conf.get(LISTED_PARTITIONS)
    spark.conf.set(LISTED_PARTITIONS, "false")
    try:
        spark.sql(f"CREATE TABLE {name} ({types}) USING parquet {partitions} LOCATION '{path}'")
    finally:
        spark.conf.set(LISTED_PARTITIONS, before)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the current files of a stored table."""
    return spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first().data_type


def replace_partitions(df: DataFrame, name: str, location: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions of the stored table that ``df`` holds rows for.

    Other partitions are left untouched. Creates the table under ``location`` if it
    does not exist yet.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        store_table(df, name, location, partition_by)
        return
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table_location(spark, name))
    )
    spark.catalog.refreshTable(name)


def publish_view(spark: SparkSession, name: str, query_sql: str) -> DataFrame:
    """Create or replace a named view defined by SQL over stored tables.

    Nothing is computed when the view is created; each query of the view reads
    the current content of the tables it names.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query_sql}")
    return spark.table(name)
