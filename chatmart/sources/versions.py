"""Tables kept by day, in versions that take effect all at once.

Every table is a Parquet folder with one subfolder for each version that wrote to it. A list
of days says for each version which subfolder holds a day's rows. A new version writes the
days that changed, for any number of tables, and a new list; the rest stays where it is. One
step in the catalog, replacing the view `current_version`, then switches all tables. A stop
before it changes nothing that anyone reads, and what was written so far is never listed.

The list has one row per calendar day, so joins with it are broadcast. Days outside the
calendar have the key NULL and count as one day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.sources.catalog import ensure_database, publish_view

DAYS = "days"


class DayVersions:
    """The tables under one folder, published as views in one database."""

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        self.spark, self.root, self.database = spark, root.rstrip("/"), database

    def current(self) -> str:
        """The version that readers see."""
        return self.spark.table(f"{self.database}.current_version").first().version

    def new(self) -> str:
        return f"v{uuid.uuid4().hex}"

    def write(self, df: DataFrame, table: str, version: str) -> DataFrame:
        """Store what `version` adds to a table, and return it as stored.

        Versions are kept and hold mostly text, which zstd packs better than the default.
        """
        path = f"{self.root}/{table}/version={version}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def list_days(self, changed: DataFrame, version: str, earlier: str | None = None) -> None:
        """Say that `version` holds the days in `changed` (date_key), and all others are where `earlier` has them."""
        days = changed.select("date_key", F.lit(version).alias("written_by"))
        if earlier is not None:
            before = self.spark.sql(self._days(earlier))
            gone = F.broadcast(changed.select(F.col("date_key").alias("_changed")))
            days = before.join(gone, before.date_key.eqNullSafe(F.col("_changed")), "left_anti").unionByName(days)
        self.write(days.coalesce(1), DAYS, version)

    def _days(self, version: str | None) -> str:
        listed = f"SELECT s.date_key, s.written_by FROM parquet.`{self.root}/{DAYS}` s"
        if version is None:
            return f"{listed} JOIN {self.database}.current_version c ON s.version = c.version"
        return f"{listed} WHERE s.version = '{version}'"

    def _rows(self, table: str, columns: list[str], version: str | None) -> str:
        names = ", ".join(f"t.`{c}`" for c in columns)
        return (
            f"SELECT /*+ BROADCAST(d) */ {names} FROM parquet.`{self.root}/{table}` t "
            f"JOIN ({self._days(version)}) d ON t.version = d.written_by AND t.date_key <=> d.date_key"
        )

    def read(self, table: str, columns: list[str], version: str) -> DataFrame:
        """A table as of one version."""
        return self.spark.sql(self._rows(table, columns, version))

    def switch(self, version: str) -> None:
        """Make `version` the one that all readers see."""
        ensure_database(self.spark, self.database)
        publish_view(self.spark, f"{self.database}.current_version", f"SELECT '{version}' AS version")

    def publish(self, table: str, columns: list[str]) -> None:
        """Publish a table kept by day under its name."""
        publish_view(self.spark, f"{self.database}.{table}", self._rows(table, columns, None))

    def publish_whole(self, table: str, columns: list[str]) -> None:
        """Publish a table that every version writes in full."""
        names = ", ".join(f"t.`{c}`" for c in columns)
        publish_view(
            self.spark, f"{self.database}.{table}",
            f"SELECT {names} FROM parquet.`{self.root}/{table}` t JOIN {self.database}.current_version c ON t.version = c.version",
        )
