"""Incremental refresh of the stored word fact by day partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.operators import dimensions as dims
from chatmart.operators import facts
from chatmart.sources.catalog import replace_partitions, store_table

WORD_FACT_TABLE = "warehouse.fact_word_count_by_day"


def _keyed(chats: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Chats with the calendar date key of each message (NULL outside the calendar)."""
    return chats.join(
        facts.calendar_keys(dim_date), F.to_date(chats["timestamp"]) == F.col("date_key"), "left"
    )


def refresh_word_fact(
    spark: SparkSession,
    all_chats: DataFrame,
    batch: DataFrame,
    dim_date: DataFrame,
    name: str,
    location: str,
) -> None:
    """Replace only the date_key partitions that ``batch`` touches, recomputed from ``all_chats``.

    ``all_chats`` must already include the batch. The NULL partition (days
    outside the calendar) is one partition like any other. Other partitions
    are not rewritten. Applying the same batch again gives the same table.
    """
    touched = _keyed(batch, dim_date).select("date_key").distinct()
    # At most one row per calendar day plus the NULL day: safe to broadcast.
    affected = _keyed(all_chats, dim_date).join(
        F.broadcast(touched.withColumnRenamed("date_key", "_touched")),
        F.col("date_key").eqNullSafe(F.col("_touched")),
        "left_semi",
    )
    tokens = facts.tokenize_messages(affected.select("timestamp", "sender", "message"))
    recomputed = facts.word_counts(tokens, dim_date).select("sender", "word", "count", "date_key")
    replace_partitions(recomputed, name, location, ["date_key"])


def first_load_then_refresh(
    spark: SparkSession,
    first_load: DataFrame,
    batch: DataFrame,
    calendar: DataFrame,
    location: str,
    name: str = WORD_FACT_TABLE,
) -> DataFrame:
    """Store the word fact of the first load by day, then refresh it with the batch; read it back."""
    dim_date = dims.dim_date(calendar)
    initial = facts.fact_word_count(first_load, dim_date).select("sender", "word", "count", "date_key")
    store_table(initial, name, location, partition_by=["date_key"])
    refresh_word_fact(spark, first_load.unionByName(batch), batch, dim_date, name, location)
    return spark.table(name).select("date_key", "sender", "word", "count")
