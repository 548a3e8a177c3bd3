"""Exact copies of whole texts, found by merging sorted runs of digests up a tree.

Each input partition is a run of digests. In every round, neighbouring runs merge into one:
equal digests become a single entry with the identifier that stays and the number of rows
behind it. A run stays spread over all tasks by digest, and an entry never has more parts
than runs that merge at a time, so a text in a third of all rows makes no hot task. The
answers then come back down the same tree, each level joining the one below.

Only digests travel, never texts. An entry holds the SHA-256 digest and the length of the
text in bytes, and both must agree at every level.

Defined results: a NULL text is an empty text. Among rows with the same identifier the first
one read stays; a NULL identifier stays only where all copies have none. An empty table gives
no rows. Columns other than the text and the identifier play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmart.llm.components import stored

#: Runs that merge into one in each round.
RUNS_PER_MERGE = 16

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text: Column) -> Column:
    """`text` with A-Z in lower case and everything else unchanged."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def mark_copies(docs: DataFrame, keep: str = "smallest", text: str = "text", identifier: str = "doc_id") -> DataFrame:
    """Per row of `docs`: its identifier as `id`, keep_id, group_size, kept and digest.

    Texts are equal when they are identical after lower-casing A-Z. Of each group one row is
    kept, the one with the smallest or the largest identifier; keep_id names it. `digest` is
    the SHA-256 of the lower-cased text.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"
    folded = fold_ascii(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(
        F.col(identifier).alias("id"), F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run"),
        F.unhex(F.sha2(folded, 256)).alias("digest"), F.octet_length(folded).alias("n_bytes"),
    )
    rows = stored(rows.sortWithinPartitions("digest"), "digest_runs")
    # What stays is the least of these, or the greatest; a missing identifier loses either way.
    order = F.struct((F.col("id").isNull() != F.lit(largest)).alias("rank"), "id", (F.col("row") * (-1 if largest else 1)).alias("row"))
    stays = F.max("stays") if largest else F.min("stays")
    above = F.floor(F.col("run") / RUNS_PER_MERGE).cast("int")

    level = rows.select("run", "digest", "n_bytes", order.alias("stays"), F.lit(1).cast("long").alias("size"))
    levels, runs = [], (rows.agg(F.max("run")).first()[0] or 0) + 1
    while not levels or runs > 1:
        level = level.groupBy(above.alias("run"), "digest", "n_bytes").agg(stays.alias("stays"), F.sum("size").alias("size"))
        level = stored(level, "digest_runs")
        levels.append(level)
        runs = -(-runs // RUNS_PER_MERGE)

    answers = levels.pop().where("size > 1")
    for below in [*reversed(levels), rows]:
        answers = answers.withColumnRenamed("run", "above")
        members = below.drop("stays", "size").withColumn("above", above)
        answers = members.join(answers, ["above", "digest", "n_bytes"], "left" if below is rows else "inner").drop("above")
    return answers.select(
        "id", F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("size").isNull() | (F.abs("stays.row") == F.col("row"))).alias("kept"), "digest",
    )
