"""Read exported chat text files into ordered line rows.

Lines are numbered in file order even when a file is larger than a read
split and is read by many tasks: within each split Spark reads lines in
order, so a row id taken on the scan orders a split's lines, and each split
is offset by the line counts of the file's earlier splits. Only the small
table of one row per split is ordered per file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _path_part(root: str) -> str:
    """The path component of a folder given as a path or a URI."""
    if "://" in root:
        rest = root.split("://", 1)[1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if root.startswith("file:"):
        return root[len("file:"):]
    return os.path.abspath(root)


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every text file under ``root``: (source, line_no, line).

    source is the file's path relative to ``root``; line_no is its 1-based
    position in the file. Lines end at LF only, so CR, U+2028 and other
    characters stay inside a line; blank lines are kept. A byte-order mark at
    the start of a file is dropped by the reader.
    """
    raw = (
        spark.read.schema("value STRING")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("path", "block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "path", "block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    prefix = _path_part(root).rstrip("/")
    relative = F.regexp_extract(
        F.col("path"), "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?\\Q" + prefix + "\\E/(.*)$", 1
    )
    decoded = F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B")))
    return raw.join(blocks, ["path", "block"]).select(
        decoded.alias("source"),
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )
