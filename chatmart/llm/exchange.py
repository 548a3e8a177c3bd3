"""Corpus-wide facts about hashed keys, looked up block by block.

Counting every n-gram of a corpus with one row per occurrence costs far more than the
counting itself. Here documents are gathered in blocks; a block sends each shard of the
key space one packed row with its distinct keys, a shard answers each block with one packed
row, and the block joins the answers with its own texts. A frequent key costs a block one
entry, so no key makes a hot partition, and every group holds one block or one shard, both
of which stay the same size as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks and shards for each shuffle partition, so that partitions come out even.
GROUPS_PER_PARTITION = 2


def group_count(df: DataFrame) -> int:
    """Blocks of documents and shards of keys; follows the session's shuffle partitions."""
    return GROUPS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame, groups: int, *others: str) -> DataFrame:
    """(block, doc_id, text, others) with block numbers that rise with doc_id; NULL ids come first.

    Bounds are quantiles of doc_id, so that clustered ids still give even blocks.
    """
    parts = [i / groups for i in range(1, groups)]
    row = docs.agg(F.percentile_approx("doc_id", parts, max(10_000, 20 * groups)).alias("bounds")).first()
    bounds = np.unique(np.array(row.bounds or [], dtype=np.int64))

    @F.pandas_udf("int")
    def block(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(bounds, ids.fillna(np.iinfo(np.int64).min).astype("int64"), "right")
        return pd.Series(found.astype("int32"))

    return docs.select(block("doc_id").alias("block"), "doc_id", "text", *others).repartition("block")


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary rows holding values[bounds[i]:bounds[i + 1]]."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column in row order, and the rows' bounds among them."""
    rows = [np.frombuffer(x.as_buffer(), dtype) for x in column]
    sizes = np.array([len(x) for x in rows], np.int64)
    return (np.concatenate(rows) if rows else np.empty(0, dtype)), np.concatenate([[0], np.cumsum(sizes)])


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard that owns each key; never falls as keys rise."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def question(block: int, owner: np.ndarray, values: dict[str, np.ndarray]) -> pa.Table:
    """One row for each shard in the sorted array `owner`, with its part of each of `values`."""
    cuts = np.flatnonzero(np.diff(owner, prepend=np.uint64(2**63))) if len(owner) else np.empty(0, np.int64)
    bounds = np.append(cuts, len(owner))
    columns = {"shard": pa.array(owner[cuts].astype(np.int32)), "block": pa.array(np.full(len(cuts), block, np.int32))}
    return pa.table(columns | {name: packed(x, bounds) for name, x in values.items()})


def answers(asked: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Let each shard answer all blocks; `answer` gets the shard's rows in block order."""

    def shard(rows: pa.Table) -> pa.Table:
        return answer(rows.sort_by("block"))

    return asked.groupBy("shard").applyInArrow(shard, schema)
