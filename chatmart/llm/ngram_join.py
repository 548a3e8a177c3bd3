"""Classes of documents whose sets of word n-grams overlap, by a grouped prefix join.

All n-grams are put in one global order, rare ones first. Two sets can only reach the wanted
Jaccard similarity if they share an n-gram among their first few, the prefix. The steps:

1. Count in how many documents each n-gram occurs (see `exchange`). N-grams of one document
   come first in the order and match nothing, so most documents are settled here.
2. Collapse equal sets into one, and sets with the same size, prefix and signature into one
   group. A signature has the parity of a set's n-grams in each of `SIGNATURE_BITS` cells.
3. Tie each group to the most central group it shares a prefix n-gram with, then expand to
   members and verify. That joins large families along a star instead of pair by pair.
4. Pair the groups that share a prefix n-gram, have fitting sizes and signatures and are not
   yet in one class, expand them to members and verify these pairs as well. Each bit that
   differs between two signatures stands for an n-gram that only one of the sets has, so
   this filter loses no link.

The result is exact up to 64-bit hashes. Defined results: texts without words, and NULL
texts, have an empty set and are alone; a text shorter than an n-gram has its whole word
sequence as its one element; rows with a NULL doc_id are left out of classes; a table
without rows gives none.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chatmart.llm.components import connected_components, saved
from chatmart.llm.exchange import answers, group_count, in_blocks, question, shard_of, unpacked
from chatmart.llm.words import ngram_hashes, text_slices, word_hashes

NGRAM_WORDS = 5
SIMILARITY_PERCENT = 80
SIGNATURE_BITS = 512


def ngram_sets(texts: pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, letters A-Z folded to a-z."""
    sets = []
    for _, part in text_slices(texts):
        words, bounds = word_hashes(part, lower=True)
        all_grams = ngram_hashes(words, n)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            grams = all_grams[a : b - n + 1] if b - a >= n else ngram_hashes(words[a:b], b - a) if b > a else all_grams[:0]
            sets.append(np.unique(grams))
    return sets


def _levels(rows: pa.Table) -> pa.Table:
    """For each key of each block: the number of binary digits of its document count."""
    keys, bounds = unpacked(rows["keys"], np.uint32)
    counts, _ = unpacked(rows["counts"], np.uint16)
    distinct, which = np.unique(keys, return_inverse=True)
    level = np.frexp(np.bincount(which, counts, len(distinct)))[1].astype(np.uint8)[which]
    packed = [level[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.table({"block": rows["block"], "shard": rows["shard"], "levels": pa.array(packed, pa.binary())})


def ordered_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each document's set in global order, or NULL where it can match no other.

    Columns: doc_id, size, alone (n-grams of no other document), grams (packed hashes),
    prefix (those n-grams that a partner may share among its first ones) and signature.
    """
    groups = group_count(docs)
    blocks = in_blocks(docs, groups)

    def short(keys: np.ndarray) -> np.ndarray:
        # A shard tells its keys apart by 32 bits. Two that agree only rank as more frequent.
        return shard_of(keys, groups) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)

    def distinct(rows: pa.Table) -> tuple:
        sets = ngram_sets(rows["text"], n)
        return sets, *np.unique(short(np.concatenate(sets or [np.empty(0, np.uint64)])), return_inverse=True)

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        _, keys, which = distinct(rows)
        counts = np.minimum(np.bincount(which, minlength=len(keys)), 65_535).astype(np.uint16)
        return question(key[0].as_py(), keys >> np.uint64(32), {"keys": keys.astype(np.uint32), "counts": counts})

    def rank(rows: pa.Table, found: pa.Table) -> pa.Table:
        sets, _, which = distinct(rows)
        levels, _ = unpacked(found.sort_by("shard")["levels"], np.uint8)
        levels = levels[which]
        at, out = 0, []
        for grams in sets:
            own = levels[at : at + len(grams)]
            at += len(grams)
            alone = int(np.count_nonzero(own == 1))
            reach = len(grams) - (percent * len(grams) + 99) // 100 + 1
            if alone >= reach or not len(grams):
                out.append((len(grams), alone, None, None, None))
            else:
                grams = grams[np.argsort(own, kind="stable")]
                odd = np.bincount((grams % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
                signature = np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()
                out.append((len(grams), alone, grams.tobytes(), grams[alone:reach].view(np.int64).tolist(), signature))
        size, alone, grams, prefix, signature = zip(*out, strict=True) if out else ((), (), (), (), ())
        return pa.table({
            "doc_id": rows["doc_id"], "size": pa.array(size, pa.int64()), "alone": pa.array(alone, pa.int64()),
            "grams": pa.array(grams, pa.binary()), "prefix": pa.array(prefix, pa.list_(pa.int64())),
            "signature": pa.array(signature, pa.list_(pa.int64())),
        })

    asked = blocks.groupBy("block").applyInArrow(ask, "shard int, block int, keys binary, counts binary")
    found = answers(asked, _levels, "block int, shard int, levels binary")
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        rank, "doc_id long, size long, alone long, grams binary, prefix array<long>, signature array<long>"
    )


@F.pandas_udf(LongType())
def shared_grams(a: pd.Series, b: pd.Series) -> pd.Series:
    """Size of the intersection of two packed sets."""
    both = (np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]) for x, y in zip(a, b, strict=True))
    return pd.Series([len(x) - len(np.unique(x)) for x in both], dtype="int64")


def _similar(shared: Column, a: str, b: str, percent: int) -> Column:
    return 100 * shared >= percent * (F.col(a) + F.col(b) - shared)


def _fitting(a: str, b: str, percent: int) -> Column:
    return (100 * F.least(a, b) >= percent * F.greatest(a, b))


def _near(a: str, b: str, size_a: str, size_b: str, percent: int) -> Column:
    """Whether two signatures leave room for the wanted similarity."""
    cells = range(SIGNATURE_BITS // 64)
    apart = reduce(add, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in cells))
    return (100 + percent) * apart <= (100 - percent) * (F.col(size_a) + F.col(size_b))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of documents that are similar enough."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}"), F.col("grams").alias(f"grams_{end}")), end)
    pairs = pairs.where(_fitting("size_a", "size_b", percent)).withColumn("shared", shared_grams("grams_a", "grams_b"))
    return pairs.where(_similar(F.col("shared"), "size_a", "size_b", percent)).select("a", "b")


def similar_documents(docs: DataFrame, n: int = NGRAM_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Join documents whose n-gram sets have a Jaccard similarity of at least `percent` / 100.

    Returns doc_id, n_shingles (size of the set) and component_id: the smallest doc_id that
    can be reached over such links, the document's own included.
    """
    ranked = saved(ordered_sets(docs, n, percent))
    sets = ranked.where("grams IS NOT NULL AND doc_id IS NOT NULL")

    same = sets.withColumn("content", F.md5("grams")).select("content", "doc_id").distinct()
    first = same.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = saved(same.join(first, "content").select("doc_id", "first"))
    sets = saved(sets.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    # Groups are named after their smallest member.
    key = F.xxhash64("size", "prefix", "signature").alias("key")
    members = sets.select("doc_id", "size", "alone", key, "prefix", "signature")
    by_key = members.groupBy("key", "size").agg(F.min("doc_id").alias("group"), F.min("alone").alias("alone"))
    members = saved(members.join(by_key.select("key", "group"), "key").select("doc_id", "group", "size", "alone", "prefix", "signature"))
    grams = saved(members.where("doc_id = group").select("group", "size", "alone", F.explode("prefix").alias("gram")))

    centre = F.struct((F.col("alone") / F.col("size")).alias("rank"), F.col("group"))
    centres = grams.groupBy("gram").agg(F.min(centre).alias("centre"))
    nearest = grams.join(centres, "gram").groupBy("group").agg(F.min("centre").alias("centre"))
    star = members.join(nearest, "group").select(F.col("doc_id").alias("a"), F.col("centre.group").alias("b")).where("a <> b")
    links = saved(_verified(star, sets, percent))

    classes = connected_components(links)
    place = members.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    place = saved(place.select("doc_id", "group", "size", "signature", F.coalesce("component", "doc_id").alias("class")))
    spread = place.groupBy("group").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min("signature").alias("signature"))
    # Only n-grams that still connect different classes can bring new links.
    open_grams = grams.join(spread, "group").select("gram", "group", "size", "low", "high", "signature")
    several = open_grams.groupBy("gram").agg(F.min("low").alias("lowest"), F.max("high").alias("highest")).where("lowest < highest")
    open_grams = saved(open_grams.join(several.select("gram"), "gram"))
    other = open_grams.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("group", "size", "low", "high", "signature")))
    apart = (F.least("low", "other_low") < F.greatest("high", "other_high")) & (F.col("group") <= F.col("other_group"))
    fitting = _fitting("size", "other_size", percent) & _near("signature", "other_signature", "size", "other_size", percent)
    pairs = open_grams.join(other, "gram").where(apart & fitting).select("group", "other_group").distinct()
    inside = place.select("group", F.col("doc_id").alias("a"), F.col("class").alias("class_a"))
    outside = place.select(F.col("group").alias("other_group"), F.col("doc_id").alias("b"), F.col("class").alias("class_b"))
    rest = pairs.join(inside, "group").join(outside, "other_group").where("class_a <> class_b").select("a", "b")
    links = links.unionByName(_verified(rest, sets, percent))

    classes = connected_components(links.unionByName(copies.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return ranked.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
