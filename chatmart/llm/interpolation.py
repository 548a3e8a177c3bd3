"""Bigram language model with deleted interpolation, trained on and applied to a corpus.

P(word | previous) mixes three estimates: the bigram's relative frequency, the word's
relative frequency, and 1 / (types + 1) for everything else. The mixture weights depend on
how often the previous word occurs (one bucket for each power of two) and are learned by
expectation-maximisation on deleted counts: each training token is predicted from the
counts of all others. Counts cover every training text and meet in Spark shuffles (see
`exchange`); only the mixture's histogram, whose size is bounded by its bins, comes together
in one place.

A text is its words, A-Z folded to a-z, followed by an end token, which also stands before
the first word. Defined results: a NULL or empty text is the end token alone; with no
training text, every token has probability 1; a table without rows gives none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmart.llm.exchange import answers, group_count, in_blocks, question, shard_of, unpacked
from chatmart.llm.words import mix, text_slices, word_hashes

EM_STEPS = 60
#: Buckets of context counts, one for each power of two.
BUCKETS = 48
#: Bins for each doubling of a probability when tokens are gathered for the mixture.
BINS = 4

_END = np.uint64(0x5851F42D4C957F2D)
_ONE = np.uint64(1)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by the end token, and tokens per text."""
    parts, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for _, part in text_slices(texts):
        words, bounds = word_hashes(part, lower=True)
        parts.append(np.insert(words, bounds[1:], _END))
        sizes.append(np.diff(bounds) + 1)
    return np.concatenate(parts), np.concatenate(sizes)


def _keys(tokens: np.ndarray) -> np.ndarray:
    """Keys of all words (odd), followed by those of all bigrams (even)."""
    before = np.concatenate([[_END], tokens[:-1]]) if len(tokens) else tokens
    pairs = mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)
    return np.concatenate([tokens | _ONE, pairs & ~_ONE])


def _bucket(counts: np.ndarray) -> np.ndarray:
    """0 for a count of 0, else the number of its binary digits."""
    return np.minimum(np.frexp(counts.astype(np.float64))[1], BUCKETS - 1)


def _total(rows: pa.Table) -> pa.Table:
    """Corpus-wide counts of each block's keys; the first row also carries the shard's sums."""
    keys, bounds = unpacked(rows["keys"], np.uint64)
    counts, _ = unpacked(rows["counts"], np.uint32)
    distinct, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, counts, len(distinct)).astype(np.int64)
    words = total[(distinct & _ONE) == 1]
    sums = np.zeros((2, len(rows)), np.int64)
    sums[:, 0] = words.sum(), np.count_nonzero(words)
    found = total[which]
    packed = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.table({"block": rows["block"], "shard": rows["shard"], "tokens": sums[0], "types": sums[1], "counts": pa.array(packed, pa.binary())})


def _looked_up(texts: pa.Table, found: pa.Table) -> tuple[np.ndarray, ...]:
    """For all tokens of a block: counts of the bigram, its first word and its second; sizes."""
    tokens, sizes = _tokens(texts["text"])
    counts, _ = unpacked(found.sort_by("shard")["counts"], np.int64)
    _, which = np.unique(_keys(tokens), return_inverse=True)
    each = counts[which]
    word, pair = each[: len(tokens)], each[len(tokens) :]
    end = word[-1:] if len(tokens) else word
    return pair, np.concatenate([end, word[:-1]]), word, sizes


def _histogram(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Training tokens of a block by context bucket and by the two deleted estimates."""
    total = [[-2, 0, 0, sum(found["types"].to_pylist())], [-1, 0, 0, sum(found["tokens"].to_pylist())]]
    if not len(texts):
        return pa.table(dict(zip(("bucket", "pair_bin", "word_bin", "n"), np.array(total).T, strict=True)))
    pair, context, word, sizes = _looked_up(texts, found)
    learn = np.repeat(texts["learn"].to_numpy(), sizes)
    pair, context, word = (x[learn] - 1 for x in (pair, context, word))
    with np.errstate(divide="ignore"):
        pair_bin = np.where(pair > 0, np.rint(BINS * np.log2(np.maximum(context, 1) / np.maximum(pair, 1))), -1)
        word_bin = np.where(word > 0, np.rint(BINS * np.log2(np.maximum(word, 1))), -1)
    cells = (_bucket(context) * 1024 + pair_bin.astype(np.int64) + 1) * 1024 + word_bin.astype(np.int64) + 1
    cells, n = np.unique(cells, return_counts=True)
    rows = np.stack([cells >> 20, (cells >> 10 & 1023) - 1, (cells & 1023) - 1, n], axis=1)
    rows = np.concatenate([rows, np.array(total)])
    return pa.table(dict(zip(("bucket", "pair_bin", "word_bin", "n"), rows.T.astype(np.int64), strict=True)))


def _learn_mixture(rows: pa.Table) -> pa.Table:
    """Expectation-maximisation of each bucket's weights over the gathered histogram."""
    bucket, pair_bin, word_bin, n = (rows[c].to_numpy() for c in ("bucket", "pair_bin", "word_bin", "n"))
    types, tokens = n[bucket == -2].sum(), n[bucket == -1].sum()
    weights = np.zeros((BUCKETS, 3))
    known = None
    for b in range(BUCKETS):
        own = bucket == b
        if own.any():
            p = np.stack([
                np.where(pair_bin[own] >= 0, 2.0 ** (-pair_bin[own] / BINS), 0),
                np.where(word_bin[own] >= 0, 2.0 ** (word_bin[own] / BINS), 0) / max(tokens - 1, 1),
                np.full(own.sum(), 1 / (types + 1)),
            ], axis=1)
            mixture = np.array([0.4, 0.4, 0.2]) if b else np.array([0, 0.6, 0.4])
            for _ in range(EM_STEPS):
                share = p * mixture
                share /= share.sum(axis=1, keepdims=True)
                mixture = (share * n[own, None]).sum(axis=0) / n[own].sum()
            known = np.maximum(mixture, [0 if b == 0 else 1e-6, 1e-6, 1e-6])
            known /= known.sum()
        elif known is None:
            known = np.array([0, 0.5, 0.5])
        weights[b] = known
    return pa.table({"tokens": [int(tokens)], "types": [int(types)], "weights": [weights.ravel().tolist()]})


def _score(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Each text's log10 probability under the mixture and under add-one word counts."""
    pair, context, word, sizes = _looked_up(texts, found)
    model = found["model"][0].as_py()
    tokens, types = model["tokens"], model["types"]
    by_pair, by_word, by_none = np.array(model["weights"]).reshape(BUCKETS, 3)[_bucket(context)].T
    if tokens:
        # What an unseen context gives to bigrams goes to the other two estimates.
        p = by_pair * pair / np.maximum(context, 1) + by_word * word / tokens + by_none / (types + 1)
        p /= np.where(context > 0, 1, by_word + by_none)
    else:
        p = np.ones(len(word))
    starts = np.cumsum(sizes) - sizes
    add = np.add.reduceat
    return pa.table({
        "doc_id": texts["doc_id"], "n_tokens": sizes, "n_known": add((word > 0).astype(np.int64), starts),
        "train_tokens": np.full(len(sizes), tokens),
        "base_score": add(np.log10((word + 1) / (tokens + types + 1)), starts), "score": add(np.log10(p), starts),
    })


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text with a model learned from the rows where `learn` is true.

    Returns doc_id, n_tokens, n_known (tokens that occur in training texts), train_tokens
    (tokens of all training texts), base_score (log10 probability under add-one word
    frequencies) and score (log10 probability under the interpolated model).
    """
    groups = group_count(docs)
    blocks = in_blocks(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")), groups, "learn")

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(rows["text"])
        keys, which = np.unique(_keys(tokens), return_inverse=True)
        counts = np.bincount(which, np.tile(np.repeat(rows["learn"].to_numpy(), sizes), 2), len(keys))
        return question(key[0].as_py(), shard_of(keys, groups), {"keys": keys, "counts": counts.astype(np.uint32)})

    asked = blocks.groupBy("block").applyInArrow(ask, "shard int, block int, keys binary, counts binary")
    found = answers(asked, _total, "block int, shard int, tokens long, types long, counts binary").repartition("block")
    texts = blocks.groupBy("block")
    cells = texts.cogroup(found.groupBy("block")).applyInArrow(_histogram, "bucket long, pair_bin long, word_bin long, n long")
    cells = cells.groupBy("bucket", "pair_bin", "word_bin").agg(F.sum("n").alias("n"))
    model = cells.groupBy().applyInArrow(_learn_mixture, "tokens long, types long, weights array<double>")
    found = found.withColumn("model", model.agg(F.first(F.struct("tokens", "types", "weights"))).scalar())
    return texts.cogroup(found.groupBy("block")).applyInArrow(
        _score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
