"""Language of each word, and so of each text, by a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its character n-grams (those that touch
a word edge are its affixes) and of its entry in a lexicon of frequent words. Learned
transition weights say how readily the language changes from word to word, so that a
code-switched text gets runs of words instead of single guesses. Words are labelled by
their marginal probabilities from the forward-backward algorithm.

Training uses a bounded sample of labelled texts: about `runs_per_language` runs of
`RUN_WORDS` words for each language. Runs of different languages are spliced, so that the
chain sees switches. Prediction reads whole texts.

Defined results: NULL texts and texts without a letter get the language `und` and score 0;
so does every text if no row has a language to learn from; a table without rows gives none.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmart.llm.words import text_slices

RUNS_PER_LANGUAGE = 600
RUN_WORDS = 60
LEXICON_WORDS = 300
TRAINING_STEPS = 30
#: Rows of the weight table, which hashed features share.
FEATURES = 1 << 17
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")
_PRIMES = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint64)


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters; none if a text has only letter-like numbers."""
    words = _WORD.findall(text.lower())
    return words if any(c.isalpha() for word in words for c in word) else []


def _features(words: np.ndarray | list[str], lexicon: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: weight rows in word order, and where each word's begin."""
    chars = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    blank = chars == 32
    starts = np.flatnonzero(blank)[:-1]
    kinds = []
    for n in (2, 3, 4):
        size = len(chars) - n + 1
        if size <= 0:
            continue
        h = np.full(size, n, np.uint64)
        inside = np.ones(size, bool)
        for i in range(n):
            h = (h + chars[i : i + size]) * _PRIMES[i]
            h ^= h >> np.uint64(15)
            if 0 < i < n - 1:
                inside &= ~blank[i : i + size]
        # Row 0 stays without weight; it stands for n-grams that span two words.
        rows = np.where(inside, h % np.uint64(FEATURES - len(lexicon) - 1) + np.uint64(1), np.uint64(0)).astype(np.int64)
        kinds.append((rows, np.minimum(starts, size - 1)))
    if len(lexicon):
        at = np.minimum(np.searchsorted(lexicon, words), len(lexicon) - 1)
        rows = np.where(lexicon[at] == np.asarray(words, object), FEATURES - len(lexicon) + at, 0)
        kinds.append((rows, np.arange(len(words))))
    return kinds


@dataclass
class LanguageModel:
    """Learned weights; `lexicon` is sorted."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    change: np.ndarray

    def evidence(self, words: np.ndarray | list[str]) -> np.ndarray:
        """Score of each word for each language."""
        total = np.zeros((len(words), len(self.languages)), np.float32)
        for rows, starts in _features(words, self.lexicon):
            total += np.add.reduceat(self.weights[rows], starts, axis=0)
        return total


def marginals(evidence: np.ndarray, change: np.ndarray, sizes: np.ndarray, joint: np.ndarray | None = None) -> np.ndarray:
    """Probability of each label for each word, for many sequences laid end to end.

    `joint`, if given, gets the expected number of each pair of neighbouring labels. All sequences advance together, the longest ones last, so that memory stays linear.
    """
    begins = (np.cumsum(sizes) - sizes)[order := np.argsort(-sizes, kind="stable")]
    sizes = sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    step = np.exp(change - change.max()).astype(np.float32)
    own = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    forward = np.empty_like(own)
    a = None
    for t, m in enumerate(active):
        at = begins[:m] + t
        a = own[at] if a is None else (a[:m] @ step) * own[at]
        a /= a.sum(axis=1, keepdims=True)
        forward[at] = a
    before = forward.copy() if joint is not None else None
    b = np.empty((0, own.shape[1]), np.float32)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        at = begins[:m] + t
        b = np.concatenate([b, np.ones((m - len(b), own.shape[1]), np.float32)])
        forward[at] *= b
        b = (own[at] * b) @ step.T
        b /= b.sum(axis=1, keepdims=True)
    forward /= forward.sum(axis=1, keepdims=True)
    if joint is not None:
        inner = np.setdiff1d(np.arange(len(own)), begins + sizes - 1)
        came = before[inner]
        joint += step * (came.T @ (forward[inner + 1] / (came @ step)))
    return forward


def fit(runs: list[tuple[str, list[str]]], seed: int = 1) -> LanguageModel:
    """Learn weights from (language, words) by gradient ascent on the sequences' likelihood."""
    languages = sorted({language for language, _ in runs})
    k = len(languages)
    if not k:
        return LanguageModel([], np.empty(0, object), np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    lexicon = set()
    for language in languages:
        frequent = pd.Series([w for own, words in runs if own == language for w in words]).value_counts()
        lexicon |= set(frequent.index[:LEXICON_WORDS])
    # Each sequence is the beginning of one run followed by the end of another.
    random = np.random.default_rng(seed)
    words, labels, sizes = [], [], []
    for (first, a), other in zip(runs, random.permutation(len(runs)), strict=True):
        second, b = runs[other]
        cut, rest = random.integers(0, len(a) + 1), random.integers(0, len(b) + 1)
        words += a[:cut] + b[rest:]
        labels += [languages.index(first)] * cut + [languages.index(second)] * (len(b) - rest)
        if cut + len(b) - rest:
            sizes.append(cut + len(b) - rest)
    codes, distinct = pd.factorize(np.array(words, object))
    labels, sizes = np.array(labels), np.array(sizes)
    model = LanguageModel(languages, np.array(sorted(lexicon), object), np.zeros((FEATURES, k), np.float32), np.zeros((k, k)))
    kinds = _features(distinct, model.lexicon)
    owner = [np.repeat(np.arange(len(distinct)), np.diff(starts, append=len(rows))) for rows, starts in kinds]
    ends = np.cumsum(sizes) - 1
    inner = np.setdiff1d(np.arange(len(codes)), ends)
    truth = np.eye(k, dtype=np.float32)[labels]
    seen = truth[inner].T @ truth[inner + 1]
    moments = [np.zeros_like(model.weights), np.zeros((k, k))]
    for _ in range(TRAINING_STEPS):
        evidence = model.evidence(distinct)[codes]
        expected = np.zeros((k, k))
        error = truth - marginals(evidence, model.change, sizes, expected)
        by_word = np.stack([np.bincount(codes, error[:, i], len(distinct)) for i in range(k)], axis=1)
        slope = np.zeros_like(model.weights)
        for (rows, _), word in zip(kinds, owner, strict=True):
            for i in range(k):
                slope[:, i] += np.bincount(rows, by_word[word, i], FEATURES)
        slope[0] = 0
        slope -= 0.02 * model.weights
        for value, gradient, moment, rate in ((model.weights, slope, moments[0], 0.15), (model.change, seen - expected, moments[1], 0.15)):
            moment += gradient**2
            value += (rate * gradient / (np.sqrt(moment) + 1e-6)).astype(value.dtype)
    return model


def sample_runs(docs: DataFrame, learn: Column, runs_per_language: int) -> list[tuple[str, list[str]]]:
    """About `runs_per_language` runs of words for each language, twice as many at most."""
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_003))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, runs_per_language / n)))
    words = F.split("text", r"\s+")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.size("words") - RUN_WORDS)).cast("int") + 1
    picked = known.where(place < share[F.col("lang")] * 1_000_003).select("lang", "text", words.alias("words"))
    rows = picked.select("lang", F.concat_ws(" ", F.slice("words", start, RUN_WORDS)).alias("run")).limit(2 * runs_per_language * len(counts)).collect()
    runs = [(row.lang, words_of(row.run)[: 2 * RUN_WORDS]) for row in sorted(rows)]
    return [run for run in runs if run[1]]


def label_languages(docs: DataFrame, learn: Column, runs_per_language: int = RUNS_PER_LANGUAGE) -> DataFrame:
    """Label all words of all texts, learning from the rows where `learn` is true.

    Takes doc_id, text and lang. Returns doc_id, lang_pred (the language with the largest
    expected number of words), score (its share of the words) and runs (language, first word
    and number of words of each stretch in one language).
    """
    model = fit(sample_runs(docs, learn, runs_per_language))
    run_type = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def label(part: pa.Array) -> tuple[list, np.ndarray, pa.Array]:
        words = [words_of(text) if model.languages else [] for text in part.to_pylist()]
        sizes = np.array([len(x) for x in words], np.int64)
        codes, distinct = pd.factorize(np.array([w for own in words for w in own], object))
        names = np.array([*model.languages, UNDETERMINED], object)
        if not len(codes):
            empty = pa.array([[]] * len(part), pa.list_(run_type))
            return [UNDETERMINED] * len(part), np.zeros(len(part)), empty
        filled = sizes > 0
        chances = marginals(model.evidence(distinct)[codes], model.change, sizes[filled])
        begins = np.cumsum(sizes) - sizes
        shares = np.zeros((len(part), len(model.languages)))
        shares[filled] = np.add.reduceat(chances.astype(np.float64), begins[filled], axis=0) / sizes[filled, None]
        best = np.where(filled, shares.argmax(axis=1), len(model.languages))
        own = chances.argmax(axis=1)
        turns = np.diff(own, prepend=-1) != 0
        turns[begins[filled]] = True
        turns = np.flatnonzero(turns)
        text = np.searchsorted(begins + sizes, turns, "right")
        runs = pa.StructArray.from_arrays(
            [pa.array(names[own[turns]], pa.string()), pa.array(turns - begins[text]), pa.array(np.diff(turns, append=len(own)))], fields=list(run_type)
        )
        offsets = np.searchsorted(turns, np.append(begins, len(own)))
        return names[best].tolist(), np.clip(shares.max(axis=1), 0, 1), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), runs)

    def labelled(batches):
        for batch in batches:
            for row, part in text_slices(batch["text"]):
                languages, scores, runs = label(part)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(part)), pa.array(languages, pa.string()), pa.array(scores), runs],
                    names=["doc_id", "lang_pred", "score", "runs"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        labelled, "doc_id long, lang_pred string, score double, runs array<struct<lang: string, first_word: long, n_words: long>>"
    )
