"""Hard negatives for contrastive training, from an inverted multi-index over vectors.

Each vector is cut into halves, and each half goes to the nearest entry of a codebook of its
own; the two entries name the vector's cell. For an anchor, half a vector's score can't pass
the score of its codebook entry by more than the anchor's length times the entry's radius, so
the sum for both halves bounds every score in the cell. A multi-sequence heap visits cells in
the order of these bounds and stops as soon as no cell left can change the answer. Results
are therefore exact, whatever the codebooks; where the vectors have no structure, the bounds
stop little and most cells are visited.

The index lies sorted by cell in Parquet, and every task searches its own part of it for all
anchors of a pass. A pass holds a bounded number of anchors, so nothing grows on the driver.

Defined results: rows with a NULL identifier, label or vector, or with a NULL or non-finite
component, take no part. Missing components of shorter vectors count as zeros. Rows with the
anchor's identifier are never its positives. Repeated rows count as often as they occur.
Scores are exact below 2**53. An empty table gives no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatmart.llm.components import stored

#: Vectors that the codebooks are fitted on; all vectors are indexed.
SAMPLE = 20_000
#: Wanted vectors in a cell, and the largest codebook.
CELL_ROWS, MAX_CODES = 256, 256
#: Anchors that are searched in one pass over the index.
PASS_ANCHORS = 10_000


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Rows of floor(scale * component), NaN where a row can't be used."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    first = np.cumsum(lengths) - lengths
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows[np.repeat(np.arange(len(vectors)), lengths), np.arange(len(flat)) - np.repeat(first, lengths)] = flat
    return np.floor(rows * scale)


def _nearest(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes**2).sum(1) - 2 * rows @ codes.T).argmin(1)


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most `size` clusters of the rows."""
    codes = np.unique(rows, axis=0)
    codes = codes[np.random.default_rng(0).permutation(len(codes))[:size]]
    for _ in range(rounds):
        code = _nearest(rows, codes)
        sums = np.zeros_like(codes)
        np.add.at(sums, code, rows)
        counts = np.bincount(code, minlength=len(codes))[:, None]
        codes = np.where(counts > 0, sums / np.maximum(counts, 1), codes)
    return codes


def build_index(vectors: DataFrame, scale: float = 1.0) -> tuple[DataFrame, list[np.ndarray], list[np.ndarray]]:
    """Index of all usable rows of (id, label, vector): the stored rows, codebooks and radii."""
    vectors = vectors.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(2, size.width or 0)
    half = width // 2
    halves = slice(None, half), slice(half, None)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"]
    sample = _matrix(sample, width, scale)
    sample = sample[np.isfinite(sample).all(1)]
    if not len(sample):
        sample = np.zeros((1, width))
    n_codes = min(MAX_CODES, max(1, math.isqrt(size.rows // CELL_ROWS)))
    books = [fit_codebook(sample[:, part], n_codes) for part in halves]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], width, scale)
            good = np.isfinite(rows).all(1)
            rows, batch = rows[good], batch.filter(pa.array(good))
            codes = [_nearest(rows[:, part], book) for part, book in zip(halves, books, strict=True)]
            apart = [np.sqrt(((rows[:, part] - book[code]) ** 2).sum(1)) for part, book, code in zip(halves, books, codes, strict=True)]
            packed = pa.Array.from_buffers(pa.binary(8 * width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))])
            columns = [batch["id"], batch["label"], packed.cast(pa.binary()), *(pa.array(x.astype(np.int32)) for x in codes), *map(pa.array, apart)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "code_0", "code_1", "apart_0", "apart_1"])

    schema = "id long, label long, vector binary, code_0 int, code_1 int, apart_0 double, apart_1 double"
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).mapInArrow(coded, schema)
    index = stored(rows.repartitionByRange("code_0", "code_1", "id").sortWithinPartitions("code_0", "code_1"), "vector_index")
    radii = []
    for k, book in enumerate(books):
        radius = np.zeros(len(book))
        for code, apart in index.groupBy(f"code_{k}").agg(F.max(f"apart_{k}")).collect():
            radius[code] = apart
        radii.append(radius)
    return index, books, radii


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(bound, i, j) for all pairs, by falling first[i] + second[j]."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    first, second = first[rows].tolist(), second[columns].tolist()
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        bound, x, y = heapq.heappop(heap)
        yield -bound, rows[x], columns[y]
        if y + 1 < len(second):
            heapq.heappush(heap, (-first[x] - second[y + 1], x, y + 1))
        if y == 0 and x + 1 < len(first):
            heapq.heappush(heap, (-first[x + 1] - second[0], x + 1, 0))


class _Window:
    """The `k` best rows with a score from `low` to `high`; ties go to the smaller identifier."""

    __slots__ = ("found", "high", "k", "low")

    def __init__(self, low: float, high: float, k: int) -> None:
        self.low, self.high, self.k, self.found = low, high, k, []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        new = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(new):
            new = new[np.lexsort((ids[new], -scores[new]))[: self.k]]
            self.found = sorted([*self.found, *zip((-scores[new]).tolist(), ids[new].tolist(), strict=True)])[: self.k]
            if len(self.found) == self.k:
                # Equal scores still matter, because of the identifiers.
                self.low = -self.found[-1][0]


class _Cells:
    """A batch of the index, sorted by cell."""

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self.ids, self.labels = batch["id"].to_numpy(), batch["label"].to_numpy()
        self.vectors = np.frombuffer(b"".join(batch["vector"].to_pylist()), float).reshape(-1, width)
        codes = [batch[f"code_{k}"].to_numpy() for k in (0, 1)]
        starts = np.flatnonzero(np.diff(codes[0], prepend=-1) | np.diff(codes[1], prepend=-1))
        self.codes, places = zip(*(np.unique(code[starts], return_inverse=True) for code in codes), strict=True)
        self.rows = {}
        for i, j, (start, end) in zip(*(p.tolist() for p in places), pairwise([*starts.tolist(), len(self.ids)]), strict=True):
            self.rows.setdefault((i, j), []).append(slice(start, end))

    def search(self, anchor: np.ndarray, name: int, label: int, same: bool, bounds: list[np.ndarray], windows: list[_Window]) -> None:
        """Offer each window all rows of the batch that could belong in it."""
        waiting, n_waiting, enough = [], 0, CELL_ROWS

        def score() -> None:
            pick = lambda values: np.concatenate([values[rows] for rows in waiting])
            ids = pick(self.ids)
            fits = ((pick(self.labels) == label) == same) & (ids != name)
            scores = (pick(self.vectors) @ anchor)[fits]
            for window in windows:
                window.add(scores, ids[fits])

        for bound, i, j in cells_by_bound(bounds[0][self.codes[0]], bounds[1][self.codes[1]]):
            if bound < min(window.low for window in windows):
                break
            rows = self.rows.get((i, j), [])
            waiting += rows
            n_waiting += sum(r.stop - r.start for r in rows)
            if n_waiting >= enough:
                score()
                waiting, n_waiting, enough = [], 0, 2 * enough
        if waiting:
            score()


def _search(index: DataFrame, books: list[np.ndarray], radii: list[np.ndarray], anchors: list, wanted: list[list[tuple[float, float]]], k: int, same: bool) -> DataFrame:
    """The k best rows for each of the score windows that `wanted` lists for each anchor.

    Returns (anchor, part, id, score, rank) with the places of the anchor and of its window.
    """
    vectors = [np.frombuffer(anchor.vector, float) for anchor in anchors]
    names = [(anchor.id, anchor.label) for anchor in anchors]
    half, width = books[0].shape[1], books[0].shape[1] + books[1].shape[1]

    def bounds(vector: np.ndarray) -> list[np.ndarray]:
        # The small addition makes up for rounding; scores are whole numbers.
        return [book @ part + np.linalg.norm(part) * radius * (1 + 1e-9) + 1e-3 for book, radius, part in zip(books, radii, (vector[:half], vector[half:]), strict=True)]

    def part_of_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = [[_Window(low, high, k) for low, high in pairs] for pairs in wanted]
        for batch in batches:
            if len(batch):
                cells = _Cells(batch, width)
                for vector, (name, label), own in zip(vectors, names, windows, strict=True):
                    if own:
                        cells.search(vector, name, label, same, bounds(vector), own)
        found = [(a, w, i, int(-s)) for a, own in enumerate(windows) for w, window in enumerate(own) for s, i in window.found]
        types = pa.int32(), pa.int32(), pa.int64(), pa.int64()
        columns = [pa.array(x, t) for x, t in zip(zip(*found, strict=True) if found else [[]] * 4, types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "part", "id", "score"])

    found = index.select("id", "label", "vector", "code_0", "code_1").mapInArrow(part_of_index, "anchor int, part int, id long, score long")
    best = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 1.0
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score no higher.

    Takes (id, label, vector); `is_anchor` is a condition on these. Scores are inner products
    of floor(scale * component). Positives are an anchor's best rows of its own label.
    Negatives score from `least_percent` to 100 percent of the positive. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    index, books, radii = build_index(vectors, scale)
    anchors = vectors.where(is_anchor).select("id").distinct()
    chosen = stored(index.join(anchors, "id", "left_semi").select("id", "label", "vector"), "anchors")
    passes = max(1, -(-chosen.count() // PASS_ANCHORS))
    results = []
    for number in range(passes):
        anchors = chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).orderBy("id").collect()
        near = _search(index, books, radii, anchors, [[(-math.inf, math.inf)]] * len(anchors), positives, same=True)
        pairs = [[] for _ in anchors]
        for row in near.orderBy("anchor", "rank").collect():
            pairs[row.anchor].append((row.id, row.score))
        wanted = [[(-(-least_percent * score // 100), score) for _, score in own] for own in pairs]
        found = _search(index, books, radii, anchors, wanted, negatives, same=False)
        named = [(a, w, anchors[a].id, i, score) for a, own in enumerate(pairs) for w, (i, score) in enumerate(own)]
        named = vectors.sparkSession.createDataFrame(named, "anchor int, part int, anchor_id long, positive_id long, positive_score long")
        found = named.join(found, ["anchor", "part"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        results.append(stored(found, "hard_negatives"))
    return reduce(DataFrame.unionAll, results)
