"""Near-duplicate embeddings by an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells.  Every
vector is filed under its cell and asks the cells around it for near
duplicates: cells are visited in the order of their distance, by a multi-sequence
walk over both codebooks, until the target share of near duplicates is within reach.
All vectors in these cells are then compared exactly.

The distance of a cell is the least way to its borders, so a walk that goes as far as
a near duplicate can lie misses nothing.  In many dimensions near duplicates hardly
ever lie that far towards a border; how far the walk must go for the target is
measured on a sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from confsmith.llm.links import local_groups, with_components
from confsmith.operators.joins import join_small
from confsmith.session import checkpoint_root

LEAST_COSINE = 0.93
TARGET_RECALL = 0.995
#: Vectors to fit the codebooks on, and vectors for each cell of the grid.
SAMPLE = 10_000
PER_CELL = 1_000
CHUNK = 1_000


def fit_codebook(points: np.ndarray, size: int, steps: int = 10) -> np.ndarray:
    """Centres of ``size`` clusters (fewer if there are fewer different points), by k-means."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(5).permutation(len(points))[:size]]
    for _ in range(steps):
        nearest = squared_distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T


def border_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest centre, squared distance to the border of each centre's cell as seen from there)."""
    away = squared_distances(points, centres)
    nearest = away.argmin(1)
    between = np.sqrt(np.maximum(squared_distances(centres, centres), 1e-12))[nearest]
    border = (away - away.min(1, keepdims=True)) / (2 * between)
    border[np.arange(len(points)), nearest] = 0
    return nearest, border ** 2


def visited_cells(first: np.ndarray, second: np.ndarray, reach: float) -> list[int]:
    """Cells in the order of the sum of their two distances, up to ``reach``."""
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[by_first].tolist(), second[by_second].tolist()
    heap, cells = [(a[0] + b[0], 0, 0)], []
    while heap and heap[0][0] <= reach:
        _, i, j = heapq.heappop(heap)
        cells.append(int(by_first[i]) * len(b) + int(by_second[j]))
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return cells


class MultiIndex:
    def __init__(self, sample: np.ndarray, size: int, least_cosine: float, recall: float):
        self.half = sample.shape[1] // 2
        self.books = [fit_codebook(part, size) for part in self.halves(sample)]
        # Partners at the least cosine in random directions: how far are their cells?
        random = np.random.default_rng(6).normal(size=sample.shape)
        random -= (random * sample).sum(1, keepdims=True) * sample
        random /= np.maximum(np.linalg.norm(random, axis=1, keepdims=True), 1e-12)
        partners = least_cosine * sample + (1 - least_cosine ** 2) ** 0.5 * random
        far = sum(border_distances(part, book)[1][np.arange(len(part)), border_distances(other, book)[0]]
                  for part, other, book in zip(self.halves(sample), self.halves(partners), self.books))
        self.reach = float(np.quantile(far, recall)) + 1e-9

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """(own cell, visited cells) of each vector."""
        (first, a), (second, b) = (border_distances(p, c) for p, c in zip(self.halves(vectors), self.books))
        return first * len(self.books[1]) + second, [visited_cells(x, y, self.reach) for x, y in zip(a, b)]


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(least_cosine: float):
    """Counts the near duplicates of the visiting vectors of a cell; connected vectors link to one of them."""
    def compare(table: pa.Table) -> pa.Table:
        vectors = _unit_vectors(table.column("vector").combine_chunks())
        key, n, asks = (table.column(c).to_numpy() for c in ("key", "n", "asks"))
        asking, filed = np.flatnonzero(asks), np.flatnonzero(~asks)
        near = vectors[asking] @ vectors[filed].T >= least_cosine
        # A vector is its own duplicate in any case.
        near |= key[asking][:, None] == key[filed]
        left, right = local_groups(near)
        found, label = key[np.r_[asking, filed]], np.r_[left, right]
        root = np.r_[key[asking], 0][np.minimum(label, len(asking))]
        links = np.r_[near @ n[filed], np.zeros(len(filed), np.int64)]
        use = (label < len(asking)) & ((links > 0) | (found != root))
        return pa.table({"key": found[use], "root": root[use], "n": links[use].astype(np.int64)})
    return compare


def link_near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, embedding, label).

    Vectors of the same label and length are linked at a cosine of ``least_cosine`` or
    more.  ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable.  Rows with a null label and vectors that are
    null, empty, all zero or hold null or non-finite numbers link with nothing.
    Equal vectors are compared once and all counted.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists(vector, lambda x: x != 0))
    rows = vectors.select("vec_id", "label", vector.alias("vector"),
                          F.when(usable, F.xxhash64("label", vector)).alias("key"))
    different = (rows.filter("key is not null").groupBy("key").agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                                                                  F.count("*").alias("n")).checkpoint())
    sizes = [r["size"] for r in different.select(F.size("vector").alias("size")).distinct().collect()]
    found = [_of_one_length(different.filter(F.size("vector") == s), least_cosine, recall) for s in sizes]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    links = links.checkpoint()
    counts = links.groupBy("key").agg((F.sum("n") - 1).alias("n_links"))
    named = with_components(rows.select("vec_id", "key"), "vec_id", "key", links.filter("key != root").select("key", "root"))
    return named.join(counts, "key", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", "kept")


def _of_one_length(vectors: DataFrame, least_cosine: float, recall: float) -> DataFrame:
    """(key, root, n) partial counts and links between vectors of one length."""
    spark = vectors.sparkSession
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    index = spark.sparkContext.broadcast(vars(MultiIndex(_unit_vectors(sample), int((total / PER_CELL) ** 0.5) + 1, least_cosine, recall)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = MultiIndex.__new__(MultiIndex)
        vars(grid).update(index.value)
        for batch in batches:
            own, visited = grid.cells(_unit_vectors(batch.column("vector"))) if len(batch) else ([], [])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int64()), pa.array(visited, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "own", "visited"])

    placed = vectors.mapInArrow(place, StructType([*vectors.schema.fields, *StructType.fromDDL("own long, visited array<long>").fields]))
    entry = F.explode(F.concat(F.array(F.struct(F.col("own").alias("cell"), F.lit(False).alias("asks"))),
                               F.transform("visited", lambda c: F.struct(c.alias("cell"), F.lit(True).alias("asks")))))
    entries = placed.select("key", "label", "vector", "n", entry.alias("e")).select("key", "label", "vector", "n", "e.*").checkpoint()
    # Large cells are compared chunk by chunk: each asking chunk meets each filed one.
    chunks = entries.groupBy("label", "cell").agg(*[F.ceil(F.count_if(c) / CHUNK).cast("int").alias(name) for c, name in
                                                    ((F.col("asks"), "_asking"), (~F.col("asks"), "_filed"))])
    sized = join_small(entries, chunks.filter("_asking > 0 and _filed > 0"), ["label", "cell"])
    own = F.pmod(F.xxhash64("key"), F.when(F.col("asks"), F.col("_asking")).otherwise(F.col("_filed"))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("_filed")).otherwise(F.col("_asking")) - 1))
    dealt = sized.select("key", "label", "cell", "vector", "n", "asks", own.alias("own"), other.alias("other"))
    pair = [F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")), F.when(F.col("asks"), F.col("other")).otherwise(F.col("own"))]
    return (dealt.groupBy("label", "cell", pair[0].alias("a"), pair[1].alias("b"))
            .applyInArrow(_compare(least_cosine), "key long, root long, n long"))
