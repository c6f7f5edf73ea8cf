"""Nearest neighbours by inner product, through multiprobe p-stable hashing.

Vectors are scaled into the unit ball and lifted onto its surface by one more component, so that the
largest inner product is the smallest distance. Each of a few tables cuts space into cells by random
projections. A query visits cells in the order of the estimated chance that a near vector lies there, until
the chances add up to a target. Every cell visited yields its best candidates by exact inner product, and
the best of all tables' candidates are the result. Queries whose cells hold too few vectors look through all.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.llm.hashing import slices
from fanpulse.session import work_dir

#: Vectors of the sample by which the hashing is fitted, and those of them that serve as queries.
SAMPLE, SAMPLE_QUERIES = 4_000, 200
#: Vectors and queries that meet in one task at a time. Cells are gathered into regions of about this size, so
#: that a query's candidates from many cells are merged before they are sent on; larger ones are split.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 16_000
#: Queries whose cells are put in order at a time: each has a chance for every one of up to 3 ** MOST_PROJECTIONS cells.
PROBED_TOGETHER = 200
#: Pairs of a query and a cell whose best vectors are kept apart before they are merged.
MERGED_TOGETHER = 100_000
#: Vectors for each cell, roughly, from which on the cells are cut once more; and the fewest and most projections.
CELL_VECTORS, LEAST_PROJECTIONS, MOST_PROJECTIONS = 4_000, 2, 8
WIDTH = 2.0


def normal_share(z: np.ndarray) -> np.ndarray:
    """Normal distribution function, to 1e-7 (a rational approximation of the error function)."""
    x = np.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    tail = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * np.exp(-x * x)
    return np.where(z > 0, 1 - tail / 2, tail / 2)


@dataclass
class Hashing:
    """``tables`` random cuttings of space, for vectors up to ``largest`` and neighbours at ``radius``."""

    dimensions: int
    projections: int
    largest: float
    radius: float
    regions: int = 1
    tables: int = 2
    target: float = 0.75

    @functools.cached_property
    def cuts(self) -> list[tuple[np.ndarray, np.ndarray]]:
        random = np.random.default_rng(20)
        return [(random.normal(size=(self.dimensions + 1, self.projections)), random.uniform(0, WIDTH, self.projections))
                for _ in range(self.tables)]

    def _cells(self, table: int, places: np.ndarray) -> np.ndarray:
        digits = (places.astype(np.int64) + 32) % 64
        return table + self.tables * (digits @ (64 ** np.arange(self.projections, dtype=np.int64)))

    def cells(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Per table, the cell of each vector."""
        scaled = vectors / self.largest
        lift = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        lifted = np.concatenate([scaled, lift[:, None]], axis=1)
        for t, (directions, shifts) in enumerate(self.cuts):
            yield self._cells(t, np.floor((lifted @ directions + shifts) / WIDTH))

    def regions_of(self, cells: np.ndarray) -> np.ndarray:
        """The region that each cell belongs to."""
        mixed = cells.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(self.regions)).astype(np.int64)

    def probes(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per table, pairs of a query's index and a cell to visit."""
        lifted = np.concatenate([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))], axis=1)
        steps = np.array(list(itertools.product((-1, 0, 1), repeat=self.projections)), np.int64)
        for t, (directions, shifts) in enumerate(self.cuts):
            at = (lifted @ directions + shifts) / WIDTH
            home = np.floor(at)
            edges = [normal_share((home + d - at) * WIDTH / self.radius) for d in (-1, 0, 1, 2)]
            chance = np.ones((len(queries), len(steps)))
            for j in range(self.projections):
                chance *= np.stack([edges[d + 1][:, j] - edges[d][:, j] for d in range(3)], axis=1)[:, steps[:, j] + 1]
            order = np.argsort(-chance, axis=1, kind="stable")
            reached = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
            needed = np.concatenate([np.ones((len(queries), 1), bool), reached[:, :-1] < self.target], axis=1)
            query, rank = np.nonzero(needed)
            yield query, self._cells(t, home[query] + steps[order[query, rank]])


def usable(vector: str) -> Column:
    """Whether a vector has components, none of them null or not finite, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, dimensions)


def fit(vectors: DataFrame, dimensions: int, k: int) -> Hashing:
    """Sizes from all vectors; the neighbours' distance from a fixed number of them, chosen by hash."""
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    size = vectors.agg(F.count("*").alias("n"), F.max(squares).alias("largest")).first()
    if not size["n"]:
        return Hashing(dimensions, 0, 1.0, 1.0)
    largest = math.sqrt(size["largest"]) * (1 + 1e-12)
    sample = np.array([r[0] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()])
    queries = sample[:SAMPLE_QUERIES] / np.linalg.norm(sample[:SAMPLE_QUERIES], axis=1, keepdims=True)
    nearness = np.sort(queries @ sample.T / largest, axis=1)[:, ::-1][:, min(k, len(sample) - 1)]
    radius = math.sqrt(max(2 - 2 * float(np.median(nearness)), 1e-4))
    projections = max(LEAST_PROJECTIONS, min(MOST_PROJECTIONS, int(math.log2(max(1, size["n"] / CELL_VECTORS)))))
    return Hashing(dimensions, projections, largest, radius, regions=max(1, 2 * size["n"] // BLOCK_VECTORS))


def _best_in_cell(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> Iterator[tuple]:
    """Per query, the ids (ascending) and scores of its ``k`` best vectors of one cell."""
    for first in range(0, len(q), 256):
        for i, row in enumerate(q[first : first + 256] @ x.T, first):
            row[ids == query_ids[i]] = -np.inf
            least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
            slack = 1e-9 * max(1.0, abs(least)) if np.isfinite(least) else 0.0
            near = np.flatnonzero((row >= least - slack) & (row > -np.inf))
            exact = (x[near] * q[i]).sum(axis=1)  # the same order of additions for every pair
            best = np.argsort(-exact, kind="stable")[:k]
            yield np.full(len(best), query_ids[i]), ids[near[best]], exact[best]


def packed(x: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in x], pa.binary())


def placed(batches: Iterator[pa.RecordBatch], hashing: Hashing) -> Iterator[pa.RecordBatch]:
    """Every vector (id, vector) with its region and cell, once for each table."""
    for batch in batches:
        if len(batch):
            x = batch.column(1).flatten().to_numpy().reshape(-1, hashing.dimensions)
            for cells in hashing.cells(x):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashing.regions_of(cells)), pa.array(cells), batch.column(0), packed(x)], ["region", "cell", "id", "vector"])


def probing(batches: Iterator[pa.RecordBatch], hashing: Hashing) -> Iterator[pa.RecordBatch]:
    """Every query (id, vector) with a region and all the cells that it visits there, once for each table."""
    for batch in slices(batches, PROBED_TOGETHER):
        if not len(batch):
            continue
        x = batch.column(1).flatten().to_numpy().reshape(-1, hashing.dimensions)
        for query, cells in hashing.probes(x):
            region = hashing.regions_of(cells)
            order = np.lexsort((region, query))
            query, region, cells = query[order], region[order], cells[order]
            first = np.flatnonzero(np.append(True, (query[1:] != query[:-1]) | (region[1:] != region[:-1])))
            visited = pa.ListArray.from_arrays(pa.array(np.append(first, len(cells)), pa.int32()), pa.array(cells))
            yield pa.RecordBatch.from_arrays(
                [pa.array(region[first]), visited, batch.column(0).take(pa.array(query[first])), packed(x[query[first]])],
                ["region", "cells", "id", "vector"])


def _merge(found: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best of all that was ``found`` (query ids, ids, scores), ties to the smaller id."""
    query, found_ids, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((found_ids, -score, query))
    query, found_ids, score = query[order], found_ids[order], score[order]
    new = np.ones(len(query), bool)  # both tables may have found the same vector
    new[1:] = (query[1:] != query[:-1]) | (found_ids[1:] != found_ids[:-1])
    query, found_ids, score = query[new], found_ids[new], score[new]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], found_ids[best], score[best]


def _best(index: pa.Table, probes: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Each query's ``k`` best vectors in the cells that it visits in one block, ties to the smaller id."""
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(index) and len(probes):
        index = index.sort_by([("cell", "ascending"), ("id", "ascending")])
        cells, ids, x = index["cell"].to_numpy(), index["id"].to_numpy(), matrix(index["vector"], dimensions)
        query_ids, q = probes["id"].to_numpy(), matrix(probes["vector"], dimensions)
        asked = pc.list_flatten(probes["cells"]).to_numpy()
        asking = np.repeat(np.arange(len(q)), pc.list_value_length(probes["cells"]).to_numpy())
        order = np.argsort(asked, kind="stable")
        asked, asking = asked[order], asking[order]
        for cell in np.unique(asked):
            first, end = np.searchsorted(cells, [cell, cell + 1])
            if end > first:
                of_cell = asking[slice(*np.searchsorted(asked, [cell, cell + 1]))]
                out += _best_in_cell(ids[first:end], x[first:end], query_ids[of_cell], q[of_cell], k)
                if len(out) > MERGED_TOGETHER:
                    out = [_merge(out, k)]
    query, found, score = _merge(out, k)
    return pa.table({"query_id": query, "id": found, "score": score})


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """query_id, rank (from 1), ``key`` and score of the ``k`` nearest vectors found for every query.

    Queries are the rows where ``is_query`` holds; a vector isn't its own neighbour. Vectors that are null,
    empty, zero or not finite, or whose length isn't the commonest one, take no part. Of rows with the same key
    one is listed. Ids are whole numbers.
    """
    good = vectors.where(usable(vector) & F.col(key).isNotNull())
    lengths = good.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimensions = lengths["d"] if lengths else 1
    rows = good.where(F.size(vector) == dimensions).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("q"))
    hashing = fit(rows, dimensions, k)
    queries, rows = rows.where("q").select("id", "vector"), rows.select("id", "vector")
    path = work_dir(vectors.sparkSession, "neighbours")
    _search(rows, queries, hashing, k).write.parquet(path)
    found = vectors.sparkSession.read.parquet(path)
    complete = found.where(F.col("rank") == k).select("query_id")
    short = queries.join(complete, F.col("id") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        whole_space = replace(hashing, projections=0, tables=1, regions=1)
        found = found.join(complete, "query_id", "left_semi").unionByName(_search(rows, short, whole_space, k))
    return found.select("query_id", "rank", F.col("id").alias(key), "score")


def _search(rows: DataFrame, queries: DataFrame, hashing: Hashing, k: int) -> DataFrame:
    """query_id, rank, id and score of the ``k`` best ``rows`` (id, vector) in the cells that each of ``queries`` visits."""
    dimensions = hashing.dimensions
    index = rows.mapInArrow(functools.partial(placed, hashing=hashing), "region long, cell long, id long, vector binary")
    probes = queries.mapInArrow(functools.partial(probing, hashing=hashing), "region long, cells array<long>, id long, vector binary")
    blocks = index.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts")).join(
        probes.groupBy("region").agg(F.ceil(F.approx_count_distinct("id") / BLOCK_QUERIES).alias("query_parts")), "region")

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(of))

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    index = index.join(blocks, "region").select("region", "cell", part("parts").alias("a"), every("query_parts").alias("b"), "id", "vector")
    probes = probes.join(blocks, "region").select("region", "cells", every("parts").alias("a"), part("query_parts").alias("b"), "id", "vector")
    found = index.groupBy("region", "a", "b").cogroup(probes.groupBy("region", "a", "b")).applyInArrow(
        lambda x, q: _best(x, q, dimensions, k), "query_id long, id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    merged = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
