"""Approximate nearest neighbours by balanced posting lists.

Vectors are kept in posting lists, one for each centroid.  The centroids come
from a bounded sample, halved again and again into equal parts, so that the
lists are about equally long.  Vectors near the border of several lists are
written to each of them.  The centroids form a small graph in memory; a walk
over it finds the lists nearest to a vector.  A query is measured against every
centroid, and reads all lists up to a ratio times as far as the nearest one,
however many those are.

Lists next to each other share a cell, which one task searches, so a query's
vector is sent once to a cell and not once to every list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.texts import read_table, stored
from candleworks.llm.vectors import matrix, ranked, usable_vectors

TOP = 5
QUERY_STEP = 50
SAMPLE_VECTORS = 50_000
LIST_VECTORS = 512
MOST_LISTS = 4096
#: A vector goes to lists up to this many times as far as its nearest, and to so many at most.
BORDER_RATIO, COPIES = 1.03, 2
#: A query reads lists up to this many times as far as its nearest.
READ_RATIO = 1.3
#: Groups of lists that are searched together, and vectors and queries of one that a task holds at once.
CELLS = 64
PART_VECTORS = PART_QUERIES = 1 << 16
DEGREE, BEAM = 24, 96


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Centroids of about ``lists`` equal parts of the sample."""
    rng = np.random.default_rng(seed)
    parts = [sample]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            a, b = part[rng.choice(len(part), 2, replace=False)]
            for _ in range(5):
                order = np.argsort(part @ (a - b), kind="stable")
                middle = len(part) // 2
                a, b = part[order[middle:]].mean(0), part[order[:middle]].mean(0)
            halves += [part[order[middle:]], part[order[:middle]]]
        parts = halves
    centroids = np.stack([p.mean(0) for p in parts])
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)


@dataclass
class CentroidGraph:
    """Unit centroids, each linked to its nearest others; searched by a beam from a few entries."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @staticmethod
    def build(centroids: np.ndarray) -> CentroidGraph:
        n = len(centroids)
        degree = min(DEGREE, n - 1)
        links = np.zeros((n, degree), dtype=np.int64)
        for at in range(0, n, 1024):
            near = centroids[at : at + 1024] @ centroids.T
            near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
            links[at : at + 1024] = np.argpartition(-near, max(degree - 1, 0), axis=1)[:, :degree]
        return CentroidGraph(centroids, links, np.linspace(0, n - 1, min(n, 64)).astype(int))

    def nearest(self, vectors: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Lists and distances for each unit vector, nearest first, at most ``beam`` of them."""
        n, beam = len(vectors), min(beam, len(self.centroids))
        seen = np.zeros((n, len(self.centroids)), dtype=bool)
        seen[:, self.entries] = True
        lists = np.tile(self.entries, (n, 1))
        near = vectors @ self.centroids[self.entries].T
        opened = np.zeros_like(lists, dtype=bool)
        rows = np.arange(n)
        while True:
            order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            lists, near, opened = (np.take_along_axis(x, order, 1) for x in (lists, near, opened))
            waiting = np.where(opened | np.isneginf(near), -np.inf, near)
            steps = np.argsort(-waiting, axis=1)[:, :4]  # a few of the best at a time
            active = ~np.isneginf(np.take_along_axis(waiting, steps, 1))
            if not active.any() or not self.links.shape[1]:
                break
            np.put_along_axis(opened, steps, True, 1)
            new = self.links[np.take_along_axis(lists, steps, 1)].reshape(n, -1)
            fresh = ~seen[rows[:, None], new] & np.repeat(active, self.links.shape[1], axis=1)
            order = np.argsort(new, axis=1, kind="stable")  # the same list may come from two links
            sorted_ = np.take_along_axis(new, order, 1)
            again = np.zeros_like(fresh)
            np.put_along_axis(again, order[:, 1:], sorted_[:, 1:] == sorted_[:, :-1], 1)
            fresh &= ~again
            seen[np.repeat(rows, fresh.sum(1)), new[fresh]] = True
            r, c = np.nonzero(fresh)
            scores = np.full(new.shape, -np.inf)
            scores[r, c] = np.einsum("ij,ij->i", vectors[r], self.centroids[new[r, c]])
            lists, near = np.hstack([lists, new]), np.hstack([near, scores])
            opened = np.hstack([opened, np.zeros_like(fresh)])
        return lists, np.sqrt(np.maximum(2 - 2 * near, 0))

    def within(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Whether each list is up to ``ratio`` times as far from each unit vector as its nearest."""
        far = np.sqrt(np.maximum(2 - 2 * (vectors @ self.centroids.T), 0))
        return far <= np.maximum(far.min(1, keepdims=True) * ratio, 1e-9)

    def cell(self, lists: np.ndarray) -> np.ndarray:
        """The cell of each list; halving has put near lists next to each other."""
        return (lists * min(CELLS, len(self.centroids)) // len(self.centroids)).astype(np.int32)


def _units(graphs: dict[int, CentroidGraph], batches: Iterator[pa.RecordBatch], rows: int):
    """Rows of one vector length at a time, with their graph and unit vectors.

    A length too rare for the sample has no graph; its vectors share one list.
    """
    for whole in batches:
        for at in range(0, len(whole), rows):
            batch = whole.slice(at, rows)
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims):
                own = batch.filter(pa.array(dims == size))
                vectors = matrix(own.column("vec"))
                graph = graphs.get(int(size)) or CentroidGraph.build(np.zeros((1, size)))
                yield own, graph, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _posted(graphs: dict[int, CentroidGraph]):
    """Write each vector to its nearest list, and to others if it lies near their border."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, graph, vectors in _units(graphs, batches, 2048):
            lists, far = graph.nearest(vectors)
            close = (far <= np.maximum(far[:, :1] * BORDER_RATIO, 1e-9)) & (np.arange(lists.shape[1]) < COPIES)
            close[:, 0] = True
            row, place = np.nonzero(close)
            taken, lists = own.take(pa.array(row)), lists[row, place]
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(lists.astype(np.int32)), pa.array(graph.cell(lists))],
                [*taken.schema.names, "list", "cell"],
            )

    return run


def _sent(graphs: dict[int, CentroidGraph], ratio: float):
    """Send each query to the cells of all lists within ``ratio``, with the lists it reads there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, graph, vectors in _units(graphs, batches, 512):
            row, lists = np.nonzero(graph.within(vectors, ratio))
            cell = graph.cell(lists)
            begins = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(cell, prepend=-1) != 0))
            taken = own.take(pa.array(row[begins]))
            ends = pa.array(np.append(begins, len(row)).astype(np.int32))
            read = pa.ListArray.from_arrays(ends, pa.array(lists.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, read, pa.array(cell[begins])], [*taken.schema.names, "lists", "cell"]
            )

    return run


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best different rows of each query."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    # A row found in two lists has the same score in both.
    new = (np.diff(query, prepend=-1) != 0) | (np.diff(ids, prepend=0) != 0)
    query, ids, score = query[new], ids[new], score[new]
    begins = np.flatnonzero(np.diff(query, prepend=-1))
    best = np.arange(len(query)) - np.repeat(begins, np.diff(begins, append=len(query))) < k
    return query[best], ids[best], score[best]


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            ids, vectors, of = rows["vec_id"].to_numpy(), matrix(rows["vec"]), rows["list"].to_numpy()
            asked, wanted = queries["vec_id"].to_numpy(), matrix(queries["vec"])
            reads = queries["lists"].combine_chunks()
            reader, read = np.repeat(np.arange(len(reads)), reads.value_lengths().to_numpy()), reads.flatten().to_numpy()
            length = np.sqrt((vectors * vectors).sum(1))
            for one in np.unique(of):
                own, readers = np.flatnonzero(of == one), reader[read == one]
                held = vectors[own]
                for at in range(0, len(readers), 256):
                    some = readers[at : at + 256]
                    query = wanted[some]
                    norm = np.sqrt((query * query).sum(1))
                    near = (query @ held.T) / length[own] / norm[:, None]
                    last = max(near.shape[1] - k, 0)
                    bound = np.partition(near, last, axis=1)[:, last]
                    q, r = np.nonzero(near >= bound[:, None] - 1e-9)
                    # Summed row by row, equal vectors get equal scores whatever their place.
                    score = (query[q] * held[r]).sum(1) / (norm[q] * length[own[r]])
                    found.append(_best(some[q], ids[own[r]], score, k))
        if found:
            query, near, score = _best(*map(np.concatenate, zip(*found, strict=True)), k)
            columns = [asked[query], near, score]
        else:
            columns = [np.zeros(0)] * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    return run


def build_graphs(rows: DataFrame, lists: int, sample: int = SAMPLE_VECTORS) -> dict[int, CentroidGraph]:
    """A graph for each length of vectors, from at most ``sample`` vectors picked by a hash."""
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("dims", F.transform("vec", lambda x: x.cast("float")).alias("vec")).toArrow()
    graphs = {}
    for size in np.unique(picked["dims"].to_numpy()) if picked.num_rows else []:
        vectors = matrix(picked.filter(pa.array(picked["dims"].to_numpy() == size))["vec"], np.float32)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
        graphs[int(size)] = CentroidGraph.build(balanced_centroids(vectors, lists).astype(np.float64))
    return graphs


def nearest_neighbors(vectors: DataFrame, queries: DataFrame, k: int = TOP, read_ratio: float = READ_RATIO) -> DataFrame:
    """The ``k`` vectors of largest cosine found for every query, which is never its own answer.

    Both frames have (vec_id, embedding); vectors of length zero take no part.
    Every vector is indexed, except that of equal vectors only the k + 1 of
    smallest id can be an answer, so the others are not.  Queries with equal
    vectors are searched once.
    """
    nonzero = F.exists("vec", lambda x: x != 0)
    whole = lambda df: usable_vectors(df).where(nonzero).withColumn("dims", F.size("vec"))
    first = F.row_number().over(Window.partitionBy("vec").orderBy("vec_id"))
    rows = stored(whole(vectors).withColumn("_copy", first).where(F.col("_copy") <= k + 1).drop("_copy"))
    asked = stored(whole(queries))
    different = asked.groupBy("vec", "dims").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vec", "dims")
    n = rows.count()
    lists = min(MOST_LISTS, max(1, n // LIST_VECTORS))
    graphs = build_graphs(rows, lists)
    parts = max(1, -(-n * COPIES // (min(CELLS, lists) * PART_VECTORS)))
    shape = "vec_id long, vec array<double>, dims int, "
    query_parts = max(1, -(-asked.count() // PART_QUERIES))
    one_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    posted = rows.mapInArrow(_posted(graphs), shape + "list int, cell int")
    posted = posted.withColumn("part", one_of(parts)).withColumn("query_part", each_of(query_parts))
    sent = different.mapInArrow(_sent(graphs, read_ratio), shape + "lists array<int>, cell int")
    sent = sent.withColumn("part", each_of(parts)).withColumn("query_part", one_of(query_parts))
    cell = ["dims", "cell", "part", "query_part"]
    found = posted.groupBy(*cell).cogroup(sent.groupBy(*cell)).applyInArrow(_search(k + 1), "query_id long, vec_id long, score double")
    best = ranked(found.distinct(), k + 1).withColumnRenamed("query_id", "_searched")
    same = asked.select("vec", F.col("vec_id").alias("query_id")).join(
        different.select("vec", F.col("vec_id").alias("_searched")), "vec"
    )
    return ranked(same.join(best, "_searched").where("query_id <> vec_id"), k)


def neighbors_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others of largest cosine."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
