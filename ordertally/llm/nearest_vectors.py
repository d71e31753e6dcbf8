"""Approximate nearest neighbours with balanced posting lists.

Every vector is filed in the list of its nearest centroid, and vectors near a
boundary in the lists beyond it too. Centroids are found through a graph that
links each to those around it. A query reads the lists whose centroids are not
much farther away than the nearest; how much is measured on some queries that
are compared with every vector.

Neighbouring lists stand on one shelf, which a task compares with a query at
once. A query visits its nearest shelf first. From the others it takes only what
beats the neighbours it already has, so few rows pass between the stages.
Crowded shelves are dealt out in blocks of bounded size, and their queries too.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.llm.tables import materialise, read_table

# Vectors that the centroids are fitted on, at most.
SAMPLE = 50_000
# Vectors of a shelf, and queries, that one task compares at a time.
BLOCK, QUERIES = 8192, 32_768
# A vector is filed in up to so many lists, those within this distance ratio.
COPIES, FILED_WITHIN = 4, 1.05
# Queries compared with every vector, and the share of their neighbours that the
# lists read must hold.
PROBES, FOUND = 256, 0.95
GRAPH_LINKS, SEARCH_WIDTH = 24, 64


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, norm`` of vectors without NULLs that are finite and not zero."""
    vector = F.col("embedding").cast("array<double>")
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
            .withColumn("norm", F.sqrt(size)).where("norm > 0"))


class Centroids:
    """Centroids and the graph through which the nearest are found."""

    def __init__(self, sample: np.ndarray, count: int, rounds: int = 8):
        random = np.random.default_rng(5)
        sample = np.unique(sample, axis=0)
        points = sample[random.permutation(len(sample))[:count]].copy()
        for _ in range(rounds):
            nearest = np.concatenate([self._distances(part, points).argmin(1)
                                      for part in np.array_split(sample, len(sample) // 4096 + 1)])
            sizes = np.bincount(nearest, minlength=len(points))
            sums = np.zeros_like(points)
            np.add.at(sums, nearest, sample)
            points[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
            # Balance: an empty centroid moves into the most crowded cluster.
            for empty, full in zip(np.flatnonzero(sizes == 0), np.argsort(-sizes)):
                points[empty] = sample[random.choice(np.flatnonzero(nearest == full))]
        self.points = points
        links = min(GRAPH_LINKS, len(points) - 1)
        self.links = [self._distances(part[None], points)[0].argsort()[1:links + 1] for part in points]
        # A few far links keep every region within reach.
        for k, own in enumerate(self.links):
            self.links[k] = np.union1d(own, random.integers(0, len(points), 4))
        self.shelves = np.zeros(len(points), np.int64)

    def arrange(self, shelves: int) -> None:
        """Put neighbouring lists on the same of at most ``shelves`` shelves, about equally many on each."""
        groups = [np.arange(len(self.points))]
        while len(groups) < min(shelves, len(self.points)):
            largest = groups.pop(max(range(len(groups)), key=lambda g: len(groups[g])))
            own = self.points[largest]
            along = own[:, own.var(0).argmax()].argsort(kind="stable")
            groups += [largest[along[:len(along) // 2]], largest[along[len(along) // 2:]]]
        for shelf, group in enumerate(groups):
            self.shelves[group] = shelf

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)

    def near(self, vector: np.ndarray, within: float) -> np.ndarray:
        """Centroids at most ``within`` times as far away as the nearest, nearest first."""
        def distance(which: np.ndarray) -> np.ndarray:
            gap = self.points[which] - vector
            return np.einsum("ij,ij->i", gap, gap)

        start = np.unique(np.linspace(0, len(self.points) - 1, 8).astype(np.int64))
        seen = dict(zip(start.tolist(), distance(start).tolist()))
        waiting = [(d, c) for c, d in seen.items()]
        best = [-d for d in seen.values()]
        heapq.heapify(waiting)
        heapq.heapify(best)
        nearest = min(seen.values())
        while waiting:
            away, centroid = heapq.heappop(waiting)
            if len(best) >= SEARCH_WIDTH and away > max(-best[0], nearest * within ** 2):
                break
            fresh = np.array([c for c in self.links[centroid].tolist() if c not in seen], np.int64)
            for c, d in zip(fresh.tolist(), distance(fresh).tolist()):
                seen[c] = d
                nearest = min(nearest, d)
                heapq.heappush(waiting, (d, c))
                heapq.heappush(best, -d)
                if len(best) > SEARCH_WIDTH:
                    heapq.heappop(best)
        limit = nearest * within ** 2 + 1e-12
        return np.array([c for d, c in sorted((d, c) for c, d in seen.items() if d <= limit)])

    def ratios(self, vectors: np.ndarray) -> np.ndarray:
        """How many times as far away as the nearest centroid each one is, for each vector."""
        away = np.sqrt(self._distances(vectors, self.points))
        return away / np.maximum(away.min(1, keepdims=True), 1e-9)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so that the
    largest inner product is the smallest distance."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    return np.concatenate([vectors, rest[:, None]], 1)


def _directed(queries: np.ndarray, longest: float) -> np.ndarray:
    """Queries among lifted vectors. Only their direction matters: all get the common length."""
    queries = queries * (longest / np.linalg.norm(queries, axis=1))[:, None]
    return np.concatenate([queries, np.zeros((len(queries), 1))], 1)


def _distance_ratio(known: DataFrame, filed: DataFrame, queries: DataFrame, centroids: Centroids,
                    longest: float, count: int) -> float:
    """Up to which distance ratio a query reads lists to find the share ``FOUND`` of its neighbours."""
    probes = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).select("vec_id", "vector").toArrow()
    if not probes.num_rows:
        return 1.0
    own, points = probes["vec_id"].to_numpy(), np.stack(probes["vector"].to_numpy())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["vec_id"].to_numpy()
            scores = points @ np.stack(batch["vector"].to_numpy(zero_copy_only=False)).T
            scores[own[:, None] == ids] = -np.inf
            best = np.argsort(-scores, axis=1)[:, :count]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(own)), best.shape[1])), pa.array(ids[best].ravel()),
                 pa.array(np.take_along_axis(scores, best, 1).ravel())], names=["probe", "vec_id", "score"])

    best = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    nearest = (known.select("vec_id", "vector").mapInArrow(compare, "probe long, vec_id long, score double")
               .where(F.col("score") > float("-inf")).distinct()
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))
    places = filed.select("vec_id", "list").join(F.broadcast(nearest.select("probe", "vec_id")), "vec_id").toPandas()
    if places.empty:
        return 1.0
    places["ratio"] = centroids.ratios(_directed(points, longest))[places["probe"], places["list"]]
    ratios = places.groupby(["probe", "vec_id"])["ratio"].min()
    return float(np.quantile(ratios, FOUND, method="higher")) * (1 + 1e-9)


def _best_of(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares vectors with queries: up to ``count`` neighbours for each that reach its floor."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids, points = left["vec_id"].to_numpy(), np.stack(left["vector"].to_numpy())
            longest = np.linalg.norm(points, axis=1).max()
            for part in right.to_batches(max_chunksize=256):
                vectors = np.stack(part["vector"].to_numpy(zero_copy_only=False))
                for query, vector, floor, row in zip(part["query"].to_pylist(), vectors,
                                                     part["floor"].to_pylist(), vectors @ points.T):
                    last = -np.partition(-row, count - 1)[count - 1] if len(row) > count else -np.inf
                    # Rounding differs between products of matrices, so what is close is multiplied again.
                    slack = 1e-12 * longest * np.linalg.norm(vector)
                    close = np.flatnonzero(row >= max(last, floor) - slack)
                    scores = (points[close] * vector).sum(1)
                    best = np.lexsort((ids[close], -scores))[:count]
                    best = best[scores[best] >= floor]
                    found.append((np.full(len(best), query), ids[close[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query", "vec_id", "score"])
    return compare


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; a query is never its own
    neighbour. Gives ``query_id, rank, vec_id, score``, ties to the smaller id.
    Vectors that are NULL, zero or hold a NULL or non-finite component take no
    part, nor do those of another length than most. Repeated rows count once; of
    queries that share an id, the one with the smallest vector counts.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    known = usable(vectors)
    length = known.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], schema)
    same_length = F.size("vector") == length["length"]
    # Equal vectors tie for every query, so only the smallest ids among them can be
    # neighbours: one more than asked for, as the query may be one of them.
    equal = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    known = materialise(known.where(same_length).withColumn("copy", F.dense_rank().over(equal))
                        .where(F.col("copy") <= count + 1).drop("copy").distinct(), "vectors")
    total, longest = known.agg(F.count("*"), F.max("norm")).first()
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()["vector"]
    sample = np.stack(sample.to_numpy())
    fitted = Centroids(_lifted(sample, longest), min(math.isqrt(total), len(sample)))
    fitted.arrange(-(-total // BLOCK))
    shared = spark.sparkContext.broadcast(fitted)

    def file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _lifted(np.stack(batch["vector"].to_numpy(zero_copy_only=False)), longest)
                lists = [shared.value.near(p, FILED_WITHIN)[:COPIES] for p in points]
                rows = pa.array(np.repeat(np.arange(len(lists)), [len(f) for f in lists]))
                lists = np.concatenate(lists)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists), pa.array(shared.value.shelves[lists]), batch["vec_id"].take(rows),
                     batch["vector"].take(rows)], names=["list", "shelf", "vec_id", "vector"])

    filed = materialise(known.select("vec_id", "vector").mapInArrow(
        file_vectors, "list long, shelf long, vec_id long, vector array<double>"), "posting-lists")
    queries = materialise(usable(queries).where(same_length).groupBy("vec_id").agg(F.min("vector").alias("vector")),
                          "queries")
    within = _distance_ratio(known, filed, queries, fitted, longest, count)

    def choose_shelves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _directed(np.stack(batch["vector"].to_numpy(zero_copy_only=False)), longest)
                shelves = [list(dict.fromkeys(shared.value.shelves[shared.value.near(p, within)].tolist()))
                           for p in points]
                rows = pa.array(np.repeat(np.arange(len(shelves)), [len(f) for f in shelves]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for f in shelves for s in f], pa.int64()),
                     pa.array([k == 0 for f in shelves for k in range(len(f))]),
                     batch["query"].take(rows), batch["vector"].take(rows)],
                    names=["shelf", "nearest", "query", "vector"])

    # Equal queries are answered once.
    distinct = queries.groupBy("vector").agg(F.min("vec_id").alias("query"))
    asked = materialise(
        distinct.select("query", "vector").mapInArrow(choose_shelves, "shelf long, nearest boolean, query long, vector array<double>"), "shelves-asked")
    shelved = filed.select("shelf", "vec_id", "vector").dropDuplicates(["shelf", "vec_id", "vector"])
    # One row for each shelf, of which there are no more than centroids.
    sizes = F.broadcast(
        filed.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        .join(asked.groupBy("shelf").agg(F.ceil(F.count("*") / QUERIES).alias("parts")), "shelf"))

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    shelved = (shelved.join(sizes, "shelf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
               .withColumn("part", every("parts")).drop("blocks", "parts"))
    asked = (asked.join(sizes, "shelf").withColumn("part", F.pmod(F.xxhash64("query"), "parts"))
             .withColumn("block", every("blocks")).drop("blocks", "parts"))

    def compared(vectors: DataFrame, queries: DataFrame) -> DataFrame:
        place = ["shelf", "block", "part"]
        return (vectors.groupBy(*place).cogroup(queries.groupBy(*place))
                .applyInArrow(_best_of(count + 1), "query long, vec_id long, score double"))

    at_first = F.col("nearest") & (F.col("block") == 0)
    first = materialise(compared(shelved.where("block = 0"),
                                 asked.where(at_first).withColumn("floor", F.lit(float("-inf")))), "first-neighbours")
    floors = first.groupBy("query").agg(F.when(F.count("*") > count, F.min("score")).alias("floor"))
    rest = (asked.where(~at_first).join(floors, "query", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = (first.union(compared(shelved, rest)).groupBy("query", "vec_id").agg(F.max("score").alias("score"))
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count + 1)
               .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda other: other["vec_id"] != F.col("query_id")), 1, count)
    return (queries.withColumnRenamed("vec_id", "query_id").join(distinct, "vector").join(answers, "query")
            .select("query_id", F.posexplode(others).alias("rank", "other"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "other.vec_id", "other.score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, against all."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
