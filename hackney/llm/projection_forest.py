"""Nearest neighbours by a forest of random-projection trees.

Every tree halves the vectors again and again at random planes, down to leaves of a
few hundred.  A query walks all trees through one shared priority queue: it always
opens the branch, of any tree, whose planes it lies nearest to, until the leaves it
opened hold enough vectors.  These candidates are then ranked by their exact distance.

The planes are fitted on a bounded sample of ``SAMPLE_NUMBERS`` components, and every
vector is placed in a leaf of each tree.  How many candidates a query needs depends on
the data, so it is measured: ``CALIBRATION_QUERIES`` queries are compared with all
vectors, and the search gets the budget that finds ``recall`` of their true neighbours.

Leaves are compared in tiles of bounded size, so neither a leaf that outgrows the
sample nor one that very many queries open lands in one task.  Equal vectors are one
entry with their smallest ids, since no query can return more than ``k`` of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.llm.common import staged
from hackney.sources.tables import table_path

TREES = 10
LEAF_ROWS = 512
LEAST_SAMPLED = 16
SAMPLE_NUMBERS = 1 << 22
CALIBRATION_QUERIES = 64
RECALL = 0.95
TILE_ROWS = 1024
QUERY_TILE = 256
SEED = 42


@dataclass
class Forest:
    """Planes of all trees; a child below zero is the leaf ``-1 - child``."""

    normals: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    roots: np.ndarray
    n_leaves: int

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Signed distance of every vector to every plane."""
        return vectors @ self.normals.T - self.thresholds

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        nodes = np.repeat(self.roots[None, :], len(vectors), axis=0)
        while len(inner := np.argwhere(nodes >= 0)):
            row, tree = inner.T
            at = nodes[row, tree]
            side = np.einsum("ij,ij->i", vectors[row], self.normals[at]) >= self.thresholds[at]
            nodes[row, tree] = self.children[at, side.astype(int)]
        return -1 - nodes

    def visits(self, margins: np.ndarray) -> Iterator[int]:
        """Leaves of all trees for one query, the most promising first."""
        waiting = [(0.0, int(root)) for root in self.roots]
        heapq.heapify(waiting)
        while waiting:
            distance, node = heapq.heappop(waiting)
            while node >= 0:
                margin = margins[node]
                near = int(margin >= 0)
                far = int(self.children[node, 1 - near])
                heapq.heappush(waiting, (max(distance, abs(float(margin))), far))
                node = int(self.children[node, near])
            yield -1 - node


def fit_forest(sample: np.ndarray, rows: int, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> Forest:
    """Fit planes on a sample so that ``rows`` vectors give leaves of about ``leaf_rows``."""
    source = np.random.default_rng(SEED)
    smallest = max(LEAST_SAMPLED, leaf_rows * len(sample) / max(rows, 1))
    normals, thresholds, children = [], [], []
    n_leaves = 0

    def grow(members: np.ndarray) -> int:
        nonlocal n_leaves
        if len(members) > smallest:
            first, second = sample[source.choice(members, 2, replace=False)]
            length = np.linalg.norm(first - second)
            if length > 0:
                normal = (first - second) / length
                along = sample[members] @ normal
                threshold = np.median(along)
                upper = along >= threshold
                if upper.any() and not upper.all():
                    node = len(normals)
                    normals.append(normal)
                    thresholds.append(threshold)
                    children.append([0, 0])
                    children[node] = [grow(members[~upper]), grow(members[upper])]
                    return node
        n_leaves += 1
        return -n_leaves

    roots = [grow(np.arange(len(sample))) for _ in range(trees if len(sample) > smallest else 1)]
    width = sample.shape[1]
    return Forest(
        np.array(normals).reshape(-1, width), np.array(thresholds, dtype=float),
        np.array(children, dtype=np.int64).reshape(-1, 2), np.array(roots, dtype=np.int64), n_leaves,
    )


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def closest(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: pa.ListArray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest ids: query, id, distance and the vector's place.

    Ties go to the smaller id, and a query's own id is left out.
    """
    squares = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    about, error = squares - 2 * queries @ vectors.T, 1e-12 * squares
    wanted = min(k + 1, len(vectors))
    furthest = np.partition(about + error, wanted - 1, axis=1)[:, wanted - 1: wanted]
    query, place = np.nonzero(about - error <= furthest)
    distance = np.sqrt(((queries[query] - vectors[place]) ** 2).sum(axis=1))
    # One row per id of each vector found.
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    copies = np.diff(offsets)[place]
    within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    found = ids.flatten().to_numpy()[np.repeat(offsets[place], copies) + within]
    query, place, distance = (np.repeat(values, copies) for values in (query, place, distance))
    order = np.lexsort((found, distance, query))
    order = order[found[order] != query_ids[query[order]]]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    order = order[rank < k]
    return query_ids[query[order]], found[order], distance[order], place[order]


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Distinct ``vec_id`` and ``embedding`` with only finite components, not all zero."""
    kind = rows.schema["embedding"].dataType.elementType
    kind = kind if isinstance(kind, T.FloatType) else T.DoubleType()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    cast = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast(T.ArrayType(kind)))
    return cast.where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    ).distinct()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the distance in double precision; ties go to the smaller id.  The own
    id of a query is no candidate.  Fewer candidates give fewer rows.

    Null ids and vectors that are null, empty, zero or hold a null or non-finite
    component take no part, nor do vectors whose length is not the most common one.
    Repeated rows count once; an id with several vectors is as near as the nearest of
    them.  Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    points = staged(
        usable_vectors(vectors)
        .withColumn("_copy", F.row_number().over(by_vector))
        .where(F.col("_copy") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    lengths = points.groupBy(F.size("embedding").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, rows = common
    points = points.where(F.size("embedding") == width)
    asked = staged(
        usable_vectors(queries).where(F.size("embedding") == width).withColumnRenamed("vec_id", "query_id"),
        "queries",
    )

    share = SAMPLE_NUMBERS / width / rows
    sampled = points.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < share * (1 << 30)) if share < 1 else points
    sample = matrix(sampled.select("embedding").toArrow()["embedding"].combine_chunks(), width)
    forest = fit_forest(sample, rows)
    placed = staged(_with_leaves(points, forest, width), "placed-vectors")
    # At most one row per leaf, whatever the number of vectors.
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().toPandas()
    leaf_sizes = np.zeros(forest.n_leaves, dtype=np.int64)
    leaf_sizes[sizes["leaf"]] = sizes["count"]
    budget = _search_budget(placed, asked, forest, leaf_sizes, width, k, recall)

    tiles = F.broadcast(spark.createDataFrame(
        [(leaf, -(-int(size) // TILE_ROWS)) for leaf, size in enumerate(leaf_sizes) if size], "leaf int, tiles long"
    ))
    entries = (
        placed.select(F.explode("leaves").alias("leaf"), "embedding", "ids")
        .join(tiles, "leaf")
        .groupBy("leaf", F.pmod(F.xxhash64("embedding"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("embedding", "ids")).alias("entries"))
    )
    visits = staged(_visits(asked, forest, leaf_sizes, width, budget), "visited-leaves")
    crowds = visits.groupBy("leaf").agg(F.ceil(F.count("*") / QUERY_TILE).alias("crowds"))
    askers = (
        visits.join(crowds, "leaf")
        .groupBy("leaf", F.pmod(F.xxhash64("query_id"), "crowds").alias("crowd"))
        .agg(F.collect_list(F.struct("embedding", "query_id")).alias("askers"))
        .join(tiles, "leaf")
        .select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"), "askers")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (asking, query_ids), (held, ids) = (c.slice(row, 1).flatten().flatten() for c in batch.columns)
                query_ids, found, distance, _ = closest(
                    matrix(asking, width), query_ids.to_numpy(), matrix(held, width), ids, k
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids), pa.array(found), pa.array(distance)], ["query_id", "vec_id", "score"]
                )

    found = (
        askers.join(entries, ["leaf", "tile"])
        .select("askers", "entries")
        .mapInArrow(compare, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_leaves(points: DataFrame, forest: Forest, width: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column(0), width)).astype(np.int32)
            lists = pa.array(list(leaves), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["embedding", "ids", "leaves"])

    schema = T.StructType([*points.schema.fields, T.StructField("leaves", T.ArrayType(T.IntegerType()))])
    return points.mapInArrow(place, schema)


def _visits(
    asked: DataFrame, forest: Forest, leaf_sizes: np.ndarray, width: int, budget: int
) -> DataFrame:
    """One row per query and leaf that it opens."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, vector in enumerate(matrix(batch.column("embedding"), width)):
                seen, opened = 0, []
                for leaf in forest.visits(forest.margins(vector)):
                    opened.append(leaf)
                    seen += leaf_sizes[leaf]
                    if seen >= budget:
                        break
                rows = batch.take(pa.array([row] * len(opened)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(opened, pa.int32())], [*batch.schema.names, "leaf"]
                )

    return asked.mapInArrow(walk, T.StructType([*asked.schema.fields, T.StructField("leaf", T.IntegerType())]))


def _search_budget(
    placed: DataFrame, asked: DataFrame, forest: Forest, leaf_sizes: np.ndarray, width: int, k: int, recall: float
) -> int:
    """Candidates per query that reach ``recall`` on a few queries with known neighbours."""
    chosen = asked.orderBy(F.xxhash64("query_id"), "embedding").limit(CALIBRATION_QUERIES).toArrow()
    if not len(chosen):
        return 0
    vectors = matrix(chosen["embedding"].combine_chunks(), width)
    # The place of a query stands for its id, which several vectors may share.
    query_ids = chosen["query_id"].to_numpy()

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            everything = matrix(batch.column(0), width)
            for at in range(len(vectors)):
                _, _, distance, place = closest(
                    vectors[at: at + 1], query_ids[at: at + 1], everything, batch.column(1), k
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at] * len(place), pa.int32()), pa.array(distance), batch.column(2).take(pa.array(place))],
                    ["query", "score", "leaves"],
                )

    exact = placed.mapInArrow(search_all, "query int, score double, leaves array<int>")
    nearest = Window.partitionBy("query").orderBy("score")
    truth = exact.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k).collect()
    needed = []
    for at, margins in enumerate(forest.margins(vectors)):
        missing = [set(row["leaves"]) for row in truth if row["query"] == at]
        seen = 0
        for leaf in forest.visits(margins):
            if not missing:
                break
            found = [leaves for leaves in missing if leaf in leaves]
            needed += [seen + 1] * len(found)
            missing = [leaves for leaves in missing if leaf not in leaves]
            seen += leaf_sizes[leaf]
    return int(np.quantile(needed, recall, method="higher")) if needed else 0


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
