"""Exact top-k search by inner product, with cover trees over both queries and data.

A node of a cover tree has a centre and a radius that covers all its vectors; its children halve the
radius.  For a node of queries and a node of data, centres and radii bound every inner product between
them.  The pair is passed over when that bound is below the worst kth score of the node's queries.
Vectors that lie too far apart for halved radii to gather them stay in one leaf: no bound could tell
them apart, and a leaf is compared as one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.session import materialize

LEAF = 64
TRIES = 16  # children made before a node is judged by how many vectors they gather
TILE = 512, 2048  # queries and data in one matrix product
BLOCK_NUMBERS = 1 << 22  # components in a block of vectors


@dataclass
class Node:
    """A node of a cover tree over the rows ``rows`` of a matrix."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Build the tree; rows that lie on one point share a leaf."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = points[rows[0]]
    distance = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(rows, centre.astype(float), float(distance.max()), float(np.linalg.norm(centre)))
    if len(rows) > LEAF and node.radius > 0:
        left, parts = rows, []
        while len(left):
            near = distance <= node.radius / 2
            parts.append(left[near])
            left = left[~near]
            if len(parts) >= TRIES and len(rows) - len(left) < LEAF * len(parts):
                return node
            if len(left):
                distance = np.linalg.norm(points[left] - points[left[0]], axis=1)
        node.children = [cover_tree(points, part) for part in parts]
    return node


class _Search:
    """The best ``k`` rows found so far for each query."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids, self.k = queries, query_ids, data, data_ids, k
        self.score = np.full((len(queries), k), -np.inf)
        self.id = np.zeros((len(queries), k), np.int64)

    def visit(self, q: Node, x: Node) -> None:
        most = float(q.centre @ x.centre) + q.radius * x.norm + x.radius * q.norm + q.radius * x.radius
        if most + 1e-6 * abs(most) + 1 < self.score[q.rows, -1].min():
            return
        if not q.children and not x.children:
            for i in range(0, len(q.rows), TILE[0]):
                for j in range(0, len(x.rows), TILE[1]):
                    self.compare(q.rows[i : i + TILE[0]], x.rows[j : j + TILE[1]])
        elif x.children and (not q.children or x.radius >= q.radius):
            for child in sorted(x.children, key=lambda c: -float(q.centre @ c.centre)):
                self.visit(q, child)
        else:
            for child in q.children:
                self.visit(child, x)

    def compare(self, q: np.ndarray, x: np.ndarray) -> None:
        """Take what is better than the kth best so far; ties go to the smaller id."""
        score = self.queries[q] @ self.data[x].T
        least = self.score[q, -1].astype(score.dtype)
        short = np.flatnonzero(least == -np.inf)
        if len(short) and len(x) > self.k:
            others = np.where(self.query_ids[q[short], None] == self.data_ids[x], -np.inf, score[short])
            least[short] = np.partition(others, -self.k, axis=1)[:, -self.k]
        row, col = np.nonzero(score >= least[:, None])
        score, row, ids = score[row, col], q[row], self.data_ids[x[col]]
        better = (ids != self.query_ids[row]) & ((score > self.score[row, -1]) | (ids < self.id[row, -1]))
        changed = np.unique(row[better])
        row = np.concatenate([np.repeat(changed, self.k), row[better]])
        score = np.concatenate([self.score[changed].ravel(), score[better]])
        ids = np.concatenate([self.id[changed].ravel(), ids[better]])
        order = np.lexsort((ids, -score, row))
        best = order[np.searchsorted(row[order], changed)[:, None] + np.arange(self.k)]
        self.score[changed], self.id[changed] = score[best], ids[best]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    out[np.arange(width) < pc.list_value_length(column).to_numpy()[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 1 << 16) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` holds vec_id and ``vector``, an array of whole numbers whose products stay below 2^53;
    ``is_query`` marks the queries.  A row is no match for a query of its own vec_id; ties go to the
    smaller vec_id.  Queries and data are dealt to blocks of ``block`` rows at most on average; each pair of
    a query block and a data block is searched as one group, and the best of all are merged per query.  Null
    vectors take no part; repeated rows are separate matches; a shorter vector counts as ending in zeros.
    """
    vectors = materialize(vectors.select("vec_id", "vector").where("vector IS NOT NULL AND size(vector) > 0"))
    rows, asking, width = vectors.agg(F.count("*"), F.count_if(is_query), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    size = max(1, min(block, max(4096, rows // 64), BLOCK_NUMBERS // width))
    blocks = {"q": -(-asking // size) or 1, "x": -(-rows // size) or 1}

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in a block of its ``own`` side, once for every block of the ``other``."""
        place = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks[own])).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long"))).alias(other)
        return side.select("vec_id", "vector", place, every).repartition(blocks["q"] * blocks["x"], "q", "x").groupBy("q", "x")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        queries, data = (_matrix(x.column("vector"), width) for x in (asked, held))
        longest = max(np.einsum("ij,ij->i", x, x).max() for x in (queries, data))
        if longest < 1 << 24:  # bounds every sum of products, so that they are exact in single precision
            queries, data = queries.astype(np.float32), data.astype(np.float32)
        query_ids, data_ids = (x.column("vec_id").to_numpy() for x in (asked, held))
        found = _Search(queries, query_ids, data, data_ids, k)
        found.visit(cover_tree(queries), cover_tree(data))
        known = found.score > -np.inf
        ids = np.broadcast_to(query_ids[:, None], known.shape)
        return pa.table([ids[known], found.id[known], found.score[known].astype(np.int64)], names)

    best = dealt(vectors.where(is_query), "q", "x").cogroup(dealt(vectors, "x", "q")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all ``embeddings`` for every fiftieth of them, in steps of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_k(rows.where(finite).select(F.col("vec_id").cast("long"), vector.alias("vector")), F.col("vec_id") % 50 == 0)
