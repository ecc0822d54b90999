"""Approximate nearest neighbours over sharded small-world graphs.

Vectors are dealt to shards of bounded size. Each shard gets a hierarchical
navigable small-world graph, kept as flat neighbour arrays, and the shards
form a table. A search walks every shard's graph for every query and merges
the shards' nearest. Distances are Euclidean; those returned are computed in
double precision on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrflow.llm.text import read_table

GRAPH = "shard long, width int, ids binary, members binary, vectors binary, links binary, levels binary"
FOUND = "query_id long, vec_id long, score double"
LINKS = 12


class Graph:
    """One shard's graph: ``links[node, level]`` holds up to 2 * LINKS neighbours, padded with -1."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, links: np.ndarray | None = None) -> None:
        self.vectors, self.levels = vectors, levels
        self.norms = np.einsum("ij,ij->i", vectors, vectors)
        self.links = links if links is not None else np.full(
            (len(vectors), int(levels.max(initial=0)) + 1, 2 * LINKS), -1, np.int32)
        self.seen = np.zeros(len(vectors), np.int64)
        self.turn = 0

    def apart(self, query: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances, less the query's own squared length."""
        return self.norms[nodes] - 2 * (self.vectors[nodes] @ query)

    def walk(self, query: np.ndarray, start: list[int], level: int, width: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes that a best-first walk along one level meets, nearest first."""
        self.turn += 1
        self.seen[start] = self.turn
        ahead = sorted(zip(self.apart(query, np.array(start)).tolist(), start))
        best = [(-d, n) for d, n in ahead]
        heapq.heapify(best)
        while ahead:
            near, node = heapq.heappop(ahead)
            if len(best) >= width and near > -best[0][0]:
                break
            around = self.links[node, level]
            around = around[around >= 0]
            around = around[self.seen[around] != self.turn]
            if not len(around):
                continue
            self.seen[around] = self.turn
            for d, n in zip(self.apart(query, around).tolist(), around.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (-d, n))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, n))
                else:
                    continue
                heapq.heappush(ahead, (d, n))
        return sorted((-d, n) for d, n in best)

    def spread(self, near: list[tuple[float, int]], own_norm: float, room: int) -> list[int]:
        """Up to ``room`` near nodes, first those not closer to a chosen node than to the new one."""
        nodes = np.array([n for _, n in near])
        own = self.vectors[nodes]
        between = self.norms[nodes][:, None] + self.norms[nodes][None] - 2 * own @ own.T
        far = np.array([d for d, _ in near]) + own_norm
        chosen, rest = [], []
        closest = np.full(len(nodes), np.inf)
        for i in range(len(nodes)):
            if closest[i] >= far[i]:
                chosen.append(i)
                closest = np.minimum(closest, between[i])
                if len(chosen) == room:
                    break
            else:
                rest.append(i)
        return nodes[(chosen + rest)[:room]].tolist()

    def descend(self, query: np.ndarray, top: int, entry: int, to: int) -> int:
        for level in range(top, to, -1):
            entry = self.walk(query, [entry], level, 1)[0][1]
        return entry

    def build(self, width: int) -> None:
        """Inserts every vector in turn; ``width`` is how many candidates each insertion weighs."""
        entry, top = 0, int(self.levels[0]) if len(self.levels) else 0
        for node in range(1, len(self.vectors)):
            query, own = self.vectors[node], int(self.levels[node])
            start = [self.descend(query, top, entry, own)]
            for level in range(min(own, top), -1, -1):
                near = self.walk(query, start, level, width)
                room = 2 * LINKS if level == 0 else LINKS
                friends = self.spread(near, self.norms[node], LINKS)
                self.links[node, level, :len(friends)] = friends
                for friend in friends:
                    theirs = self.links[friend, level]
                    free = np.flatnonzero(theirs[:room] < 0)
                    if len(free):
                        theirs[free[0]] = node
                        continue
                    around = np.append(theirs[:room], node)
                    order = self.apart(self.vectors[friend], around)
                    ranked = sorted(zip(order.tolist(), around.tolist()))
                    kept = self.spread(ranked, self.norms[friend], room)
                    theirs[:len(kept)] = kept
                start = [n for _, n in near]
            if own > top:
                entry, top = node, own

    def search(self, query: np.ndarray, width: int) -> list[int]:
        if not len(self.vectors):
            return []
        entry = int(self.levels.argmax())
        return [n for _, n in self.walk(query, [self.descend(query, int(self.levels[entry]), entry, 0)], 0, width)]


def scaled(vectors: np.ndarray, unit: float) -> np.ndarray:
    """``vectors`` in multiples of ``unit``, a shard's largest component, so that squares fit 32-bit floats.

    Of a query far beyond the shard only the direction matters; it is brought nearer.
    """
    found = vectors / unit
    return (found / max(1.0, np.abs(found).max(initial=0) / 1e12)).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared.

    Null ids and vectors, empty and zero vectors and those with a null or
    non-finite component are left out. Of repeated ids, the smallest vector
    counts.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding")) \
        .filter(F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(vectors: DataFrame, shard_rows: int = 1500, width: int = 48) -> DataFrame:
    """One row per shard and vector length, with its graph; ``shard_rows`` bounds a shard.

    Equal vectors share a node, so that many copies of one vector can't cut
    the graph apart.
    """
    ready = usable(vectors)
    shards = max(1, -(-vectors.count() // shard_rows))

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        table = np.stack(rows["embedding"].to_numpy())
        table, members = np.unique(table, axis=0, return_inverse=True)
        levels = np.minimum(-np.log(np.random.default_rng(len(rows)).uniform(1e-12, 1, len(table)))
                            / np.log(LINKS), 5).astype(np.int32)
        made = Graph(scaled(table, np.abs(table).max()), levels)
        made.build(width)
        return pd.DataFrame({
            "shard": [int(rows["shard"].iloc[0])], "width": [table.shape[1]],
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "members": [members.astype(np.int32).tobytes()],
            "vectors": [table.astype(np.float64).tobytes()], "links": [made.links.tobytes()],
            "levels": [levels.tobytes()]})

    return ready.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.size("embedding").alias("width"),
                        "vec_id", "embedding").groupBy("shard", "width").applyInPandas(graph, GRAPH)


def search_index(index: DataFrame, queries: DataFrame, nearest: int = 10, width: int = 64,
                 block_rows: int = 20000) -> DataFrame:
    """The ``nearest`` indexed vectors of each query, another id than its own.

    Queries (vec_id, embedding) go through the shards in blocks of about
    ``block_rows``, so a block's size is bounded. Only vectors of the query's
    length are compared. Ties go to the smaller id.
    """
    spark = index.sparkSession
    queries = usable(queries)
    blocks = max(1, -(-queries.count() // block_rows))
    parts = None
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        asked = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(np.int64), list(rows["embedding"])))

        def search(shards: Iterator[pd.DataFrame], asked=asked) -> Iterator[pd.DataFrame]:
            own_ids, wanted = asked.value
            for shard in (row for frame in shards for row in frame.itertuples()):
                ids, members = np.frombuffer(shard.ids, np.int64), np.frombuffer(shard.members, np.int32)
                exact = np.frombuffer(shard.vectors, np.float64).reshape(-1, shard.width)
                levels = np.frombuffer(shard.levels, np.int32)
                unit = np.abs(exact).max(initial=0) or 1.0
                graph = Graph(scaled(exact, unit), levels,
                              np.frombuffer(shard.links, np.int32).reshape(len(exact), -1, 2 * LINKS))
                order = np.argsort(members, kind="stable")
                cuts = np.searchsorted(members[order], np.arange(len(exact) + 1))
                found = []
                for own, query in zip(own_ids.tolist(), wanted):
                    if len(query) != shard.width:
                        continue
                    query = np.asarray(query, np.float64)
                    nodes = np.array(graph.search(scaled(query, unit), max(width, nearest + 1)))
                    score = np.sqrt(((exact[nodes] - query) ** 2).sum(1))
                    near = []
                    for place in np.argsort(score, kind="stable"):
                        if len(near) >= nearest and score[place] > near[nearest - 1][0]:
                            break
                        copies = ids[order[cuts[nodes[place]]:cuts[nodes[place] + 1]]][:nearest + 1]
                        near += [(score[place], i) for i in copies.tolist() if i != own]
                        near.sort()
                    found += [(own, i, s) for s, i in near[:nearest]]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

        part = index.mapInPandas(search, FOUND)
        parts = part if parts is None else parts.unionAll(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return parts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return search_index(build_index(vectors).checkpoint(), vectors.filter("vec_id % 100 = 0"))
