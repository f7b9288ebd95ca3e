"""Near-duplicate vectors through navigable small-world graphs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlcycle.llm.shared import connected_components, stored
from mlcycle.sources.tables import read_table

#: Graph neighbours that a node chooses, and that it has with those that chose it.
CHOSEN, NEIGHBOURS = 16, 40
#: Each graph layer holds about this share of the one below.
THINNING = 1 / 16
#: Queries searched side by side.
SIDE_BY_SIDE = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(close: np.ndarray, most: int) -> np.ndarray:
    """The columns of the ``most`` highest values in each row.

    A cut estimated from every 32nd column leaves few candidates to choose
    from; rows where it leaves too few or too many are searched whole."""
    out = np.empty((len(close), most), np.int64)
    whole = np.ones(len(close), bool)
    part = close[:, ::32]
    if part.shape[1] > 256:
        cut = np.partition(part, -4, axis=1)[:, -4]
        row, column = np.nonzero(close >= cut[:, None])
        counts = np.bincount(row, minlength=len(close))
        whole = (counts < most) | (counts > 1024)
        table = np.full((len(close), 1025), -3, np.float32)
        names = np.zeros((len(close), 1025), np.int64)
        place = np.minimum(np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts), 1024)
        table[row, place], names[row, place] = close[row, column], column
        width = max(most, int(counts[~whole].max(initial=0)))
        best = np.argpartition(-table[:, :width], most - 1, axis=1)[:, :most]
        out = np.take_along_axis(names, best, 1)
    if whole.any():
        out[whole] = np.argpartition(-close[whole], most - 1, axis=1)[:, :most]
    return out


def layer_links(vectors: np.ndarray) -> np.ndarray:
    """Neighbour table of one graph layer: each node's nearest ones and nodes it is nearest to."""
    n = len(vectors)
    most = min(CHOSEN, n - 1)
    chosen = np.empty((n, most), np.int64)
    for start in range(0, n, 256):
        close = vectors[start:start + 256] @ vectors.T
        close[np.arange(len(close)), np.arange(start, start + len(close))] = -2
        chosen[start:start + 256] = nearest(close, most) if most else 0
    ends = np.concatenate([np.stack([np.repeat(np.arange(n), most), chosen.ravel()], 1),
                           np.stack([chosen.ravel(), np.repeat(np.arange(n), most)], 1)])
    own = np.arange(len(ends)) >= len(ends) // 2
    ends = ends[np.lexsort((own, ends[:, 0]))]
    place = np.arange(len(ends)) - np.searchsorted(ends[:, 0], ends[:, 0])
    links = np.repeat(np.arange(n)[:, None], NEIGHBOURS, axis=1)
    fits = place < NEIGHBOURS
    links[ends[fits, 0], place[fits]] = ends[fits, 1]
    return links.astype(np.int32)


class Graph:
    """A hierarchy of proximity graphs over unit vectors; the top layer is small.

    All nodes of a shard are known beforehand, so layers are linked in bulk
    from blocks of similarities instead of node by node."""

    def __init__(self, vectors: np.ndarray, layers: list | None = None):
        """``layers`` are those of an earlier graph over the same vectors."""
        self.vectors = vectors.astype(np.float32)
        self.layers = layers or []
        if layers:
            return
        level = np.floor(np.log(np.random.default_rng(0).random(len(vectors))) / np.log(THINNING))
        for at in range(int(level.max()) + 1):
            nodes = np.flatnonzero(level >= at)
            self.layers.append((nodes, layer_links(self.vectors[nodes])))
            if len(nodes) <= 64:
                break

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes found for each query, -1 where there are fewer, and their cosines."""
        enter = np.broadcast_to(self.layers[-1][0][:8], (len(queries), min(8, len(self.layers[-1][0]))))
        for nodes, links in reversed(self.layers):
            width = beam if links is self.layers[0][1] else 16
            found, close = self._layer(queries, np.searchsorted(nodes, enter), nodes, links, width)
            enter = nodes[np.where(found >= 0, found, found[:, :1])]
        return np.where(found >= 0, enter, -1), close

    def _layer(self, queries, enter, nodes, links, beam):
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(nodes)), bool)
        seen[rows, enter] = True
        ids = np.full((len(queries), beam), -1)
        close = np.full((len(queries), beam), -2, np.float32)
        width = min(beam, enter.shape[1])
        first = np.einsum("qkd,qd->qk", self.vectors[nodes[enter]], queries)
        best = np.argsort(-first, 1)[:, :width]
        ids[:, :width], close[:, :width] = enter[rows, best], first[rows, best]
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        close[ids < 0] = -2
        done = ids < 0
        step = max(8, beam // 16)  # nodes whose neighbours are looked at together
        while True:
            open_ = np.where(done, -3, close)
            pick = np.argpartition(-open_, min(step, beam) - 1, axis=1)[:, :step]
            live = ~done[rows, pick]
            active = np.flatnonzero(live.any(1))
            if not len(active):
                return ids, close
            done[rows, pick] = True
            near = np.where(live[active][:, :, None], links[np.maximum(ids[rows, pick][active], 0)], -1)
            near = np.sort(near.reshape(len(active), -1), 1)
            fresh = (near >= 0) & ~seen[active[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            at, column = np.nonzero(fresh)
            new = near[at, column]
            seen[active[at], new] = True
            likeness = np.full(near.shape, -2, np.float32)
            likeness[at, column] = np.einsum("kd,kd->k", self.vectors[nodes[new]], queries[active[at]])
            every = np.concatenate([close[active], likeness], 1)
            keep = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            line = np.arange(len(active))[:, None]
            ids[active] = np.concatenate([ids[active], np.where(fresh, near, -1)], 1)[line, keep]
            done[active] = np.concatenate([done[active], ~fresh], 1)[line, keep]
            close[active] = every[line, keep]


def linked(graph: Graph, vectors: np.ndarray, queries: np.ndarray, least: float, beam: int,
           recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) whose cosine in double precision reaches ``least``.

    A query whose whole beam is that close searches again with twice the beam.
    Then exact links of a sample of queries audit the search; while it finds
    less than ``recall`` of them, everything is searched with twice the beam.
    """
    size, small = len(vectors), queries.astype(np.float32)
    audit = np.unique(np.linspace(0, len(queries) - 1, 512).astype(int))
    exact = np.argwhere(queries[audit] @ vectors.T >= least)
    truth = audit[exact[:, 0]] * size + exact[:, 1]
    while True:
        found = []
        for start in range(0, len(queries), SIDE_BY_SIDE):
            left, width = np.arange(start, min(start + SIDE_BY_SIDE, len(queries))), min(beam, size)
            while len(left):
                ids, close = graph.search(small[left], width)
                more = (close.min(1) >= least - 1e-4) & (width < size)
                row, column = np.nonzero((close >= least - 1e-4) & ~more[:, None] & (ids >= 0))
                found.append(left[row] * size + ids[row, column])
                left, width = left[more], min(2 * width, size)
        found = np.concatenate(found)
        if beam >= size or np.isin(truth, found).sum() >= recall * len(truth):
            query, node = found // size, found % size
            cosine = np.concatenate([np.empty(0), *(
                np.einsum("kd,kd->k", queries[query[k:k + 65536]], vectors[node[k:k + 65536]])
                for k in range(0, len(found), 65536))])
            return query[cosine >= least], node[cosine >= least]
        beam *= 2


def lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of these edges, each with a smallest node it is connected to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    label, (a, b) = np.arange(len(nodes)), ends.reshape(2, -1)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return nodes, nodes[label]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least: float = 0.9,
                 beam: int = 64, recall: float = 0.99, shard_rows: int = 65_536, block_rows: int = 8_192) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and find what hangs together.

    Equal vectors are treated as one.  The others are dealt over shards of
    about ``shard_rows``; each gets a graph, and every vector asks every graph
    in blocks of ``block_rows``.  Larger shards mean fewer searches and more
    memory per task.  A block returns counts and one edge per vector, not its
    pairs.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (true where
    both ids agree).  Null and zero vectors, those with null or non-finite
    components and those not as long as most link with nothing.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    usual = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    sound = F.coalesce((F.size("vector") == (usual[0] if usual else 0))
                       & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                       & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(sound, F.xxhash64("vector")))
    distinct = stored(rows.where("key is not null").groupBy("key", "vector")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    count = distinct.count()
    shards, blocks = count // shard_rows + 1, count // block_rows + 1
    place = F.xxhash64("id", F.lit("place"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        import pickle
        group = group.sort_values("id")
        matrix = unit(_matrix(group["vector"]))
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "graph": [pickle.dumps(
            (Graph(matrix).layers, matrix, group["id"].to_numpy(), group["copies"].to_numpy()))]})

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [group["block"].iloc[0]], "ids": [group["id"].to_numpy().tobytes()],
                             "queries": [unit(_matrix(group["vector"])).tobytes()]})

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        import pickle
        layers, matrix, ids, copies = pickle.loads(group["graph"].iloc[0])
        graph = Graph(matrix, layers)
        own = np.frombuffer(group["ids"].iloc[0], np.int64)
        queries = np.frombuffer(group["queries"].iloc[0], np.float64).reshape(len(own), -1)
        query, node = linked(graph, matrix, queries, least, beam, recall)
        other = own[query] != ids[node]
        query, node = query[other], node[other]
        nodes, low = lowest_reachable(own[query], ids[node])
        links = np.bincount(query, copies[node], len(own)).astype(np.int64)
        return pd.DataFrame({"id": np.concatenate([own, nodes]), "links": np.concatenate([links, 0 * nodes]),
                             "low": np.concatenate([own, low])})

    graphs = distinct.withColumn("shard", F.pmod(place, F.lit(shards))).groupBy("shard").applyInPandas(
        build, "shard long, graph binary")
    asked = (distinct.withColumn("block", F.pmod(F.shiftright(place, 20), F.lit(blocks))).groupBy("block")
             .applyInPandas(gather, "block long, ids binary, queries binary")
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    # Dealt anew by block and shard: the join alone would leave all of a shard's blocks in one task.
    found = stored(asked.join(stored(graphs, "vector-graphs"), "shard")
                   .repartition(shards * blocks, "block", "shard").groupBy("block", "shard")
                   .applyInPandas(ask, "id long, links long, low long"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (distinct.select("key", "vector", "id", "copies").join(links, "id", "left")
              .join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("key", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (rows.join(groups, ["key", "vector"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its component."""
    return link_vectors(read_table(spark, base_dir, "embeddings"))
