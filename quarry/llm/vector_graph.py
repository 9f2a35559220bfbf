"""Near-duplicate embeddings by search in a flat, robustly pruned neighbour graph.

Vectors are dealt to the clusters they lie next to, so that clusters overlap. Each cluster's
vectors get a graph whose edges are pruned to point in different directions. A vector's edges
from all its clusters are united. The search starts at medoids, walks greedily towards the query
and, once within range, on to all neighbours in range. Every link comes from an exact cosine,
and the recall is measured against brute force; if it is too low, the clusters overlap more.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import ensure_checkpoint_dir, ship_package
from quarry.sources.tables import read_table

#: Vectors in one graph at most; larger clusters are searched in several.
BLOCK = 2048
DEGREE, CANDIDATES, ALPHA = 24, 96, 1.2
MAX_CLUSTERS, SAMPLE = 4096, 20_000
#: Vectors with so many links at most are audited apart, as large groups are easier to find.
FEW = 10


def _unit(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, units = [], []
        for vector in batch.column("vector").to_pylist():
            x = np.array([np.nan if v is None else v for v in vector or []], float)
            norm = np.linalg.norm(x / np.abs(x).max()) * np.abs(x).max() if len(x) == dimension and np.isfinite(x).all() and x.any() else 0.0
            unit = (x / norm).tobytes() if norm else None
            units.append(unit)
            nodes.append(xxhash.xxh3_64_intdigest(unit) - (1 << 63) if unit else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nodes, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "node", "unit"])


def _matrix(units) -> np.ndarray:
    return np.frombuffer(b"".join(units), float).reshape(len(units), -1)


def cluster_centres(sample: np.ndarray, clusters: int, turns: int = 8, seed: int = 4) -> np.ndarray:
    """Spherical k-means on a sample."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:clusters]]
    for _ in range(turns):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _deal(batches: Iterator[pa.RecordBatch], centres: np.ndarray, overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            near = np.argsort(-(_matrix(batch.column("unit").to_pylist()) @ centres.T), axis=1, kind="stable")[:, :overlap]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))], [*batch.schema.names, "clusters"])


def pruned_neighbours(x: np.ndarray) -> list[np.ndarray]:
    """For each row its neighbours, without those that a nearer neighbour already leads to."""
    count = min(CANDIDATES, len(x) - 1)
    if count < 1:
        return [np.zeros(0, np.int64)] * len(x)
    near = x @ x.T
    np.fill_diagonal(near, -np.inf)
    order = np.argpartition(-near, count - 1, axis=1)[:, :count]
    edges = []
    for i, found in enumerate(order):
        found = found[np.argsort(-near[i, found], kind="stable")]
        kept = []
        while len(found) and len(kept) < DEGREE:
            kept.append(found[0])
            found = found[1:]
            # Squared distances of unit vectors: a neighbour goes if the one kept is much nearer to it.
            found = found[ALPHA * (1 - near[kept[-1], found]) > 1 - near[i, found]]
        edges.append(np.array(kept))
    return edges


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    nodes = rows["node"].to_numpy()
    edges = pruned_neighbours(_matrix(rows["unit"]))
    # A few random edges and the way back of each edge keep the graph in one piece.
    back: list[list[int]] = [[] for _ in nodes]
    for i, found in enumerate(edges):
        for j in found:
            back[j].append(i)
    extra = np.random.default_rng(6).integers(0, len(nodes), (len(nodes), 4))
    return pd.DataFrame({"node": nodes, "edges": [nodes[np.unique([*e, *b[:DEGREE], *x]).astype(int)] for e, b, x in zip(edges, back, extra)]})


def search(queries: np.ndarray, x: np.ndarray, edges: np.ndarray, starts: np.ndarray, least: float, steps: int) -> np.ndarray:
    """Rows of ``x`` within range of each query, as a matrix of booleans.

    ``edges`` has a row of neighbours for each row of ``x``. Each query visits the neighbours of
    the ``steps`` best rows seen, then those of every row in range.
    """
    cosine = np.full((len(queries), len(x)), -np.inf)
    cosine[:, starts] = queries @ x[starts].T
    open_ = np.ones(cosine.shape, bool)

    def visit(query: np.ndarray, row: np.ndarray) -> None:
        open_[query, row] = False
        query, row = np.repeat(query, edges.shape[1]), edges[row].ravel()
        fresh = np.flatnonzero(cosine[query, row] == -np.inf)
        for i in range(0, len(fresh), 100_000):
            q, r = query[fresh[i : i + 100_000]], row[fresh[i : i + 100_000]]
            cosine[q, r] = np.einsum("ij,ij->i", queries[q], x[r])

    everyone = np.arange(len(queries))
    for _ in range(min(steps, len(x))):
        visit(everyone, np.where(open_, cosine, -np.inf).argmax(axis=1))
    while True:
        query, row = np.nonzero(open_ & (cosine >= least))
        if not len(query):
            return cosine >= least
        for i in range(0, len(query), 50_000):
            visit(query[i : i + 50_000], row[i : i + 50_000])


def _look(queries: pd.DataFrame, targets: pd.DataFrame, least: float, steps: int) -> np.ndarray:
    x, nodes = _matrix(targets["unit"]), targets["node"].to_numpy()
    place = {n: i for i, n in enumerate(nodes.tolist())}
    lists = [[place[n] for n in found.tolist() if n in place] or [i] for i, found in enumerate(targets["edges"])]
    edges = np.array([e + [e[0]] * (max(map(len, lists)) - len(e)) for e in lists])
    medoids = np.unique((x @ cluster_centres(x, 16, 3).T).argmax(axis=0))
    return search(_matrix(queries["unit"]), x, edges, medoids, least, steps)


def meet_before(left: np.ndarray, right: np.ndarray, cluster: int) -> np.ndarray:
    """Whether a row of ``left`` and one of ``right`` share a cluster with a lower number."""
    lower = np.unique(left)
    lower = lower[lower < cluster]
    if not len(lower):
        return np.zeros((len(left), len(right)), bool)

    def members(clusters: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(lower, clusters), len(lower) - 1)
        row, column = np.nonzero(lower[place] == clusters)
        held = np.zeros((len(clusters), len(lower)), np.float32)
        held[row, place[row, column]] = 1
        return held

    return members(left) @ members(right).T > 0


def _search_blocks(rows: pd.DataFrame, least: float, steps: int) -> pd.DataFrame:
    """Links between two blocks of a cluster, or within one, searched for from both ends."""
    cluster, low, high = rows[["cluster", "low", "high"]].iloc[0]
    left, right = rows[rows["block"] == low], rows[rows["block"] == high]
    if left.empty or right.empty:
        return pd.DataFrame({"node": [], "found": [], "linked": []})
    found = _look(left, right, least, steps)
    found |= found.T if low == high else _look(right, left, least, steps).T
    asks, nodes = left["node"].to_numpy(), right["node"].to_numpy()
    found |= asks[:, None] == nodes[None, :]
    # Linked rows take the smallest place in their group, so one link for each will do.
    mine, group = found.any(axis=1), np.arange(len(nodes))
    while True:
        of_query = np.where(found, group, len(nodes)).min(axis=1)
        lower = np.minimum(group, np.where(found, of_query[:, None], len(nodes)).min(axis=0))
        if (lower == group).all():
            break
        group = lower
    # Two vectors may meet in several clusters; their link counts in the first of these.
    found &= ~meet_before(np.stack(left["clusters"]), np.stack(right["clusters"]), cluster)
    count = found @ right["copies"].to_numpy(np.int64)
    back = found.T @ left["copies"].to_numpy(np.int64) if low != high else np.zeros(len(nodes), np.int64)
    return pd.DataFrame(
        {"node": np.concatenate([asks, nodes]), "found": np.concatenate([count, back]),
         "linked": np.concatenate([np.where(mine, nodes[group[np.minimum(of_query, len(nodes) - 1)]], asks), nodes[group]])}
    )


def _true_links(batches: Iterator[pa.RecordBatch], nodes: np.ndarray, queries: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    found = np.zeros(len(nodes), np.int64)
    for batch in batches:
        if batch.num_rows:
            x, copies = _matrix(batch.column("unit").to_pylist()).T, batch.column("copies").to_numpy()
            for i in range(0, len(queries), 500):
                found[i : i + 500] += (queries[i : i + 500] @ x >= least) @ copies
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(found)], ["node", "links"])


def true_links(classes: DataFrame, total: int, least: float, audited: int) -> DataFrame:
    """Random vectors with links, and how many links (``links``) each has to other vectors.

    Vectors with few links may be rare, so the sample grows up to 16 times ``audited`` until a
    fifth of ``audited`` have few.
    """
    size = audited
    while True:
        checked = classes.orderBy(F.xxhash64("node", F.lit(1))).limit(size).toPandas()
        count = functools.partial(_true_links, nodes=checked["node"].to_numpy(), queries=_matrix(checked["unit"]), least=least)
        truth = classes.mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
        truth = truth.join(classes.select("node", "copies"), "node").select("node", "copies", (F.col("links") - F.col("copies")).alias("links")).where("links > 0").checkpoint()
        if size >= min(total, 16 * audited) or truth.where(F.col("links") <= FEW).count() >= audited / 5:
            return truth
        size *= 4


def least_recall(truth: DataFrame, found: DataFrame) -> float:
    """The mean share of a vector's links that was found: of vectors with few links, or with many, whichever is less."""
    share = (F.col("found") - F.col("copies")) / F.col("links")
    means = truth.join(found, "node").groupBy(F.col("links") <= FEW).agg(F.avg(share).alias("share")).collect()
    return min((r.share for r in means), default=1.0)


def graph_links(classes: DataFrame, least: float, centres: np.ndarray, overlap: int, steps: int) -> DataFrame:
    """``node``, ``found`` and ``linked`` from one search of all ``classes`` for one another.

    Vectors are compared if they share a cluster, and a link counts at both of its ends.
    """
    dealt = classes.mapInArrow(functools.partial(_deal, centres=centres, overlap=overlap), "node long, unit binary, copies long, clusters array<int>").checkpoint()
    members = dealt.select("node", "unit", "copies", "clusters", F.explode("clusters").alias("cluster"))
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / (BLOCK * 0.8)).cast("int").alias("blocks"))
    members = members.join(F.broadcast(sizes), "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    edges = members.select("cluster", "block", "node", "unit").groupBy("cluster", "block").applyInPandas(_build, "node long, edges array<long>")
    edges = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))
    met = members.join(edges, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "unit", "copies", "clusters", "edges")
    look = lambda rows: _search_blocks(rows, least, steps)
    return met.groupBy("cluster", "low", "high").applyInPandas(look, "node long, found long, linked long")


def similar_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.99, audited: int = 500) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``vector``) its links and its group.

    ``n_links`` counts the other rows with a cosine of ``least`` or more, ``component_id`` is
    the smallest ``vec_id`` that links lead to, ``kept`` tells whether it is the row's own.
    Equal vectors are searched once. Vectors that are NULL, zero, of another length than most, or
    hold NULL or non-finite numbers have no links and are groups of their own. Cluster centres
    come from 20,000 vectors at most; every vector is indexed and searched for. ``audited``
    vectors or more are also compared with all others, and the search widens until it finds the
    share ``recall`` of a vector's links on average, also for vectors with few links.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    length = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "length").first()
    unit = functools.partial(_unit, dimension=length["length"] if length else 0)
    rows = vectors.select("vec_id", "vector").mapInArrow(unit, "vec_id long, node long, unit binary").checkpoint()
    classes = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("unit").alias("unit"), F.count("*").alias("copies")).checkpoint()
    total = classes.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    sample = _matrix(classes.select("unit").sample(min(1.0, SAMPLE / total), 8).limit(SAMPLE).toPandas()["unit"]) if total > 100 else _matrix(classes.toPandas()["unit"])
    centres = cluster_centres(sample, max(1, min(MAX_CLUSTERS, total // 1000)))
    truth = true_links(classes, total, least, audited)
    overlap, steps = 3, 48
    while True:
        links = graph_links(classes, least, centres, min(overlap, len(centres)), steps).checkpoint()
        found = links.groupBy("node").agg(F.sum("found").alias("found"))
        if least_recall(truth, found) >= recall or (overlap >= len(centres) and steps >= BLOCK):
            break
        overlap, steps = 2 * overlap, 2 * steps
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    placed = rows.select("vec_id", "node").join(found, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    placed = placed.join(smallest, "component", "left").select(
        "vec_id", (F.coalesce("found", F.lit(1)) - 1).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("smallest")).alias("component_id"),
    )
    return placed.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return similar_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
