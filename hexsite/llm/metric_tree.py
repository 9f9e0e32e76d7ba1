"""Exact search for the vectors with the highest inner products, in a paged M-tree.

One more component puts all vectors on a sphere, where the highest inner product
with a query is the smallest distance from it.  Vectors are paged by their
nearest pivot.  A page consists of nodes: a centre, the radius that covers its
entries, its distance from the pivot, and the distance of each entry from the
centre.  By the triangle inequality these distances tell which nodes and entries
cannot reach the best scores found so far, so those are never computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexsite.llm.sample import pick_rows
from hexsite.session import scratch_folder

#: Pivots are a sample of this size, whatever the number of vectors.
PIVOTS = 256
PAGE_ROWS, NODE_ROWS = 4096, 128
#: A task searches so many pages for so many queries.
PAGES_AT_ONCE, QUERIES_AT_ONCE = 4, 4096
_QUERIES_IN_STEP = 1024
#: Distances are rounded, so bounds give way by this share of the sphere's radius.
_SLACK = 1e-6
NODES = ("page_group int, pivot int, centre array<double>, radius double, pivot_distance double, row_keys array<long>, "
         "vec_ids array<long>, distances array<double>, vectors array<long>")


def _matrix(lists: pa.ListArray, width: int, kind=np.int64) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones go on with zeros."""
    length = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype=kind)
    out[np.arange(width) < length[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


class Sphere:
    """Distances between vectors of which the longest has the squared length ``longest``."""

    def __init__(self, longest: float, width: int):
        self.longest, self.width, self.slack = longest, width, _SLACK * np.sqrt(longest)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the component that gives all of them the length of the longest."""
        vectors = vectors.astype(np.float64)
        rest = np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The distance of every row of ``a`` from every row of ``b``."""
        squared = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T)
        return np.sqrt(np.maximum(squared, 0))

    def reach(self, lengths: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How far from queries of these squared lengths vectors with at least these scores lie."""
        return np.sqrt(np.maximum(lengths + self.longest - 2.0 * scores, 0)) + self.slack


def page_nodes(sphere: Sphere, pivots: np.ndarray):
    """The nodes of one page; every ``NODE_ROWS``-th vector is a centre, and the others go to the nearest one."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_key")
        vectors = _matrix(table["vector"].combine_chunks(), sphere.width)
        lifted, pivot = sphere.lift(vectors), table["pivot"][0].as_py()
        centres = lifted[::NODE_ROWS]
        apart = sphere.distances(lifted, centres)
        node = apart.argmin(axis=1)
        distance = apart[np.arange(len(node)), node]
        order = np.lexsort((distance, node))
        used, start = np.unique(node[order], return_index=True)
        ends = np.append(start, len(order))
        split = lambda values: pa.ListArray.from_arrays(ends.astype(np.int32), values)
        return pa.table({
            "page_group": table["page_group"].slice(0, len(used)), "pivot": table["pivot"].slice(0, len(used)),
            "centre": _lists(centres[used]), "radius": distance[order][ends[1:] - 1],
            "pivot_distance": sphere.distances(centres[used], pivots[pivot:pivot + 1])[:, 0],
            "row_keys": split(table["row_key"].to_numpy()[order]), "vec_ids": split(table["vec_id"].to_numpy()[order]),
            "distances": split(distance[order]),
            "vectors": pa.ListArray.from_arrays((ends * sphere.width).astype(np.int32), vectors[order].ravel())})

    return build


class Best:
    """The ``k`` best candidates so far of each of some queries, equal scores in ascending order of ``vec_id``."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor, self.k = floor.copy(), k
        self.query, self.score, self.vec_id = (np.empty(0, dtype=np.int64) for _ in range(3))

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Take in candidates given as queries, scores and ids; ``floor`` rises to the last of ``k`` scores."""
        query, score, vec_id = (np.concatenate(x) for x in zip((self.query, self.score, self.vec_id), *found))
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep, last = rank < self.k, rank == self.k - 1
        self.query, self.score, self.vec_id = query[keep], score[keep], vec_id[keep]
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])


def search_nodes(sphere: Sphere, pivots: np.ndarray, k: int, exact_floats: bool):
    """The best candidates of one group of queries among the nodes of some pages.

    Each query opens its nearest nodes first, twice as many each time, until the
    next one is too far for a score as good as those found.
    """
    kind = np.float64 if exact_floats else np.int64

    def search(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        best = {"query_key": [], "query_id": [], "vec_id": [], "score": []}
        nodes = nodes.combine_chunks()
        entries = [(n["vectors"].values.to_numpy().reshape(-1, sphere.width).astype(kind), n["distances"].values.to_numpy(),
                    n["row_keys"].values.to_numpy(), n["vec_ids"].values.to_numpy())
                   for n in ({c: nodes[c][i] for c in ("vectors", "distances", "row_keys", "vec_ids")} for i in range(len(nodes)))]
        if entries and len(queries):
            centres = _matrix(nodes["centre"].combine_chunks(), sphere.width + 1, np.float64)
            pivot, radius, from_pivot = (nodes[c].to_numpy() for c in ("pivot", "radius", "pivot_distance"))
        for at in range(0, len(queries) if entries else 0, _QUERIES_IN_STEP):
            part = queries.slice(at, _QUERIES_IN_STEP).combine_chunks()
            own, vectors = part["row_key"].to_numpy(), _matrix(part["vector"].combine_chunks(), sphere.width, kind)
            lifted = np.column_stack([vectors.astype(np.float64), np.zeros(len(vectors))])
            lengths, top = (lifted ** 2).sum(axis=1), Best(part["floor"].to_numpy(), k)

            # Distances from pivots rule out nodes whose centres need no look.
            nearest = np.abs(sphere.distances(lifted, pivots)[:, pivot] - from_pivot) - radius
            near = (nearest <= sphere.reach(lengths, top.floor)[:, None]).any(axis=0)
            to_centre = np.full(nearest.shape, np.inf)
            to_centre[:, near] = sphere.distances(lifted, centres[near])
            nearest = to_centre - radius
            order = np.argsort(nearest, axis=1)
            opened, width = 0, 1
            while opened < len(entries):
                reach = sphere.reach(lengths, top.floor)
                chosen = order[:, opened:opened + width]
                query, place = np.nonzero(np.take_along_axis(nearest, chosen, axis=1) <= reach[:, None])
                if not len(query):
                    break
                node = chosen[query, place]
                by_node = np.argsort(node, kind="stable")
                query, node = query[by_node], node[by_node]
                used, start = np.unique(node, return_index=True)
                found = []
                for n, asking in zip(used, np.split(query, start[1:])):
                    rows, distance, keys, ids = entries[n]
                    apart = to_centre[asking, n]
                    a = np.searchsorted(distance, (apart - reach[asking]).min())
                    b = np.searchsorted(distance, (apart + reach[asking]).max(), side="right")
                    scores = vectors[asking] @ rows[a:b].T
                    q, c = np.nonzero(scores >= top.floor[asking][:, None])
                    other = own[asking[q]] != keys[a + c]
                    q, c = q[other], c[other]
                    found.append((asking[q], scores[q, c].astype(np.int64), ids[a + c]))
                top.add(found)
                opened, width = opened + width, 2 * width
            best["query_key"].append(own[top.query])
            best["query_id"].append(part["vec_id"].to_numpy()[top.query])
            best["vec_id"].append(top.vec_id)
            best["score"].append(top.score)
        return pa.table({c: np.concatenate([np.empty(0, dtype=np.int64), *x]) for c, x in best.items()})

    return search


def highest_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other rows with the highest inner product.

    Components of ``vectors (vec_id, embedding)`` are read as the integers
    ``floor(scale * x)``.  Rows for which ``is_query`` holds are queries, all
    rows are candidates.  Equal scores are ranked by ``vec_id``; a query with
    fewer than ``k`` candidates has them all.  Null vectors, those with a null
    or non-finite component and rows without an id take no part.  Repeated rows
    are rows of their own and candidates for each other.  A shorter vector
    counts as continued by zeros.  Other columns are ignored.  Scores must fit
    64 bits; longer vectors raise a ``ValueError``.
    """
    spark = vectors.sparkSession
    folder = scratch_folder(spark, "metric-tree")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    (vectors.where(F.col("vec_id").isNotNull() & finite)
     .select(F.monotonically_increasing_id().alias("row_key"), F.col("vec_id").cast("long"),
             F.coalesce(is_query, F.lit(False)).alias("is_query"), scaled.alias("vector"))
     .write.parquet(f"{folder}/vectors"))
    rows = spark.read.parquet(f"{folder}/vectors")
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest, width, n_queries = rows.agg(F.max(squared), F.max(F.size("vector")), F.count_if("is_query")).first()
    longest, width = longest or 0.0, max(width or 0, 1)
    if longest >= 2 ** 63:
        raise ValueError("inner products of these vectors exceed 64 bits; use a smaller scale")
    sphere = Sphere(longest, width)
    sample = pick_rows(rows, "row_key", PIVOTS).select("row_key", "vector").toArrow().combine_chunks()
    pivot_keys = sample["row_key"].to_numpy()
    pivot_vectors = _matrix(sample["vector"].combine_chunks(), width) if len(sample) else np.zeros((1, width), dtype=np.int64)
    pivots = sphere.lift(pivot_vectors)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest pivot of each row, and the score that its best candidates reach at least."""
        for batch in batches:
            own = _matrix(batch.column("vector"), width)
            nearest = sphere.distances(sphere.lift(own), pivots).argmin(axis=1).astype(np.int32)
            floor = np.full(len(own), np.iinfo(np.int64).min)
            if len(pivot_keys) > k:
                scores = own @ pivot_vectors.T
                scores[batch.column("row_key").to_numpy()[:, None] == pivot_keys] = np.iinfo(np.int64).min
                floor = np.partition(scores, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(floor)],
                                             names=[*batch.schema.names, "pivot", "floor"])

    (rows.mapInArrow(describe, "row_key long, vec_id long, is_query boolean, vector array<long>, pivot int, floor long")
     .write.parquet(f"{folder}/described"))
    rows = spark.read.parquet(f"{folder}/described")

    # A pivot with many rows has several pages; at most PIVOTS rows are counted here.
    pages = rows.groupBy("pivot").agg(F.ceil(F.count("*") / PAGE_ROWS).cast("int").alias("pages"))
    pages = pages.select("pivot", "pages", (F.sum("pages").over(Window.orderBy("pivot")) - F.col("pages")).alias("before"))
    n_pages = pages.agg(F.sum("pages")).first()[0] or 0
    page_groups, query_groups = 1 + n_pages // PAGES_AT_ONCE, 1 + n_queries // QUERIES_AT_ONCE
    page = (F.col("before") + F.pmod(F.xxhash64("row_key"), F.col("pages"))).cast("int")
    nodes = (rows.join(F.broadcast(pages), "pivot")
             .select("row_key", "vec_id", "vector", "pivot", page.alias("page"), F.pmod(page, F.lit(page_groups)).alias("page_group"))
             .groupBy("page").applyInArrow(page_nodes(sphere, pivots), NODES)
             .withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(query_groups - 1)))))
    queries = (rows.where("is_query").select("row_key", "vec_id", "vector", "floor",
                                             F.pmod(F.xxhash64("row_key"), F.lit(query_groups)).cast("int").alias("query_group"))
               .withColumn("page_group", F.explode(F.sequence(F.lit(0), F.lit(page_groups - 1)))))
    found = (queries.groupBy("query_group", "page_group").cogroup(nodes.groupBy("query_group", "page_group"))
             .applyInArrow(search_nodes(sphere, pivots, k, longest < 2 ** 53), "query_key long, query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
