"""Approximate nearest neighbours with a navigable small-world graph per shard.

Each shard of the table builds its own hierarchical graph, kept as flat arrays of neighbour
numbers per layer. Queries travel in packed blocks to every shard, walk all graphs of a layer in
lockstep as matrix operations, and the shards' results are merged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from millrace.llm.vectors import against_every_block, blocks, hits, nearest, pack, unpack, usable_vectors
from millrace.llm.words import mix

SHARD_ROWS = 4096
QUERY_ROWS = 512
NEIGHBOURS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
#: Unexpanded candidates that one step of a walk follows at once.
STRIDE = 4


def _best(ids: np.ndarray, near: np.ndarray, width: int, *more: np.ndarray) -> list[np.ndarray]:
    """The ``width`` nearest entries of each row, nearest first."""
    if ids.shape[1] > width:
        top = np.argpartition(-near, width - 1, 1)[:, :width]
        ids, near, *more = (np.take_along_axis(x, top, 1) for x in (ids, near, *more))
    order = np.argsort(-near, 1, kind="stable")
    return [np.take_along_axis(x, order, 1) for x in (ids, near, *more)]


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for all queries at once.

    ``start`` holds entry points per query. Returns up to ``width`` points per query and their
    inner products, nearest first; missing ones are -1 with a product of minus infinity.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    ids = start
    near = np.where(ids >= 0, np.einsum("qd,qmd->qm", queries, points[ids]), -np.inf)
    seen[rows, ids] = True
    done = ids < 0
    while True:
        ids, near, done = _best(ids, near, width, done)
        open_near = np.where(done, -np.inf, near)
        live = np.flatnonzero(open_near.max(1) > -np.inf)
        if not len(live):
            return ids, near
        take = np.argsort(-open_near[live], 1, kind="stable")[:, :STRIDE]
        from_ids = np.where(np.take_along_axis(done[live], take, 1), -1, np.take_along_axis(ids[live], take, 1))
        done[live[:, None], take] = True
        next_ids = np.where(from_ids[:, :, None] >= 0, links[from_ids], -1).reshape(len(live), -1)
        next_ids.sort(1)
        next_ids[:, 1:][next_ids[:, 1:] == next_ids[:, :-1]] = -1
        next_ids[seen[live[:, None], next_ids]] = -1
        seen[live[:, None], next_ids] = True
        next_near = np.full((len(queries), next_ids.shape[1]), -np.inf, np.float32)
        wide = np.full((len(queries), next_ids.shape[1]), -1, np.int32)
        wide[live] = next_ids
        at, to = np.nonzero(next_ids >= 0)
        next_near[live[at], to] = np.einsum("nd,nd->n", queries[live[at]], points[next_ids[at, to]])
        ids, near = np.hstack([ids, wide]), np.hstack([near, next_near])
        done = np.hstack([done, wide < 0])


def spread(points: np.ndarray, ids: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
    """Choose up to ``count`` neighbours per row among candidates given nearest first.

    A candidate that lies nearer to a chosen neighbour than to the row's own point is passed
    over, which keeps links in all directions; free places go to the nearest passed over.
    """
    own = points[ids]
    between = own @ own.transpose(0, 2, 1)
    kept = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        to_kept = np.where(kept, between[:, j], -np.inf).max(1)
        kept[:, j] = (ids[:, j] >= 0) & (near[:, j] > to_kept) & (kept.sum(1) < count)
    rank = np.where(ids < 0, 2, np.where(kept, 0, 1))
    order = np.argsort(rank, 1, kind="stable")[:, :count]
    return np.take_along_axis(ids, order, 1)


def build(points: np.ndarray, levels: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of all layers, the ground layer first.

    Points of higher level come first, so the entry point is point 0 and layer l holds the
    points ``0 .. (levels >= l).sum()``. Points are inserted in blocks that grow with the graph:
    each looks for neighbours in the graph so far and among its own block.
    """
    layers = []
    for level in range(int(levels.max(initial=0)) + 1):
        layers.append(np.full(((levels >= level).sum(), NEIGHBOURS * (2 if level == 0 else 1)), -1, np.int32))
    at = 1
    while at < len(points):
        to = min(len(points), at + min(at, 256))
        fresh = np.arange(at, to)
        entry = np.zeros((len(fresh), 1), np.int32)
        for level in range(len(layers) - 1, -1, -1):
            links, here = layers[level], fresh < len(layers[level])
            if not here.any():
                entry = walk(points, links, points[fresh], entry, 1)[0]
                continue
            found, near = walk(points, links, points[fresh], entry, BUILD_WIDTH)
            entry = found[:, : max(1, BUILD_WIDTH // 4)]
            own = fresh[here]
            among = points[own] @ points[own].T
            np.fill_diagonal(among, -np.inf)
            ids = np.hstack([found[here], np.where(np.isfinite(among), own, -1).astype(np.int32)])
            ids, near = _best(ids, np.hstack([near[here], among]), BUILD_WIDTH)
            chosen = spread(points, ids, near, NEIGHBOURS)
            links[own, : chosen.shape[1]] = chosen
            _link_back(points, links, own, chosen)
        at = to
    return layers


def _link_back(points: np.ndarray, links: np.ndarray, own: np.ndarray, chosen: np.ndarray) -> None:
    """Add the reverse of new links; a point with too many keeps a spread of its nearest."""
    row, col = np.nonzero(chosen >= 0)
    to, source = chosen[row, col], own[row]
    near = np.einsum("nd,nd->n", points[to], points[source])
    order = np.lexsort((-near, to))
    to, source = to[order], source[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    keep = place < links.shape[1]
    target, slot = np.unique(to[keep], return_inverse=True)
    more = np.full((len(target), links.shape[1]), -1, np.int32)
    more[slot, place[keep]] = source[keep]
    ids = np.hstack([links[target], more])
    ids.sort(1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    near = np.where(ids >= 0, np.einsum("td,tmd->tm", points[target], points[ids]), -np.inf)
    ids, near = _best(ids, near, ids.shape[1])
    full = (ids >= 0).sum(1) > links.shape[1]
    links[target[~full]] = ids[~full, : links.shape[1]]
    if full.any():
        links[target[full]] = spread(points, ids[full], near[full], links.shape[1])


def level_lengths(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1 with one more component, so that the order by inner product with
    any query, which has 0 there, is the order by distance that a graph needs."""
    square = np.square(vectors).sum(1)
    most = square.max(initial=np.finfo(float).tiny)
    return (np.hstack([vectors, np.sqrt(most - square)[:, None]]) / np.sqrt(most)).astype(np.float32)


def shard_index(ids: np.ndarray, matrix: np.ndarray, k: int) -> bytes:
    """The searchable form of one shard.

    Equal vectors are one point of the graph, which keeps the ids of its k + 1 smallest: no
    result can hold more of them.
    """
    unique, member = np.unique(matrix, axis=0, return_inverse=True)
    order = np.lexsort((ids, member.ravel()))
    place = np.arange(len(ids)) - np.searchsorted(member.ravel()[order], member.ravel()[order])
    order = order[place <= k]
    chance = (mix(np.arange(1, len(unique) + 1, dtype=np.uint64)) >> np.uint64(11)) * 2.0**-53
    levels = (-np.log(chance + 2.0**-54) / np.log(NEIGHBOURS)).astype(int)
    by_level = np.argsort(-levels, kind="stable")
    number = np.empty(len(unique), np.int64)
    number[by_level] = np.arange(len(unique))
    points = level_lengths(unique[by_level])
    point = number[member.ravel()[order]]
    order = order[np.argsort(point, kind="stable")]
    point.sort()
    return pickle.dumps((points, build(points, levels[by_level]), np.searchsorted(point, np.arange(len(unique) + 1)), ids[order], matrix[order]))


def search_shard(index: bytes, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, exact inner product) of what each query finds in one shard."""
    points, layers, first, ids, matrix = pickle.loads(index)
    length = np.linalg.norm(queries, axis=1, keepdims=True)
    asked = np.hstack([queries / length, np.zeros((len(queries), 1))]).astype(np.float32)
    entry = np.zeros((len(asked), 1), np.int32)
    for links in layers[:0:-1]:
        entry = walk(points, links, asked, entry, 8)[0]
    found, _ = walk(points, layers[0], asked, entry, max(SEARCH_WIDTH, 2 * k))
    q, col = np.nonzero(found >= 0)
    point = found[q, col]
    size = first[point + 1] - first[point]
    member = np.repeat(first[point] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    q = np.repeat(q, size)
    return query_ids[q], ids[member], np.einsum("nd,nd->n", queries[q], matrix[member])


def nearest_neighbours(
    vectors: DataFrame, is_query: Column | str, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each query's k nearest other vectors found, by largest inner product.

    ``is_query`` is a condition on ``id``. Returns query_id, rank (from 1), vec_id and score
    (the inner product in double precision), ties to the smaller vec_id. Vectors that are null,
    empty, zero, of another length than the rest or hold null or non-finite components take no
    part. Rows that repeat an id count as separate candidates, except beside a query of that
    id. An empty table gives an empty result.
    """
    usable, rows, _ = usable_vectors(vectors, id_column, vector_column)
    usable = usable.where("exists(vector, x -> x != 0)")
    n = blocks(rows, SHARD_ROWS)
    asked = pack(usable.where(is_query), blocks(rows // 20, QUERY_ROWS))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                graph = shard_index(*unpack(batch["ids"][row], batch["matrix"][row]), k)
                yield pa.record_batch({"block": batch["block"].slice(row, 1), "graph": pa.array([graph], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked_ids, queries = unpack(batch["query_ids"][row], batch["query_matrix"][row])
                yield from hits(*search_shard(batch["graph"][row].as_py(), asked_ids, queries, k), k, pa.float64())

    graphs = pack(usable, n).repartition(n, "block").mapInArrow(index, "block int, graph binary")
    pairs = against_every_block(asked, graphs, n)
    return nearest(pairs.mapInArrow(search, "query_id long, vec_id long, score double"), k)
