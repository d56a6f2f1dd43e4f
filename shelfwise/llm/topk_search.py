"""Exact top-k search by integer inner product, pruned block by block.

The searched vectors are dealt into shards and the queries into groups, and every group meets every shard
in a task of its own, so a task holds one of each however large the table is. Inside a shard, similar
vectors are put next to each other and cut into blocks. A block keeps the smallest and largest value of
every component; together with a query they bound the score of all its vectors. Each query visits the
blocks from the highest bound down, scores whole blocks, and stops where the bounds fall below the worst of
its k best scores so far. Nothing that could enter the result is skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow import matrix
from shelfwise.llm.vectors import usable_vectors
from shelfwise.operators.ranking import top_n_per_group

SHARD_ROWS = 16384
QUERY_ROWS = 1024
BLOCK_ROWS = 128
# Above this, sums of products may be rounded in double precision.
EXACT = 2**53


def quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Every component x as floor(scale * x), kept in doubles."""
    return np.floor(scale * vectors.astype(np.float64))


def forward_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of blocks of near vectors: halve at the median of the component that varies most."""
    blocks, done = [np.arange(len(vectors))], []
    while blocks:
        block = blocks.pop()
        if len(block) <= BLOCK_ROWS:
            done.append(block)
        else:
            column = vectors[block, vectors[block].var(axis=0).argmax()]
            order, half = np.argsort(column, kind="stable"), len(block) // 2
            blocks += [block[order[:half]], block[order[half:]]]
    return done


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        return queries @ vectors.T
    whole = [np.array([[int(x) for x in row] for row in m], dtype=object) for m in (queries, vectors)]
    return np.clip(whole[0] @ whole[1].T, -(2**63), 2**63 - 1)


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The k best vectors of one shard for every query: (query row, id, score), a query's own id left out."""
    blocks = forward_blocks(vectors)
    low, high = (np.array([f(vectors[b], axis=0) for b in blocks]) for f in (np.min, np.max))
    bounds = _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)
    exact = object if bounds.dtype == object else np.float64
    visit = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -math.inf, dtype=exact)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    start, width = 0, 1
    while start < len(blocks):
        ahead = visit[:, start : start + width]
        rows, nth = np.nonzero(np.take_along_axis(bounds, ahead, axis=1) >= scores[:, -1:])
        if not len(rows):
            break
        wanted = ahead[rows, nth]
        for b in np.unique(wanted):
            own = rows[wanted == b]
            new = _products(queries[own], vectors[blocks[b]]).astype(exact)
            new[query_ids[own][:, None] == ids[blocks[b]][None, :]] = -math.inf
            better = (new >= scores[own, -1:]).any(axis=1)
            own, new = own[better], new[better]
            all_scores = np.concatenate([scores[own], new], axis=1)
            all_ids = np.concatenate([found[own], np.broadcast_to(ids[blocks[b]], new.shape)], axis=1)
            for row, s, i in zip(own, all_scores, all_ids):
                best = np.lexsort((i, -s))[:k] if exact is np.float64 else sorted(range(len(s)), key=lambda j: (-s[j], i[j]))[:k]
                scores[row], found[row] = s[best], i[best]
        start, width = start + width, 2 * width
    row, nth = np.nonzero(scores > -math.inf)
    return row, found[row, nth], np.array([int(s) for s in scores[row, nth]], dtype=np.int64)


def _search(k: int, scale: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not vectors.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        query_ids, ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
        row, found, score = search_blocks(query_ids, quantize(matrix(queries.column("vector")), scale), ids,
                                          quantize(matrix(vectors.column("vector")), scale), k)
        return pa.table([pa.array(query_ids[row]), pa.array(found), pa.array(score)], names=names)
    return run


def top_k_search(table: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """For each row where ``is_query`` holds, the k other rows with the highest integer inner product.

    Components count as floor(``scale`` * x). Returns ``(query_id, rank, vec_id, score)``; equal scores go
    to the smaller id, and a query with fewer than k others gets them all. ``is_query`` is a condition on
    ``id``, the long form of ``id_col``. Vectors that are null, empty or hold null, NaN or infinite
    components take no part, and vectors meet only others of their length. Rows that repeat an id count
    once, with the smallest of their vectors. Other columns are ignored.
    """
    vectors = usable_vectors(table, id_col, vector_col).withColumn("length", F.size("vector"))
    sizes = vectors.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_query).alias("queries")).first()
    shards, groups = (max(1, math.ceil(n / most)) for n, most in ((sizes["all"], SHARD_ROWS), (sizes["queries"], QUERY_ROWS)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = vectors.withColumn("shard", dealt(shards, 1)).withColumn("part", every(groups))
    queries = vectors.where(is_query).withColumn("part", dealt(groups, 2)).withColumn("shard", every(shards))
    keys = ["length", "shard", "part"]
    found = (queries.groupBy(*keys).cogroup(searched.groupBy(*keys))
                    .applyInArrow(_search(k, scale), "query_id long, vec_id long, score long"))
    best = top_n_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank")
    return best.select("query_id", "rank", "vec_id", "score")
