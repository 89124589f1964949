"""Exact nearest vectors by inner product, with the threshold algorithm.

Candidates are dealt into blocks. A block keeps, for each dimension, its
vectors sorted by their value there. A query reads these lists from the end
that its own sign prefers, a few entries at a time, and scores each vector it
meets for the first time. What is still unseen can score at most the sum of
the last values read, weighted by the query; once that bound is below the
query's kth best score, the rest of the block is never scored.

Queries travel in blocks too, and each block of queries meets each block of
candidates in one task, so no task holds all of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.workers import prepare_workers
from demandlens.session import cut_lineage

TOP = 5
SCALE = 256
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
# List entries read in each dimension before the bound is looked at again; doubles each time.
FIRST_READ = 16


class SortedLists:
    """One block of vectors with its per-dimension lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)
        self.ranked = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query: np.ndarray, own: int | None, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best (ties to smaller ids) but the query's
        own row; none that scores below ``floor`` is needed."""
        size, used = len(self.ids), np.flatnonzero(query)
        if not len(used):
            first = self.ids[self.ids != own][:k] if own is not None else self.ids[:k]
            return first, np.zeros(len(first))
        forward, weights = query[used] < 0, query[used]
        scores = np.full(size, -np.inf)
        seen = np.zeros(size, bool)
        depth, step = 0, FIRST_READ
        while depth < size:
            end = min(depth + step, size)
            met = np.zeros(size, bool)
            met[self.order[depth:end, used[forward]]] = True
            met[self.order[size - end:size - depth, used[~forward]]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            scores[new] = self.vectors[new] @ query
            if own is not None:
                scores[self.ids == own] = -np.inf
            depth, step = end, step * 2
            last = np.where(forward, self.ranked[end - 1, used], self.ranked[size - end, used])
            kth = max(floor, np.partition(scores, size - k)[size - k] if size >= k else -np.inf)
            if last @ weights < kth:
                break
        best = np.flatnonzero((scores >= kth) & (scores > -np.inf))
        best = best[np.lexsort((self.ids[best], -scores[best]))[:k]]
        return self.ids[best], scores[best]


def _blocks(most: int):
    """Vectors of one length each, packed as rows (size, ids, vectors)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            sizes, starts = np.diff(vectors.offsets.to_numpy()), vectors.offsets.to_numpy()[:-1]
            values = vectors.values.to_numpy()
            rows = []
            for size in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == size)
                for part in np.split(same, range(most, len(same), most)):
                    block = values[starts[part][:, None] + np.arange(size)]
                    rows.append((size, ids[part].tobytes(), block.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                             names=["size", "ids", "vectors"])
    return run


def _search(k: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floors: dict[tuple[int, int], float] = {}
        lists, of = None, None
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.size != row.query_size:
                    continue
                if of != (row.size, row.ids):
                    of = (row.size, row.ids)
                    ids = np.frombuffer(row.ids, np.int64)
                    lists = SortedLists(ids, np.frombuffer(row.vectors, np.float64).reshape(len(ids), row.size))
                queries = np.frombuffer(row.query_ids, np.int64)
                found = []
                for query, vector in zip(queries.tolist(), np.frombuffer(row.query_vectors, np.float64).reshape(len(queries), row.size)):
                    floor = floors.get((row.size, query), -np.inf)
                    ids, scores = lists.top(vector, query, k, floor)
                    if len(ids) == k:
                        floors[row.size, query] = max(floor, scores[-1])
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores.astype(np.int64)}))
                yield pd.concat(found)
    return run


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down, as a double.

    NaN and infinite components become null: rounded down they would be
    numbers like any other.
    """
    def rounded(x: Column) -> Column:
        scaled = x * F.lit(float(scale))
        return F.when(~F.isnan(scaled) & (F.abs(scaled) < float("inf")), F.floor(scaled).cast("double"))

    return F.transform(vector.cast("array<double>"), rounded)


def nearest(vectors: DataFrame, is_query: Column, k: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``is_query`` marks the rows that are queries; every row is a candidate for
    the others. Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller id, and fewer candidates give fewer rows. Vectors hold whole
    numbers, and scores are exact up to 2**53.

    Rows without an id take no part, nor do vectors that are null or hold a
    null or non-finite component. Vectors are only compared with others of
    their length. Rows that share the query's id count as its own row; other
    repeated rows are listed each. Other columns are ignored.
    """
    prepare_workers(vectors.sparkSession)
    x = F.col(vector_col).cast("array<double>")
    usable = F.col(id_col).isNotNull() & x.isNotNull() & ~F.coalesce(
        F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))), F.lit(False))
    rows = vectors.filter(usable).select(F.col(id_col).cast("long").alias("id"), x.alias("vector"), is_query.alias("asks"))
    schema = "size int, ids binary, vectors binary"
    queries = rows.filter("asks")
    tasks = queries.count() // BLOCK_QUERIES + 1
    asked = cut_lineage(queries.select("id", "vector").repartition(tasks, "id").mapInArrow(_blocks(BLOCK_QUERIES), schema))
    blocks = cut_lineage(rows.select("id", "vector").mapInArrow(_blocks(BLOCK_VECTORS), schema))
    # A stated set of queries against all rows: one row per pair of blocks.
    pairs = blocks.crossJoin(asked.select(F.col("size").alias("query_size"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")))
    found = pairs.mapInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
