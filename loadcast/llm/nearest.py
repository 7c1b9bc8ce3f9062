"""Exact top-k search by inner product, with a table of distances to pivots to rule candidates out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.llm.common import stored
from loadcast.sources.tables import read_table

PIVOTS = 16
QUERY_BLOCK = 16_384  # queries that meet a slice of candidates in one task
SLICE = 8_192  # candidates
STEP = 512  # candidates scored before the stopping rule is tried again


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every pivot."""
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_matches(queries: pa.Table, slice_: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of one slice for each query, by score and then by id.

    A query's and a candidate's distances to a pivot differ by no more than the
    two are apart. The largest difference over all pivots therefore bounds the
    distance from below, and with the norms the inner product from above.
    Candidates are scored in the order of that bound until the next bound is
    below the k-th best score.
    """
    q, v = _matrix(queries["vector"]).astype(float), _matrix(slice_["vector"]).astype(float)
    to_q, to_v = _matrix(queries["to_pivots"]), _matrix(slice_["to_pivots"])
    q_norms, v_norms = (q**2).sum(axis=1), (v**2).sum(axis=1)
    exact = q.shape[1] * max(1.0, np.abs(q).max()) * max(1.0, np.abs(v).max()) < 2**53
    q_row, v_row, v_id = queries["row"].to_numpy(), slice_["row"].to_numpy(), slice_["id"].to_numpy()
    order_of_pivots = np.ascontiguousarray(to_v.T)
    whole = (_matrix(queries["vector"]), _matrix(slice_["vector"]))
    found = []
    for i in range(len(q)):
        apart = np.abs(order_of_pivots[0] - to_q[i, 0])
        for p in range(1, len(order_of_pivots)):
            np.maximum(apart, np.abs(order_of_pivots[p] - to_q[i, p]), out=apart)
        bound = (q_norms[i] + v_norms - apart**2) / 2
        bound += 1e-9 * (q_norms[i] + v_norms) + 1e-6  # more than rounding can take away
        bound[v_row == q_row[i]] = -np.inf  # the query's own row
        left, best = np.flatnonzero(bound > -np.inf), np.zeros((0, 2), np.int64)
        step = STEP
        while len(left):
            if len(best) == k:
                left = left[bound[left] >= best[-1, 0]]
            if len(left) > step:
                split = np.argpartition(-bound[left], step)
                now, left = left[split[:step]], left[split[step:]]
            else:
                now, left = left, left[:0]
            scores = (v[now] @ q[i]).astype(np.int64) if exact else whole[1][now] @ whole[0][i]
            best = np.concatenate([best, np.column_stack([scores, now])])
            if len(best) > 4 * k:  # the k-th score splits the field, so that few rows are sorted
                best = best[best[:, 0] >= np.partition(best[:, 0], len(best) - k)[len(best) - k]]
            best = best[np.lexsort((v_id[best[:, 1]], -best[:, 0]))][:k]
            step *= 4
        found.append(best)
    scores, which = np.concatenate(found).T if found else np.zeros((2, 0), np.int64)
    n = [len(b) for b in found]
    return pa.table({"query_row": np.repeat(q_row, n), "query_id": np.repeat(queries["id"].to_numpy(), n), "vec_id": v_id[which], "score": scores})


def top_matches(vectors: DataFrame, queries: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that meets the condition ``queries``.

    Vectors hold whole numbers. A row is never its own match, but rows that
    repeat its id or vector are. Ties go to the smaller id. Rows without id or
    vector, or with a null component, take no part; vectors of different
    lengths never match. The pivots are the ``PIVOTS`` vectors with the
    smallest hashes; they decide how much is ruled out, not what is found.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Queries
    meet candidates in blocks, each block pair being a task of bounded size.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), F.expr(queries).alias("is_query"))
    rows = stored(rows.where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)").withColumn("row", F.monotonically_increasing_id()), "nearest")
    drawn = rows.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = {len(r["vector"]): [p["vector"] for p in drawn if len(p["vector"]) == len(r["vector"])] for r in drawn}
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    slices, blocks = -(-n // SLICE), -(-n_queries // QUERY_BLOCK)

    def measure(batches):
        for batch in batches:
            distances = [None] * len(batch)
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                x = _matrix(pa.chunked_array([batch["vector"].take(pa.array(own))])).astype(float)
                for i, d in zip(own, _pivot_distances(x, np.array(pivots.get(length, np.zeros((1, length))), float))):
                    distances[i] = d
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(distances, pa.list_(pa.float64()))], [*batch.schema.names, "to_pivots"])

    table = rows.mapInArrow(measure, "id long, vector array<long>, is_query boolean, row long, to_pivots array<double>").withColumn("length", F.size("vector"))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(max(1, count))).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, count) - 1)))

    asked = table.where("is_query").withColumn("block", own(blocks)).withColumn("slice", each(slices))
    given = table.withColumn("slice", own(slices)).withColumn("block", each(blocks))
    keys = ["length", "slice", "block"]

    def match(queries_: pa.Table, slice_: pa.Table) -> pa.Table:
        if not len(queries_) or not len(slice_):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_row", "query_id", "vec_id", "score")})
        return best_matches(queries_, slice_, k)

    partial = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInArrow(match, "query_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches in all ``embeddings`` of a folder for every 20th id, on a grid of 1/64."""
    rows = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grid = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    return top_matches(rows.select("vec_id", grid.alias("embedding")), "vec_id % 20 = 0")
