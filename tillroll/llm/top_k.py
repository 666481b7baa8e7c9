"""Exact top-k search by inner product, one block of vectors at a time.

The indexed vectors lie in blocks of similar ones. A block knows the largest and smallest value
of each component, and how far its vectors lie from their mean. Both bound the score that any of its
vectors can reach for a query. A query visits the blocks in the order of their bounds and stops
when the next bound falls below the k-th score that it has, from these blocks or from earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored

SCALE = 256
BLOCK = 256
SHELF = 2048
QUERIES = 1024
PIVOTS = 64
BUNDLES_REMEMBERED = 64
PACKED = "width int, ids binary, vectors binary"


def usable(column: str) -> str:
    """SQL for vectors that aren't null and hold only finite numbers."""
    return (f"{column} is not null and forall({column}, x -> x is not null and not isnan(x) "
            f"and abs(x) < double('infinity'))")


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """The vectors of (vec_id, embedding), scaled to integers, as one row for up to ``rows`` of them.

    Vectors in a row have the same number of components, ``width``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, bytes]]] = {}

        def emptied(width: int) -> pa.RecordBatch:
            ids, values = zip(*waiting.pop(width))
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]),
                 pa.array([b"".join(values)])], ["width", "ids", "vectors"])

        for batch in batches:
            for number, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                scaled = np.floor(np.asarray(vector.values, np.float64) * SCALE)
                waiting.setdefault(len(scaled), []).append((number, scaled.tobytes()))
                if len(waiting[len(scaled)]) == rows:
                    yield emptied(len(scaled))
        for width in list(waiting):
            yield emptied(width)

    return vectors.mapInArrow(pack, PACKED)


def block_bounds(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """For each query and block of vectors, a score that none of the block's vectors exceeds."""
    blocks = [vectors[start:start + BLOCK] for start in range(0, len(vectors), BLOCK)]
    most, least, mean = (np.stack([f(block, axis=0) for block in blocks]) for f in (np.max, np.min, np.mean))
    by_component = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    reach = np.array([np.linalg.norm(block - middle, axis=1).max() for block, middle in zip(blocks, mean)])
    by_distance = queries @ mean.T + np.linalg.norm(queries, axis=1)[:, None] * reach
    # Scores are whole numbers; one more makes up for rounding.
    return np.minimum(by_component, by_distance * (1 + 1e-9) + 1)


def score_block(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    return queries @ block.T


def search_shelf(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, reached: np.ndarray | float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of each query in these vectors; missing ones score -inf.

    Equal scores go to the smaller id. A vector with the query's own id doesn't count. Blocks that
    can't reach a query's k-th best score so far, or the one that it has ``reached`` elsewhere, are skipped.
    """
    nearest = np.argmax(vectors @ vectors[:: len(vectors) // PIVOTS + 1].T, axis=1)
    similar = np.argsort(nearest, kind="stable")
    ids, vectors = ids[similar], vectors[similar]
    bounds = block_bounds(vectors, queries)
    order = np.argsort(-bounds, axis=1)
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(bounds.shape[1]):
        visits = order[:, turn]
        open_ = bounds[np.arange(len(queries)), visits] >= np.maximum(best[:, -1], reached)
        for block in np.unique(visits[open_]):
            asking = np.flatnonzero(open_ & (visits == block))
            rows = slice(block * BLOCK, (block + 1) * BLOCK)
            scores = score_block(queries[asking], vectors[rows])
            scores[query_ids[asking][:, None] == ids[rows]] = -np.inf
            scores = np.hstack([best[asking], scores])
            named = np.hstack([best_ids[asking], np.tile(ids[rows], (len(asking), 1))])
            top = np.lexsort((named, -scores), axis=1)[:, :k]
            best[asking] = np.take_along_axis(scores, top, axis=1)
            best_ids[asking] = np.take_along_axis(named, top, axis=1)
    return best, best_ids


def top_matches(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The k vectors with the highest integer inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; the rows where ``is_query`` holds are the
    queries. Each component counts as floor(256 * x). The result has ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``. Null vectors and those that hold nulls or
    non-finite numbers take no part, nor do rows with a null id. A query meets only vectors with as many components
    as its own. Of rows that repeat an id, the smallest vector counts. Scores are exact up to
    2**53.

    Shelves of vectors and bundles of queries meet in every combination, so the work is
    spread evenly however many there are of either.
    """
    spark = vectors.sparkSession
    clean = (vectors.where(usable("embedding")).where("vec_id is not null").groupBy("vec_id")
             .agg(F.min("embedding").alias("embedding")))
    clean = stored(clean.repartitionByRange("vec_id").sortWithinPartitions("vec_id"), "vectors")
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shelves = packed(clean, SHELF).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    bundles = packed(clean.where(is_query), QUERIES).select(
        F.col("width").alias("query_width"), F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"), F.explode(F.expr(f"sequence(0L, {lanes - 1}L)"))
        .alias("query_lane"))
    met = shelves.join(bundles, F.expr("lane = query_lane and width = query_width"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[bytes, np.ndarray] = {}  # by bundle: each query's k-th best score in one of the shelves
        for batch in batches:
            for row in range(batch.num_rows):
                width, ids, data, query_ids, queries = (column[row].as_py() for column in batch.columns)
                bundle = query_ids
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                before = reached.pop(bundle, np.full(len(query_ids), -np.inf))
                scores, found = search_shelf(ids, np.frombuffer(data).reshape(len(ids), width),
                                             query_ids, np.frombuffer(queries)
                                             .reshape(len(query_ids), width), k, before)
                reached[bundle] = np.maximum(before, scores[:, -1])
                if len(reached) > BUNDLES_REMEMBERED:
                    del reached[next(iter(reached))]
                real = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, real.sum(axis=1))), pa.array(found[real]),
                     pa.array(scores[real].astype(np.int64))], ["query_id", "vec_id", "score"])

    found = met.select("width", "ids", "vectors", "query_ids", "queries").mapInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
