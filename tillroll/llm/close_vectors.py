"""Near-duplicate embeddings by lattice hashing.

A vector's direction is projected at random into two times eight dimensions, and each
half is decoded to the nearest points of the E8 lattice. The decoded points name the cells
that the vector enters, in several tables with projections of their own. Vectors
that meet in a cell are compared by their cosine. What links them forms groups, and
within these every vector's links are counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import read_table, stored
from tillroll.llm.top_k import usable

TABLES = 20
SCALE = 0.7
CROWD = 2048


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> list[np.ndarray]:
    """Two E8 points beside each row, doubled: the nearest of each half of the lattice.

    One of them is the nearest of all, the other a neighbour worth probing.
    """
    return [(2 * nearest_even(x)).astype(np.int64), (2 * nearest_even(x - 0.5) + 1).astype(np.int64)]


def cells(directions: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """The cells of each unit vector as numbers: four in every table."""
    width = directions.shape[1]
    random = np.random.default_rng(width)
    found = []
    for _ in range(tables):
        planes, shift = random.normal(0, scale, (width, 16)), random.random(16)
        weights = random.integers(1, 1 << 62, (2, 8)) | 1
        at = directions @ planes + shift
        first, second = ([(points * weight).sum(axis=1) for points in lattice_points(half)]
                         for half, weight in zip((at[:, :8], at[:, 8:]), weights))
        found += [a ^ b * 0x9E3779B97F4A7C1 for a in first for b in second]
    return np.stack(found, axis=1)


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The directions of vectors in double precision, filled up with zeros, and their widths."""
    widths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(widths), max(widths, default=0)))
    rows[np.arange(rows.shape[1]) < widths[:, None]] = vectors.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), widths


def in_crowds(members: DataFrame, key: str) -> DataFrame:
    """Add ``meeting`` so that any two rows with the same key share at least one of its values.

    A key with up to ``CROWD`` rows is one meeting. A larger one is dealt into parts,
    and each two parts meet, so that no task gets more than two of them at once. ``part`` is a row's
    own part, and ``alone`` says that it meets only itself. Keys with one row go.
    """
    sizes = members.groupBy(F.col(key).alias("of")).count().where("count > 1")
    parts = F.ceil(F.col("count") / CROWD)
    dealt = (members.join(sizes, F.col(key) == F.col("of"))
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return dealt.select(*members.columns, "part", (low == high).alias("alone"),
                        F.xxhash64(key, low, high).alias("meeting"))


def gathered(rows: DataFrame) -> DataFrame:
    """The rows of each meeting behind one another."""
    return rows.repartition("meeting").sortWithinPartitions("meeting", "vec_id")


def whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that never split a meeting, each with the meetings' first rows."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = table["meeting"].to_numpy()
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        if len(begins) > 1:
            yield table.slice(0, begins[-1]).combine_chunks(), begins[:-1]
            table = table.slice(begins[-1])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks(), np.zeros(1, np.int64)


def leader_links(begins: np.ndarray, rows: np.ndarray, widths: np.ndarray,
                 min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (row, other row) that join all close rows in each of the meetings.

    The first row of a meeting that no leader has linked yet leads next and is compared with
    all others, until none is left. Near copies thus cost one comparison each, while
    unrelated vectors are all compared with one another. Where rows follow different
    leaders, these rows are then compared among themselves.
    """
    meeting = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(rows))))
    open_, links = np.ones(len(rows), bool), []
    follows = np.full(len(rows), -1)
    while open_.any():
        waiting = np.flatnonzero(open_)
        leads = waiting[np.append(True, meeting[waiting][1:] != meeting[waiting][:-1])]
        leader = np.full(len(begins), -1)
        leader[meeting[leads]] = leads
        led = np.flatnonzero(leader[meeting] >= 0)
        to = leader[meeting[led]]
        close = np.einsum("ij,ij->i", rows[led], rows[to]) >= min_cosine
        close &= (led != to) & (widths[led] == widths[to])
        links.append((led[close], to[close]))
        new = close & open_[led]
        follows[led[new]] = to[new]
        open_[led[close]] = open_[leads] = False
    followers = np.flatnonzero(follows >= 0)
    starts = np.flatnonzero(np.diff(meeting[followers], prepend=-1))
    for own in np.split(followers, starts[1:]):
        if len(own) and (follows[own] != follows[own[0]]).any():
            links += follower_links(own, rows, widths, min_cosine)
    return tuple(np.concatenate(side) for side in zip(*links))


def follower_links(own: np.ndarray, rows: np.ndarray, widths: np.ndarray,
                   min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all close rows among ``own``, at most one for each row.

    Rows that have just been reached are compared with all that have not. So only pairs
    that other links join already are left out.
    """
    while len(own) > 1:
        reached, own = own[:1], own[1:]
        while len(reached) and len(own):
            close = rows[own] @ rows[reached].T >= min_cosine
            close &= widths[own][:, None] == widths[reached]
            found = close.any(axis=1)
            yield own[found], reached[close[found].argmax(axis=1)]
            reached, own = own[found], own[~found]


def link_counts(begins: np.ndarray, rows: np.ndarray, widths: np.ndarray, copies: np.ndarray,
                part: np.ndarray, alone: np.ndarray, min_cosine: float) -> np.ndarray:
    """How many vectors each row links to within its meeting, copies counted.

    Where two parts meet, only pairs across them count; the rest is counted where each is alone.
    """
    counts = np.zeros(len(rows), np.int64)
    for begin, end in zip(begins, np.append(begins[1:], len(rows))):
        own = slice(begin, end)
        close = (rows[own] @ rows[own].T >= min_cosine) & (widths[own][:, None] == widths[own])
        np.fill_diagonal(close, False)
        if not alone[begin]:
            close &= part[own][:, None] != part[own]
        counts[own] = close @ copies[own]
    return counts


def close_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link if their cosine is at least ``min_cosine``. ``component_id`` is the smallest
    ``vec_id`` within reach, and that vector is kept. The tables are sure to find links well above
    the limit and miss some right at it, unless other links lead there too. Vectors that are null,
    zero, empty or hold nulls or non-finite numbers link with nothing, and so do vectors of different widths.
    Equal vectors are compared once. Repeated rows count as vectors of their own.
    """
    vectors = vectors.select("vec_id", "embedding")
    fit = f"{usable('embedding')} and exists(embedding, x -> x <> 0)"
    distinct = stored(vectors.where(fit).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, widths = unit_rows(batch.column("embedding"))
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                found = cells(rows[own, :width])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(np.repeat(own, found.shape[1]))),
                     pa.array(found.ravel())], ["vec_id", "cell"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_meetings(batches):
            rows, widths = unit_rows(table["embedding"].combine_chunks())
            ids = table["vec_id"].to_numpy()
            a, b = leader_links(begins, rows, widths, min_cosine)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in whole_meetings(batches):
            rows, widths = unit_rows(table["embedding"].combine_chunks())
            found = link_counts(begins, rows, widths, table["copies"].to_numpy(),
                                table["part"].to_numpy(), table["alone"].to_numpy(), min_cosine)
            yield pa.RecordBatch.from_arrays([table["vec_id"].combine_chunks(), pa.array(found)],
                                             ["vec_id", "n"])

    entered = stored(distinct.select("vec_id", "embedding").mapInArrow(enter, "vec_id long, cell long"),
                     "cells")
    met = in_crowds(entered, "cell").join(distinct.select("vec_id", "embedding"), "vec_id")
    links = gathered(met.select("meeting", "vec_id", "embedding")).mapInArrow(link, "a long, b long")
    groups = stored(connected_components(links), "vector-groups")
    grouped = groups.select(F.col("node").alias("vec_id"), "component").join(distinct, "vec_id")
    counts = (gathered(in_crowds(grouped, "component")).mapInArrow(count, "vec_id long, n long")
              .groupBy("vec_id").agg(F.sum("n").alias("n")))
    of_distinct = (distinct.join(groups, F.col("vec_id") == F.col("node"), "left")
                   .join(counts, "vec_id", "left")
                   .select(F.col("embedding").alias("like"),
                           (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "vec_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (vectors.join(of_distinct, F.col("embedding") == F.col("like"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def linked_embeddings(spark, data_dir: str) -> DataFrame:
    """Every embedding's links to near duplicates and the one of its group that is kept."""
    return close_vectors(read_table(spark, data_dir, "embeddings"))
