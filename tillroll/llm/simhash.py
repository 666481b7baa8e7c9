"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is mapped to a point: how many bits are set in each of its 32
segments of two bits. Two fingerprints differ in at least as many bits as their
points are apart in Manhattan distance. So each point enters its own cell of the
grid and the cells around it, and only fingerprints that meet another one in
some cell can have a partner. Those are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import read_table, slices, stored

SEGMENTS = 32


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles: each bit is set if most shingle hashes have it set.

    Words are cut at ASCII white space and A-Z lower-cased. A text with fewer words
    than a shingle is one shingle; one without words, or null, has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), map(b" ".join, zip(*runs))),
                         np.uint64, len(runs[-1]))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        block = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Each row's ``doc_id`` and ``fingerprint``, a long that holds the 64 bits."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {id_type}, fingerprint long")


def signed(bits: int) -> Column:
    """64 bits as the long that Spark stores them in."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def point_of(bits: Column) -> Column:
    """The bit counts of all 32 two-bit segments, packed into the segments themselves."""
    low, high = signed(0x5555555555555555), F.shiftrightunsigned(bits, 1)
    return bits.bitwiseXOR(high).bitwiseAND(low).bitwiseOR(
        F.shiftleft(bits.bitwiseAND(high).bitwiseAND(low), 1))


def cells_near(point: Column) -> Column:
    """The cells at most one step from a point: its own, and one up or down in each segment.

    Counts run from 0 to 2. Flipping a segment's lower bit steps between 0 and 1,
    flipping both bits between 1 and 2.
    """
    cells = [point]
    for i in range(0, 2 * SEGMENTS, 2):
        count = F.shiftrightunsigned(point, i).bitwiseAND(F.lit(3))
        cells += [F.when(count < 2, point.bitwiseXOR(signed(1 << i))),
                  F.when(count > 0, point.bitwiseXOR(signed(3 << i)))]
    return F.array_compact(F.array(*cells))


def one_bit_away(bits: Column) -> Column:
    """The value itself and the 64 values that differ from it in one bit."""
    return F.array(bits, *[bits.bitwiseXOR(signed(1 << i)) for i in range(64)])


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values at most ``max_bits`` apart.

    ``max_bits`` is 0 or 2. Two values are 2 or fewer bits apart exactly if there is a value
    at most one bit from either, and their points then are at most one step from that value's
    point. The first step keeps those fingerprints that share a cell. The second
    links each of them to the smallest fingerprint beside every value next to it and
    checks the distance. So a crowd of near copies costs rows in proportion to its
    size, not one for each of its pairs, and yet no link between components is lost.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if max_bits == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    cells = prints.select("fingerprint", F.explode(cells_near(point_of(F.col("fingerprint"))))
                          .alias("cell"))
    shared = (cells.groupBy("cell").agg(F.min("fingerprint").alias("low"),
                                        F.max("fingerprint").alias("high"))
              .where("low < high").select("cell"))
    met = stored(cells.join(shared, "cell", "left_semi").select("fingerprint").distinct(), "met")
    beside = met.select("fingerprint", F.explode(one_bit_away(F.col("fingerprint"))).alias("between"))
    least = beside.groupBy("between").agg(F.min("fingerprint").alias("b"),
                                          F.max("fingerprint").alias("last")).where("b < last")
    return (beside.join(least, "between")
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))).between(1, max_bits))
            .select(F.col("fingerprint").alias("a"), "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links between
    fingerprints at most ``max_bits`` apart, the document's own included. Documents
    with equal fingerprints are taken as one until the end. Texts without words share
    the fingerprint 0 and are linked like any others. Repeated rows each have a result.
    """
    prints = stored(with_fingerprints(docs, shingle), "prints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = placed.join(least, "component").select(F.col("fingerprint").alias("of"), "component_id")
    return (prints.join(ids, F.col("fingerprint") == F.col("of"))
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates, columns unchanged.

    Of repeated rows with that id, all stay together. A document without an id stays. The ids that
    go are as many as the data has copies, so the join is planned as a merge at every size.
    """
    found = near_duplicates(docs, shingle, max_bits)
    gone = stored(found.where("doc_id <> component_id").select("doc_id").distinct(), "gone")
    return docs.join(gone.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and its group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
