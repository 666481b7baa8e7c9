"""Scoring texts with an n-gram language model learnt from the corpus itself.

The model is a weighted backoff automaton. Its states are the n-grams seen in training. Reading a
word follows the arc of the longest n-gram that it completes. Where there is none, the failure arc
leads to the next shorter state, at a price. A text's score adds up the arcs' log-probabilities
in one pass from left to right.

The automaton grows with the corpus, so no task holds all of it. Texts travel in packets of a few
megabytes. Each packet names the n-grams that it holds, tasks that each own a range of n-grams
count them over all packets, and each packet gets the counts back that its own part of
the automaton is built from. Counts return in the order in which the n-grams were sent, so
only the way there carries their names.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, slices, stored

ORDER = 2
# Weight of the shorter state against what was seen after a state, in words.
SHORTER = 200.0
PACKET = 4 << 20  # bytes of text
NGRAMS_TOGETHER = 1 << 22  # n-grams that one task counts at a time, about
START, END = 1, 3  # stand for the words around a text
ID = "_id"


class WordKeys(dict):
    """64-bit keys of words, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = key = max(4, xxhash.xxh64_intdigest(word))
        return key


def ngram_keys(texts: list[bytes], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-gram that ends at each place, one array for each length, and which places are scored.

    A text is ``order - 1`` starts (at least one), its words and an end; only words and ends are scored. The
    lowest bit of a key tells single words from longer n-grams.
    """
    words, edge = WordKeys(), [START] * max(1, order - 1)
    flat: list[int] = []
    for text in texts:
        flat += edge
        flat += map(words.__getitem__, text.lower().split())
        flat.append(END)
    single = np.array(flat, np.uint64)
    keys = [single]
    for _ in range(1, order):
        longer = keys[-1]
        mixed = np.roll(longer, 1) * np.uint64(0x9E3779B97F4A7C15) + single
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        keys.append(mixed ^ mixed >> np.uint64(32))
    return ([keys[0] | np.uint64(1), *(key & ~np.uint64(1) for key in keys[1:])], single != START)


def packed_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """All texts in packets: ids and lengths in order, and the texts themselves, one after the other."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0

        def packet() -> pa.RecordBatch:
            ids, learnt, texts = zip(*rows)
            sizes = struct.pack(f"<{len(texts)}q", *map(len, texts))
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids], pa.list_(id_type)), pa.array([learnt], pa.list_(pa.bool_())),
                 pa.array([sizes]), pa.array([pa.compress(b"".join(texts), "zstd", asbytes=True)])],
                ["packet", "ids", "learn", "sizes", "texts"])

        for batch in slices(batches):
            id_type = batch.schema.field(ID).type
            for row in zip(*(batch.column(name).to_pylist() for name in (ID, "learn", "text"))):
                text = (row[2] or "").encode()
                rows.append((row[0], row[1], text))
                size += len(text)
                if size >= PACKET:
                    yield packet()
                    number, rows, size = number + 1, [], 0
        if rows:
            yield packet()

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.col("doc_id").alias(ID), F.coalesce(learn, F.lit(False)).alias("learn"), "text").mapInArrow(
        pack, f"packet long, ids array<{ids}>, learn array<boolean>, sizes binary, texts binary")


def texts_of(packet: dict) -> list[bytes]:
    sizes = np.frombuffer(packet["sizes"], "<i8")
    ends = np.cumsum(sizes)
    texts = pa.decompress(packet["texts"], int(ends[-1]), "zstd", asbytes=True) if ends[-1] else b""
    return [texts[end - size:end] for size, end in zip(sizes.tolist(), ends.tolist())]


class Packet:
    """The n-grams of a packet's texts: all different ones sorted, and those that end at each place."""

    def __init__(self, row: dict, order: int):
        by_length, self.scored = ngram_keys(texts_of(row), order)
        self.names, places = np.unique(np.concatenate(by_length), return_inverse=True)
        self.ending = places.reshape(order, -1)
        self.learn = np.array(row["learn"], bool)

    def counts(self) -> np.ndarray:
        """How often each n-gram occurs in the texts to learn from.

        Of the starts before a text only the last counts, so a state counts as often as a word follows it.
        """
        text = np.cumsum(self.scored & ~np.roll(self.scored, 1)) - 1
        before = np.roll(self.scored, -1) & ~self.scored
        text[before] += 1
        counted = (self.scored | before) & self.learn[text]
        return np.bincount(self.ending[:, counted].ravel(), minlength=len(self.names))


def small(numbers: np.ndarray) -> tuple[str, bytes]:
    """Counts in the fewest bytes that hold the largest, with the name of that type."""
    kind = np.min_scalar_type(int(numbers.max())).str
    return kind, numbers.astype(kind).tobytes()


def count_ngrams(packets: DataFrame, order: int, owners: int) -> DataFrame:
    """For each packet and owner, the counts over the whole corpus of the packet's n-grams.

    An owner has a range of the keys. ``words`` and ``tokens`` add up to the different words
    seen in training and to how many there were.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                packet = Packet(row, order)
                counts = packet.counts()
                owner = (packet.names >> np.uint64(40)) * np.uint64(owners) >> np.uint64(24)
                firsts = np.flatnonzero(np.diff(owner.astype(np.int64), prepend=-1))
                parts = list(zip(firsts, np.append(firsts[1:], len(owner))))
                kinds, held = zip(*(small(counts[a:b]) for a, b in parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner[firsts].astype(np.int64)), pa.array([row["packet"]] * len(parts)),
                     pa.array([packet.names[a:b].tobytes() for a, b in parts]), pa.array(kinds), pa.array(held)],
                    ["owner", "packet", "names", "kind", "counts"])

    def add(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        names, at = np.unique(np.concatenate([np.frombuffer(row["names"], "<u8") for row in rows]),
                              return_inverse=True)
        total = np.bincount(at, np.concatenate([np.frombuffer(row["counts"], row["kind"]) for row in rows]))
        total = total.astype(np.int64)
        words = total[(names & np.uint64(1) == 1) & (names != START | 1)]
        ends = np.cumsum([len(row["names"]) // 8 for row in rows])
        kinds, counts = zip(*(small(part) for part in np.split(total[at], ends[:-1])))
        once = [1] + [0] * (len(rows) - 1)
        return pa.table({"packet": table["packet"], "owner": table["owner"], "kind": kinds, "counts": counts,
                         "words": pa.array(np.multiply(once, np.count_nonzero(words))),
                         "tokens": pa.array(np.multiply(once, words.sum()))})

    return (packets.select("packet", "learn", "sizes", "texts")
            .mapInArrow(name, "owner long, packet long, names binary, kind string, counts binary")
            .groupBy("owner").applyInArrow(
                add, "packet long, owner long, kind string, counts binary, words long, tokens long"))


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, shorter: float = SHORTER) -> DataFrame:
    """Score every row's text with a model learnt from the rows where ``learn`` holds.

    Letters A to Z count as lower case, words are what white space separates, and each text ends with
    one more token. For each row: ``doc_id``, ``learnt`` (whether it was learnt from), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (all tokens learnt from), ``base_score`` (the log10
    probability with each word on its own, one added to every count) and ``score`` (that of the model).
    A state's arcs share its probability with the shorter state, which weighs as much as ``shorter`` words.
    A null text is empty and scores its end. Repeated rows each count. Other columns are ignored.
    """
    packets = stored(packed_texts(docs, learn), "packets")
    # Texts hold about six bytes a word, so a packet has at most this many n-grams.
    owners = 1 + packets.count() * order * PACKET // 6 // NGRAMS_TOGETHER
    counted = stored(count_ngrams(packets, order, owners), "ngrams")
    words, tokens = (total or 0 for total in counted.agg(F.sum("words"), F.sum("tokens")).first())

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        packet = Packet(row, order)
        answers = sorted(right.to_pylist(), key=lambda answer: answer["owner"])
        counts = np.concatenate([np.frombuffer(answer["counts"], answer["kind"]).astype(np.float64)
                                 for answer in answers])[packet.ending]
        known = counts[0]
        base = likely = (known + 1) / (tokens + words + 1)
        for length in range(1, order):
            followed = np.roll(counts[length - 1], 1)  # how often the state before each place was left
            failure = shorter / (followed + shorter)
            likely = counts[length] / (followed + shorter) + failure * likely
        first = np.flatnonzero(packet.scored & ~np.roll(packet.scored, 1))
        first = np.cumsum(packet.scored)[first] - 1
        each = [np.ones(len(known), np.int64), (known > 0).astype(np.int64), np.log10(base), np.log10(likely)]
        n_tokens, n_known, base, total = (np.add.reduceat(values[packet.scored], first) for values in each)
        return pa.table({"doc_id": pa.array(row["ids"], left.schema.field("ids").type.value_type),
                         "learnt": packet.learn, "n_tokens": n_tokens, "n_known": n_known,
                         "train_tokens": np.full(len(first), tokens), "base_score": base, "score": total})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (packets.groupBy("packet").cogroup(counted.groupBy("packet")).applyInArrow(
        score, f"doc_id {id_type}, learnt boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double"))


def scored_documents(spark, data_dir: str) -> DataFrame:
    """Every document's score; one in seven, chosen by a checksum of the id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
