"""Packing tokenized documents into fixed-length training sequences with little padding.

Documents are cut into whole sequences and one rest. How often each length of
rest occurs is a short table, whatever the size of the corpus, so the sequences
are planned on it: for each one, a subset-sum search over the remaining lengths
finds the set that fills it best, and the set is repeated for as long as its
lengths last. Spark then numbers the pieces of each length and gives them their places.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.tables import read_table, slices, stored

REMEMBERED = 250 << 20  # bytes of words and ids kept in a Python worker, about
ENTRY = 200  # bytes that a remembered word takes beside its text and ids
TOGETHER = 200
MARKS = b".,!?;:"
PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, task long, turn long")


# How tokenizers that work on bytes write each byte as a character: printable ones as themselves,
# the others as those from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - PRINTABLE))}


def as_bytes(text: str) -> str:
    """A text with one character for each of its UTF-8 bytes."""
    return text if text.isascii() and text.isalpha() else text.encode().decode("latin-1").translate(BYTE_NAMES)


class WordIds(dict):
    """The token ids of words as little-endian bytes, remembered from one text to the next.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its words in a row. If it ignores case, or cuts between a letter and a mark after it, words that
    differ only in that are tokenized once. A word of small letters alone goes straight to the tokenizer's
    model if the steps before that would leave it whole. Others are tokenized many at a time, each
    followed by a word of its own that marks its end.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer, self.held = Tokenizer.from_str(tokenizer), 0
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normal is not None and normal.normalize_str("A") == "a"
        self.marks = {mark for mark in (MARKS[i:i + 1] for i in range(len(MARKS)))
                      if cut is not None and len(cut.pre_tokenize_str("a" + mark.decode())) == 2}
        self.leaves_letters = (self.ignores_case and bool(self.marks)
                               and [piece for piece, _ in cut.pre_tokenize_str("aé")] == [as_bytes("aé")])
        end = self.ids_of([b"\0"])[0]
        self.end = int(end[0]) if len(end) == 1 else -1

    def ids_of(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([text.decode() for text in texts],
                                                 add_special_tokens=False)
        return [np.array(ids.ids, "<u4") for ids in found]

    def keep(self, words: list[bytes], ids: list[bytes]) -> None:
        self.update(zip(words, ids))
        self.held += sum(map(len, words)) + sum(map(len, ids)) + ENTRY * len(words)

    def learn(self, words: list[bytes]) -> None:
        """Tokenize different words and remember their ids."""
        if self.leaves_letters:
            model, texts = self.tokenizer.model, [word.decode() for word in words]
            plain = [text.isalpha() and text.islower() and is_normalized("NFC", text) for text in texts]
            self.keep(list(compress(words, plain)),
                      [array("I", [token.id for token in model.tokenize(as_bytes(text))]).tobytes()
                       for text in compress(texts, plain)])
            words = [word for word, done in zip(words, plain) if not done]
        for start in range(0, len(words), TOGETHER):
            group = words[start:start + TOGETHER]
            ids = self.ids_of([b" \0 ".join([*group, b""])])[0]
            ends = (4 * np.flatnonzero(ids == self.end)).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                self.keep(group, [data[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)])
            else:  # a word holds the end itself, or the tokenizer has no single id for it
                self.keep(group, [one.tobytes() for one in self.ids_of(group)])

    def learn_parts(self, words: set[bytes]) -> None:
        """Remember words, each of them from its stem and the mark at its end if it has one."""
        marked = [word for word in words if word[-1:] in self.marks and word[-2:-1].isalpha()]
        parts = {part for word in marked for part in (word[:-1], word[-1:])}
        self.learn(list((words.difference(marked) | parts) - self.keys()))
        self.keep(marked, [self[word[:-1]] + self[word[-1:]] for word in marked])

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        encoded = [(text or "").encode() for text in texts]
        split = [(text.lower() if self.ignores_case else text).split() for text in encoded]
        ids = [list(map(self.get, words)) for words in split]
        new = {word for words, known in zip(split, ids) if None in known
               for word, one in zip(words, known) if one is None}
        self.learn_parts(new)
        return (b"".join([one or self[word] for word, one in zip(words, known)] if None in known else known)
                for words, known in zip(split, ids))


@lru_cache(maxsize=1)
def remembered_words(tokenizer: str) -> WordIds:
    """The words that this Python worker has tokenized so far, in any of its tasks."""
    return WordIds(tokenizer)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of each document: whole sequences, then what remains.

    ``task`` and ``turn`` number the pieces of one length, per task from 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, turns = remembered_words(shared.value), np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in slices(batches):
            of, rows = [], []
            for i, ids in enumerate(words.encode(batch.column("text").to_pylist())):
                ids += end
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    length = len(piece) // 4
                    of.append(i)
                    rows.append((start, length, zlib.crc32(piece), tokens, task, turns[length]))
                    turns[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of, pa.int64())), *map(pa.array, columns)],
                ["doc_id", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, {PIECES}")


def best_filling(counts: dict[int, int], lengths: list[int], capacity: int) -> dict[int, int]:
    """The longest remaining piece and what to put beside it, as length -> how many.

    Bit s of ``sums`` says whether some of the pieces add up to s. The sum that
    leaves the least padding wins, of equal ones the larger. A sequence whose length is a
    power of two needs no padding. ``lengths`` are those in ``counts``, longest first.
    """
    longest = lengths[0]
    room = capacity - longest
    sums, steps, mask = 1, [], (1 << room + 1) - 1
    for length in lengths:
        if sums >> room & 1:
            break
        left = min(counts[length] - (length == longest), room // length)
        share = 1
        while left > 0:
            share = min(share, left)
            steps.append((length, share, sums))
            sums |= sums << length * share & mask
            left -= share
            share *= 2
    powers = [2 ** k - longest for k in range(capacity.bit_length()) if 2 ** k >= longest]
    full = [room] + [extra for extra in reversed(powers) if extra <= room]
    extra = next((s for s in full if sums >> s & 1), sums.bit_length() - 1)
    filling = {longest: 1}
    for length, share, before in reversed(steps):
        if not before >> extra & 1:
            filling[length] = filling.get(length, 0) + share
            extra -= length * share
    return filling


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows sorted by length and first number.

    A row (length, first, sequence, times, offset) says that pieces of the length
    from number ``first`` on fill sequences from ``sequence`` on, ``times`` in each, from
    ``offset`` on.
    """
    counts, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    lengths = sorted(counts, reverse=True)
    while lengths:
        filling = best_filling(counts, lengths, capacity)
        repeats = min(counts[length] // times for length, times in filling.items())
        offset = 0
        for length, times in filling.items():
            rows.append((length, used[length], sequence, times, offset))
            offset += length * times
            used[length] += times * repeats
            counts[length] -= times * repeats
        sequence += repeats
        lengths = [length for length in lengths if counts[length]]
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096,
                   end_id: int = 2) -> DataFrame:
    """Say which sequence, and where in it, each piece of each document goes to.

    ``tokenizer`` is the JSON text of a tokenizer. A document's ids are those of
    its text and then ``end_id``, so a null or empty text is one id long. Each id is in
    exactly one piece: ``start`` and ``length`` say which, ``ids_crc32`` is the
    checksum of its ids. Sequences hold at most ``capacity`` ids without gaps. Repeated rows
    are packed as often as they occur. Other columns are ignored.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    tally = stored(pieces.groupBy("length", "task").count(), "tally")
    counts = {row["length"]: row["n"]
              for row in tally.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))
    earlier = (Window.partitionBy("length").orderBy("task")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = tally.select("length", "task",
                          F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("before") + F.col("turn")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            # Rows are sorted, so a piece's row is the last one that isn't beyond it.
            row = np.searchsorted((rows[:, 0] << 40) + rows[:, 1], (length << 40) + number, "right") - 1
            _, first, sequence, times, offset = rows[row].T
            ahead = number - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + ahead // times),
                 pa.array(offset + ahead % times * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"doc_id {id_type}, start long, length long, ids_crc32 long, "
                                      "doc_tokens long, sequence_id long, offset long")


def tokenizer_text(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file's text; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_text())
