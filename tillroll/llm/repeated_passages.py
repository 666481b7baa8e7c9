"""Removing passages of 50 or more words that an earlier document already has.

Texts are recompressed: in rounds, runs of one word and then pairs of neighbouring
symbols get names. A name is a hash of what it stands for, so all tasks give the same
names without asking each other, and equal passages get equal symbols except near
their ends. Symbols that several documents share point to the places where long
repeats can be. Only there are the 50-word windows themselves compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, slices, stored

WINDOW = 50
ROUNDS = 7
MARKS = 1 << 28
FAR = 1 << 40


def mixed(a: np.ndarray, b) -> np.ndarray:
    """One 64-bit hash from two numbers, element by element."""
    h = a * np.uint64(0x9E3779B97F4A7C15) ^ (b + np.uint64(0xD1B54A32D192ED03))
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ h >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of a batch of texts in one row: two independent hashes and each one's text number."""

    def __init__(self, texts: pa.Array):
        split = [(text.as_py() or "").encode().split() for text in texts]
        self.lengths = np.array([len(words) for words in split], np.int64)
        self.text = np.repeat(np.arange(len(split)), self.lengths)
        digests = b"".join([xxhash.xxh3_128_digest(word) for words in split for word in words])
        self.hashes, self.others = np.frombuffer(digests, ">u8").reshape(-1, 2).astype(np.uint64).T.copy()
        self.begins = np.cumsum(self.lengths) - self.lengths

    def window_starts(self, size: int) -> np.ndarray:
        """Whether a window of so many words of one text begins at each word."""
        left = (self.begins + self.lengths)[self.text] - np.arange(len(self.text))
        return left >= size

    def window_names(self, hashes: np.ndarray, size: int, base: int) -> np.ndarray:
        """A hash of the window that begins at each word, from running sums of its words' hashes."""
        count = len(self.text)
        up = np.cumprod(np.full(count, base, np.uint64))
        down = np.cumprod(np.full(count, pow(base, -1, 1 << 64), np.uint64))
        sums = np.append(np.uint64(0), np.cumsum(mixed(hashes, np.uint64(base)) * up))
        ends = np.minimum(np.arange(count) + size, count)
        return mixed((sums[ends] - sums[:-1]) * down, np.uint64(size))


def symbols(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols after some rounds: their names and the words that they hang on.

    A symbol hangs on the words from ``low`` up to ``high``: wherever these occur again,
    so does the symbol. Beside a text's beginning or end it hangs on words far outside.
    """
    hashes, text = words.hashes, words.text
    if not len(text):
        return hashes, text, text
    changes = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))
    begin = np.flatnonzero(changes)
    end = np.append(begin[1:], len(text))
    text = text[begin]
    name = np.where(end - begin > 1, mixed(hashes[begin], (end - begin).astype(np.uint64)),
                    hashes[begin])
    joined = text[1:] == text[:-1]  # to the symbol before
    low = np.where(np.append(False, joined), begin - 1, -FAR)
    high = np.where(np.append(joined, False), end + 1, FAR)
    for turn in range(rounds):
        # A symbol's own hash says whether it may open or close a pair this time.
        opens = mixed(name, np.uint64(turn)) >> np.uint64(63) == 1
        has_left, has_right = np.append(False, joined), np.append(joined, False)
        here = np.arange(len(name))
        beside = np.where(opens, np.minimum(here + 1, len(name) - 1), np.maximum(here - 1, 0))
        pair = opens & has_right & ~opens[beside]
        low, high = np.minimum(low, low[beside]), np.maximum(high, high[beside])
        low = np.where(~opens & ~has_left, -FAR, low)
        high = np.where(opens & ~has_right, FAR, high)
        name = np.where(pair, mixed(name, name[beside]), name)
        kept = ~np.append(False, pair[:-1])
        name, text, low, high = name[kept], text[kept], low[kept], high[kept]
        joined = text[1:] == text[:-1]
    return name, low, high


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of so many places lie in one of the ranges, ends excluded."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


class Passages:
    """The windows of a batch of texts and the names by which repeats of them are found."""

    def __init__(self, texts: pa.Array, window: int):
        self.words, self.window = Words(texts), window
        self.size = len(self.words.text)
        self.valid = self.words.window_starts(window)
        name, low, high = symbols(self.words)
        inner = high - low <= window
        self.name, self.low, self.high = name[inner], low[inner], high[inner]
        # A window without any symbol of its own is named itself. Equal windows agree on that.
        self.bare = np.flatnonzero(self.valid & ~self.around(np.ones(len(self.name), bool)))
        self.names = self.words.window_names(self.words.hashes, window, 0x2545F4914F6CDD1D)
        self.bare_names = self.names[self.bare]

    def around(self, chosen: np.ndarray) -> np.ndarray:
        """The windows that hold a chosen symbol and all that it hangs on."""
        first = np.maximum(self.high[chosen] - self.window, 0)
        return covered(first, self.low[chosen] + 1, self.size)

    def suspects(self, marks: np.ndarray) -> np.ndarray:
        """The windows whose symbols, or whose own names, are all marked as shared."""
        found = self.valid & ~self.around(~marked(marks, self.name))
        found[self.bare[~marked(marks, self.bare_names)]] = False
        return np.flatnonzero(found)


def marked(marks: np.ndarray, names: np.ndarray) -> np.ndarray:
    place = names % np.uint64(len(marks) * 64)
    return marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def shared_marks(docs: DataFrame, window: int) -> np.ndarray:
    """A bitmap of fixed size with a mark for each name that two or more documents share.

    Names can fall on one mark by chance. That only has more windows compared.
    """
    def name_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Passages(batch.column("text"), window)
            names = np.append(found.name, found.bare_names).view(np.int64)
            text = found.words.text[np.append(found.low, found.bare)]
            pairs = np.unique(np.rec.fromarrays([names, text]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(pairs.f0)), batch.column("doc_id").take(pa.array(pairs.f1))],
                ["name", "doc_id"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = (docs.mapInArrow(name_all, f"name long, doc_id {id_type}").groupBy("name")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"))
    # The name as an unsigned number, modulo a power of two.
    place = F.col("name").bitwiseAND(F.lit(MARKS - 1))
    rows = (shared.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, int(name & 63))")
                          .alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    marks = np.zeros(MARKS // 64, np.uint64)
    marks[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return marks


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document and ``text_key``, the windows that a document with a smaller id has too.

    ``starts`` lists where they begin. Windows are compared by two 64-bit names, made from
    independent hashes of their words. Of equal windows in one batch of texts, only those
    in the batch's first document still have to meet the others, so that a passage
    that very many documents share doesn't gather in one place.
    """
    marks = docs.sparkSession.sparkContext.broadcast(shared_marks(docs, window))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Passages(batch.column("text"), window)
            at = found.suspects(marks.value)
            name = found.names[at]
            other = found.words.window_names(found.words.others, window, 0x5851F42D4C957F2D)[at]
            text = found.words.text[at]
            ids = pc.rank(batch.column("doc_id"), tiebreaker="dense").to_numpy()
            order = np.lexsort((ids[text], other, name))
            name, other, text, at = name[order], other[order], text[order], at[order]
            new = np.append(True, (name[1:] != name[:-1]) | (other[1:] != other[:-1]))[:len(name)]
            first = ids[text][np.flatnonzero(new)][np.cumsum(new) - 1] if len(name) else ids[:0]
            sure = ids[text] > first
            # Settled windows go wherever their own place sends them.
            name = np.where(sure, mixed(name, at.astype(np.uint64)), name)
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), pa.array(other.view(np.int64)),
                 batch.column("doc_id").take(pa.array(text)), batch.column("text_key").take(pa.array(text)), pa.array((at - found.words.begins[text])
                                                                      .astype(np.int32)),
                 pa.array(sure)], ["name", "other", "doc_id", "text_key", "start", "sure"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    windows = docs.mapInArrow(
        compare, f"name long, other long, doc_id {id_type}, text_key long, start int, sure boolean")
    first = F.min("doc_id").over(Window.partitionBy("name", "other"))
    return (windows.withColumn("first", first).where("sure or first < doc_id")
            .groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts")))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words.

    A word goes if it lies in a run of ``window`` words that also begins somewhere in a document
    with a smaller ``doc_id``, judged on the texts as they came. Words are cut at ASCII
    white space and joined by one space. Null and empty texts have no words. A document
    without an id loses nothing and takes nothing from others. Rows that repeat an id
    are parts of one document, which take nothing from each other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = stored(repeated_windows(docs.where("doc_id is not null"), window), "repeats")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = (text or "").encode().split()
                kept = words
                if starts.is_valid:
                    begin = starts.values.to_numpy()
                    gone = covered(begin, begin + window, len(words))
                    kept = [word for word, out in zip(words, gone.tolist()) if not out]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            counts, removed, texts = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(found, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts").mapInArrow(
        keep, f"doc_id {id_type}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """How many words of each document an earlier one has, and a digest of the others."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
