"""Finding stretches of text that repeat the same words again and again.

A run is a stretch of consecutive words that repeats with a period, at least four times over,
and can't be made longer. A run with period q holds a block of 2^k words, q <= 2^k < 2q, that starts
at a multiple of 2^k. In the run the block comes again at distance q, on one side at least, and
never nearer. So it is enough to ask for each such block where it occurs next to itself: the
block is an interval of the suffix array, and a wavelet tree over that array tells which place
in the interval comes right before or after another one. Blocks rarely recur so close, so few
periods are left to try.

Many texts are searched at once, each closed by a word of its own, so that no match leaves a text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import slices

REPEATS = 4  # the search finds runs that hold their period at least this often
SHORTEST = 6
TOGETHER = 400_000  # words searched at once, or one longer text


class SuffixArray:
    """The places of a sequence sorted by the words that follow them.

    ``intervals[k]`` are the first and last + 1 place in ``order`` of the block of 2^k words that
    starts at each place. Each round doubles the words compared and sorts only what is still tied.
    """

    def __init__(self, words: np.ndarray, longest: int):
        size = len(words)
        self.order = np.argsort(words, kind="stable")
        rank = np.empty(size, np.int64)
        tied, width = self._regroup(rank, self.order, np.arange(size), words[self.order]), 1
        self.intervals = [self._interval(rank)]
        while 2 * width <= longest:
            after = np.where(tied + width < size, rank[np.minimum(tied + width, size - 1)], -1)
            key = rank[tied] * (size + 1) + after + 1
            turn = np.argsort(key, kind="stable")
            tied, key = tied[turn], key[turn]
            group = rank[tied]
            first = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, np.arange(len(group)), 0))
            place = group + np.arange(len(group)) - first
            self.order[place] = tied
            tied, width = self._regroup(rank, tied, place, key), 2 * width
            self.intervals.append(self._interval(rank))

    @staticmethod
    def _regroup(rank: np.ndarray, sorted_places: np.ndarray, place: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Rank equal keys by where their group starts; return the places that are still tied."""
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        rank[sorted_places] = np.repeat(place[starts], np.diff(starts, append=len(key)))
        return sorted_places[~new | ~np.append(new[1:], True)]

    @staticmethod
    def _interval(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rank.copy(), rank + np.bincount(rank, minlength=len(rank))[rank]


class WaveletTree:
    """Counts and picks values by size in any interval of a sequence, bit by bit from the highest."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(len(values)).bit_length() - 1, -1, -1):
            ones = values >> bit & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values in [start, end) are less than ``value``."""
        found, at = np.zeros(len(start), np.int64), np.arange(len(start))
        for bit, zeros in self.levels:
            left, right = zeros[start], zeros[end]
            one = value >> bit & 1 == 1
            found[at[one]] += (right - left)[one]
            start = np.where(one, zeros[-1] + start - left, left)
            end = np.where(one, zeros[-1] + end - right, right)
            going = start < end
            if not going.all():
                start, end, value, at = start[going], end[going], value[going], at[going]
        return found

    def smallest(self, start: np.ndarray, end: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """The value in [start, end) that ``skip`` others come before in size."""
        value = np.zeros(len(start), np.int64)
        for bit, zeros in self.levels:
            left, right = zeros[start], zeros[end]
            one = skip >= right - left
            value |= one.astype(np.int64) << bit
            skip = np.where(one, skip - (right - left), skip)
            start = np.where(one, zeros[-1] + start - left, left)
            end = np.where(one, zeros[-1] + end - right, right)
        return value


def close_recurrences(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places from which the words repeat for a while, with the distance to the repetition.

    For each block of 2^k words, its nearest occurrences within 2^k words before and after it.
    """
    array = SuffixArray(words, max(2, longest // 2))
    tree = WaveletTree(array.order)
    for k, (starts, ends) in enumerate(array.intervals):
        if k == 0:
            continue  # periods 1 and 2 show in blocks of two words
        block = np.arange(0, len(words), 2 ** k)
        block = block[ends[block] - starts[block] > 1]
        start, end = starts[block], ends[block]
        rank = tree.below(start, end, block)
        before = tree.below(start, end, np.maximum(block - 2 ** k, 0)) < rank
        places = tree.smallest(start[before], end[before], rank[before] - 1)
        yield places, block[before] - places
        after = tree.below(start, end, np.minimum(block + 2 ** k + 1, len(words))) > rank + 1
        places = tree.smallest(start[after], end[after], rank[after] + 1)
        yield block[after], places - block[after]


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period), sorted by start and period.

    A text is an array of word numbers, not negative.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
    words = np.concatenate([part for i, text in enumerate(texts) for part in (text, [-1 - i])])
    places, periods = (np.concatenate(parts) for parts in
                       zip(*close_recurrences(words.astype(np.int64), int(lengths.max()))))
    found = [set() for _ in texts]
    text = np.searchsorted(bounds, places, "right") - 1
    by_period = np.lexsort((places, periods, text))
    text, places, periods = text[by_period], places[by_period], periods[by_period]
    changes = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(periods, prepend=0))
    for first, last in zip(changes, np.append(changes[1:], len(text))):
        own, period = texts[text[first]], int(periods[first])
        breaks = np.concatenate([[-1], np.flatnonzero(own[:-period] != own[period:]), [len(own) - period]])
        gap = np.unique(np.searchsorted(breaks, places[first:last] - bounds[text[first]]))
        for start, end in zip(breaks[gap - 1] + 1, breaks[gap] + period):
            if end - start >= max(SHORTEST, REPEATS * period):
                found[text[first]].add((int(start), int(end - start), period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def in_portions(texts: Iterable[list[bytes]], words: int = TOGETHER) -> Iterator[list[list[bytes]]]:
    """The texts in groups of at most so many words, or of one longer text."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > words:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without the words that any run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(words if not runs else [words[i] for i in np.flatnonzero(keep)])


def find_runs(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, its ``runs`` and its text with every run ``collapsed`` to one period.

    Words are what white space separates. A run is (start, length, period) in words; its period
    is its smallest, and it is at least six words and four periods long. Null, empty and blank texts have
    no run and collapse to an empty text. Repeated rows are each searched. Other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in slices(batches):
            texts = ((text.as_py() or "").encode().split() for text in batch.column("text"))
            rows = []
            for group in in_portions(texts):
                number = defaultdict(count().__next__)
                numbered = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in group]
                rows += [(runs, collapsed(words, runs)) for words, runs in zip(group, runs_of(numbered))]
            runs, texts = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([[dict(zip(("start", "length", "period"), one)) for one in found] for found in runs],
                          pa.list_(run)),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(
        run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n")))
    top = find_runs(docs).withColumn("top", longest)
    length, start, period = (F.col("top")[name] for name in ("length", "start", "period"))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"),
        (-period).alias("period"), F.floor(1000 * length / -period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
