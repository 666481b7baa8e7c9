"""Counting the tokens that a unigram tokenizer would make of a text, without making them.

An Aho-Corasick automaton lists the vocabulary's pieces at every place of a text,
and dynamic programming carries the best score and its number of pieces along. Ties
are settled as tokenizers do: of equally good ways to reach a place, the one whose
last piece starts first stays.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.tables import read_table, slices

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 1_000_000


class UnigramCounter(dict):
    """Numbers of tokens by stretch of text, worked out when first asked for.

    ``pieces`` maps each piece of the vocabulary to its score. A character that no piece
    covers costs the lowest score less a penalty and counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # Where no piece can cross, a text falls apart into stretches that are counted one by
        # one: before a space, and around line ends and tabs that no piece holds.
        apart = "".join(char for char in "\n\t" if not any(char in piece for piece in pieces))
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        ends = f"[{apart}]|" if apart else ""
        self.stretch = re.compile("(?s).+" if crossing else
                                  f"{ends}{SPACE}*[^{SPACE}{apart}]+|{SPACE}+")

    def __missing__(self, text: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        search = self.search if self.single.issuperset(text) else self.search_unknown
        self[text] = tokens = search(text)
        return tokens

    def search(self, text: str) -> int:
        """The number of tokens of a text whose characters are all pieces themselves."""
        score, count = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        for last, (length, value) in self.automaton.iter(text):  # by end, then longest first
            end = last + 1
            reached = score[end - length] + value
            if reached > score[end]:
                score[end], count[end] = reached, count[end - length] + 1
        return count[-1]

    def search_unknown(self, text: str) -> int:
        """The same for any text: where no piece is a character, the unknown comes last."""
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(text) + 1)]
        for last, piece in self.automaton.iter(text):
            ending[last + 1].append(piece)
        score, count = [0.0], [0]
        for end, char in enumerate(text, 1):
            ways = [(score[end - length] + value, count[end - length] + 1)
                    for length, value in ending[end]]
            if char not in self.single:
                size = len(char.encode("utf-8", "surrogatepass"))
                ways.append((score[-1] + self.unknown, count[-1] + size))
            best = max(ways, key=lambda way: way[0])  # the first of equals
            score.append(best[0])
            count.append(best[1])
        return count[-1]

    def count(self, text: str | None) -> int:
        """The number of tokens of a text; 0 if it is null or empty."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.stretch.findall(SPACE + text.replace(" ", SPACE))))


def ranked_pieces(path: str) -> dict[str, float]:
    """The ordinary pieces of a sentencepiece file, scored as unigrams by their rank.

    Files for byte-pair merging hold ranks, not probabilities. By Zipf's law the piece of
    rank r has a share in proportion to 1/r. Scores are rounded to 2**-10, so that sums
    are exact and ties don't hang on the order of additions.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                      or model.is_unused(i))]
    total = math.log(math.fsum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -round((math.log(rank) + total) * 1024) / 1024
            for rank, piece in enumerate(pieces, 1)}


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Each row's ``doc_id`` and ``n_tokens``, the tokens of its whole text.

    Null and empty texts have none. Repeated rows are each counted. Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(shared.value)
        for batch in slices(batches):
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_tokens long")


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Every document's number of tokens under a 32,000-piece vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), ranked_pieces(path))
