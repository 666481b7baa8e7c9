"""Finding secrets in texts with regular expressions behind a trigram index.

A rule's regex is turned into a Boolean query over the trigrams that every
match must contain. Each batch of texts gets an inverted index from those
trigrams to its texts. Intersecting and uniting the postings leaves the
candidates, and only they are searched with the regex. A rule without mandatory
trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its regex and how long the given group must be at least."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 12, group=2, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 24),
    Rule("chat", r"xox[abpr]-[A-Za-z0-9-]+", 16),
    # Only where a token can begin: in a long unbroken run, every eyJ would search on to its end.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_query(items) -> list:
    """What every match of a parsed regex contains, in lower case.

    The terms of the list all hold. A term is a trigram, or a list of
    alternatives that are such lists again. An empty list demands nothing.
    """
    terms, run = [], ""

    def end_run():
        nonlocal run
        terms.extend(run[i:i + 3] for i in range(len(run) - 2))
        run = ""

    for kind, value in items:
        if kind is op.LITERAL and value < 128:
            run += chr(value).lower()
            continue
        end_run()
        if kind is op.SUBPATTERN:
            terms += trigram_query(value[-1])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            terms += trigram_query(value[2])
        elif kind is op.BRANCH:
            branches = [trigram_query(branch) for branch in value[1]]
            if all(branches):
                terms.append(branches)
    end_run()
    return terms


def trigrams_in(query: list) -> set[str]:
    return set().union(*[{term} if isinstance(term, str) else trigrams_in(term) for term in query])


class TrigramIndex:
    """Postings of one batch of texts: for each trigram of some queries, the texts that hold it.

    One pass over the texts' UTF-8 bytes, in blocks, makes all postings. A small table of the
    trigrams' lower bits sorts out most places, and those left are compared in full.
    """

    BLOCK = 1 << 20
    LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint32)

    def __init__(self, texts: pa.Array, queries: list[list]):
        self.size = len(texts)
        self.trigrams = sorted(set().union(*map(trigrams_in, queries)))
        wanted = np.array([int.from_bytes(t.encode(), "big") for t in self.trigrams], np.uint32)
        self.postings = np.zeros((len(wanted), self.size), bool)
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        if not self.size or not len(wanted) or data is None:
            return
        # A slice shares the buffers of the whole column, so its texts begin anywhere in them.
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + self.size + 1]
        data, ends = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds[1:] - bounds[0]
        rough = np.zeros(1 << 15, bool)
        rough[self.low_bits(*(wanted >> shift & 255 for shift in (16, 8, 0)))] = True
        for start in range(0, len(data) - 2, self.BLOCK):
            block = data[start:start + self.BLOCK + 2]
            at = np.flatnonzero(rough[self.low_bits(block[:-2], block[1:-1], block[2:])])
            full = self.LOWER[block[at]] << 16 | self.LOWER[block[at + 1]] << 8 | self.LOWER[block[at + 2]]
            number = np.minimum(np.searchsorted(wanted, full), len(wanted) - 1)
            text = np.searchsorted(ends, at + start, "right")
            held = (wanted[number] == full) & (at + start + 3 <= ends[text])
            self.postings[number[held], text[held]] = True

    @staticmethod
    def low_bits(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Five bits of each byte as one number, the same for letters in either case."""
        return ((first & 31).astype(np.uint16) << 10) | ((second & 31).astype(np.uint16) << 5) | (third & 31)

    def candidates(self, query: list) -> np.ndarray:
        found = np.ones(self.size, bool)
        for term in query:
            if isinstance(term, str):
                found &= self.postings[self.trigrams.index(term)]
            else:
                found &= np.logical_or.reduce([self.candidates(branch) for branch in term])
        return found


def find_spans(texts: pa.Array, rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """For each text the (start, end, rule number) of its secrets, in order; nulls have none.

    Matches of one rule don't overlap; the leftmost counts. Offsets are code points.
    """
    texts = pc.fill_null(texts, "")
    queries = [trigram_query(parser.parse(rule.pattern)) for rule in rules]
    index, strings = TrigramIndex(texts, queries), texts.to_pylist()
    spans: list[list[tuple[int, int, int]]] = [[] for _ in strings]
    for number, rule in enumerate(rules):
        regex = rule.compiled()
        for i in np.flatnonzero(index.candidates(queries[number])):
            spans[i] += [(m.start(), m.end(), number) for m in regex.finditer(strings[i])
                         if m.end(rule.group) - m.start(rule.group) >= rule.min_length]
    return [sorted(found, key=lambda s: (s[0], s[2])) for found in spans]


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row's ``doc_id`` and its ``spans``: an array of (kind, start, end).

    Whole texts are searched. Null and empty texts have no spans. Repeated rows
    are each reported. Other columns are ignored.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[{"kind": rules[n].kind, "start": a, "end": b} for a, b, n in spans]
                     for spans in find_spans(batch.column("text"), rules)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``.

    No row is dropped and a text without secrets stays as it is. Overlapping
    secrets are replaced together under the first one's kind. ``n_chars``, if
    there, is counted again for the changed texts.
    """

    def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, end, number in spans:
            if start >= done:
                parts += [text[done:start], f"[{rules[number].kind}]"]
            done = max(done, end)
        return "".join(parts) + text[done:]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            changed = {i: redacted(texts[i].as_py(), spans)
                       for i, spans in enumerate(find_spans(texts, rules)) if spans}
            for name, value in (("text", lambda t: t), ("n_chars", len)):
                if changed and name in batch.schema.names:
                    k = batch.schema.get_field_index(name)
                    column = batch.column(k).to_pylist()
                    for i, text in changed.items():
                        column[i] = value(text)
                    batch = batch.set_column(k, batch.schema.field(k),
                                             pa.array(column, batch.schema.field(k).type))
            yield batch

    return docs.mapInArrow(clean, docs.schema)


def joined_spans(kinds: tuple[str, ...] | None = None):
    """The spans as text: ``kind:start:end``, joined by commas; of some kinds only, if given."""
    spans = F.col("spans")
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                 s["end"])), ",")


def secrets_in_documents(spark, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the base kinds, a digest of their spans, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = tuple(rule.kind for rule in BASE_RULES)

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in kinds],
                        F.sha2(joined_spans(kinds), 256).alias("base_sha256"),
                        joined_spans().alias("spans"))
