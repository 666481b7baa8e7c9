"""Language identification with multinomial naive Bayes over hashed character n-grams.

A batch of texts is taken as a sparse table of documents by distinct words, and
the distinct words as a sparse table of words by n-gram buckets. So a word that
occurs a thousand times in a batch has its n-grams looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, slices

BUCKETS = 1 << 15
LONGEST = 3
UNKNOWN = "und"


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The text number and word number of each word, and the distinct lower-case words."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    text_of = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    return (text_of[filled.to_numpy(zero_copy_only=False)], coded.indices.to_numpy(),
            coded.dictionary.to_pylist())


def word_ngrams(words: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The word number and bucket of every n-gram of up to three characters, word ends included."""
    text = f" {' '.join(words)} "
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    space = chars == 32
    word_of = np.cumsum(space) - 1
    owners, hashes = [], []
    mixed = np.zeros(len(chars), np.uint64)
    for n in range(1, LONGEST + 1):
        size = len(chars) - n + 1
        mixed = (mixed[:size] + chars[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        letter = min(n - 1, 1)  # this character isn't a space, so it says whose n-gram it is
        at = np.flatnonzero(~space[letter:letter + size])
        owners.append(word_of[at + letter])
        hashes.append((mixed[at] + np.uint64(n)) % np.uint64(buckets))
    return np.concatenate(owners), np.concatenate(hashes).astype(np.int64)


@dataclass
class LanguageModel:
    """The languages and, for each bucket, each language's log-probability."""

    languages: list[str]
    priors: np.ndarray
    log_probs: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its posterior probability, and whether it fits at all.

        A text fits a language whose n-grams explain it better than n-grams drawn at random would. The
        posterior alone is near 1 for any long text, since one language always beats the others.
        """
        text_of, word_of, words = distinct_words(texts)
        scores = np.tile(self.priors, (len(texts), 1))
        lettered, random = np.zeros(len(texts), bool), np.zeros(len(texts))
        if words and self.languages:
            owner, bucket = word_ngrams(words)
            has_letter = np.array([any(map(str.isalpha, word)) for word in words])
            lettered[text_of[has_letter[word_of]]] = True
            by_word = np.bincount(owner, minlength=len(words)) * -np.log(BUCKETS)
            random = np.bincount(text_of, by_word[word_of], len(texts))
            for k in range(len(self.languages)):
                by_word = np.bincount(owner, self.log_probs[bucket, k], len(words))
                scores[:, k] += np.bincount(text_of, by_word[word_of], len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), lettered
        best = scores.argmax(axis=1)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[k] if known else UNKNOWN for k, known in zip(best, lettered)]
        return names, np.where(lettered, share, 0.0), lettered & (scores.max(axis=1) > random)


def train_language_model(docs: DataFrame, max_docs: int = 4000, seed: int = 42) -> LanguageModel:
    """Fit the model on the rows of ``docs`` that have a text and a ``lang``.

    About ``max_docs`` documents of each language are used, all if there are
    fewer: those whose hashed ``doc_id`` is lowest. They are counted where they lie,
    and only the sums for each language and bucket reach the driver.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, max_docs / sizes[lang]))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    number = {lang: k for k, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS))
        for batch in slices(batches):
            text_of, word_of, words = distinct_words(batch.column("text"))
            if words:
                owner, bucket = word_ngrams(words)
                lang_of = np.array([number[x] for x in batch.column("lang").to_pylist()])[text_of]
                for k in np.unique(lang_of):
                    times = np.bincount(word_of[lang_of == k], minlength=len(words))
                    total[k] += np.bincount(bucket, times[owner], BUCKETS)
        lang, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(bucket), pa.array(total[lang, bucket])],
            ["language", "bucket", "times"])

    counted = (labelled.where(draw < F.try_element_at(share, F.col("lang"))).select("text", "lang")
               .mapInArrow(count, "language long, bucket long, times double")
               .groupBy("language", "bucket").agg(F.sum("times").alias("times")).toPandas())
    times = np.ones((BUCKETS, len(languages)))
    times[counted["bucket"], counted["language"]] += counted["times"]
    priors = np.array([sizes[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()), np.log(times / times.sum(axis=0)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row's ``doc_id`` with ``lang_pred`` and ``score``, its posterior probability.

    Whole texts are scored, and nothing but the text. A null text or one without
    any letter is ``und`` with the score 0, as is every text if the model knows no
    language. Ties go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores, _ = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is clear, with ``lang`` set to it; the rest go.

    These are null texts, texts without a letter, those that fit none of the languages, and those whose
    language has a lower posterior probability than ``min_score``. Ties go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores, fits = shared.value.predict(batch.column("text"))
            k = batch.schema.get_field_index("lang")
            field = batch.schema.field(k)
            known = fits & (scores >= min_score)
            yield batch.set_column(k, field, pa.array(names, field.type)).filter(pa.array(known))

    return docs.mapInArrow(keep, docs.schema)


def held_out():
    """Whether a document is kept from training: a fifth of them, by their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark, data_dir: str) -> DataFrame:
    """Every document's language, predicted by a model that learnt from the other four fifths."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"),
                                                 "lang_pred", "score")
