"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents that the stage before it kept, and the folder
of the input tables, and returns a table. All but the last return documents with the
columns that they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.language_id import held_out, keep_identified, train_language_model
from tillroll.llm.mixing import emit_mix
from tillroll.llm.packing import pack_documents, tokenizer_text
from tillroll.llm.secret_scan import redact_secrets
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a clear language and name the language of the others."""
    return keep_identified(docs, train_language_model(docs.where(~held_out())))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents to meet its share of the mix."""
    return emit_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_text())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result written and read again."""
    table = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        table = stored(stage(spark, table, data_dir), name.replace(" ", "-"))
    return table
