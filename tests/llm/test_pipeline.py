"""The corpus pipeline from raw documents to packed sequences. All texts and secrets are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline
from tests.llm.documents import sentence
from tillroll.llm.tables import read_table
from tillroll.session import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark):
    rng = random.Random(6)
    texts = {i: sentence(rng, 120) for i in range(120)}
    texts |= {200 + i: texts[i] for i in range(10)}  # copies
    texts |= {300 + i: "".join(rng.choices("qwxzjQWXZJ", k=9)) + " " + " ".join(
        "".join(rng.choices("qwxzjvQWXZJ", k=9)) for _ in range(40)) for i in range(10)}  # no language
    texts |= {400: "12 34 !?", 401: None, 402: sentence(rng, 60) + " password: abcdefgh12345678"}
    rows = [(i, text, None if i >= 300 else "xx", ["a", "b"][i % 2], len(text or "")) for i, text in texts.items()]
    folder = new_run_dir(spark, "documents")
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")

    table, kept = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, folder).persist()
        kept[name] = table.collect()
        assert name == "pack" or [field.split()[0] for field in COLUMNS.split(", ")] == table.columns
    assert {row.doc_id for row in kept["language"]} == {*range(120), *range(200, 210), 402}
    assert {row.doc_id for row in kept["near duplicates"]} == {*range(120), 402}
    (hidden,) = [row.text for row in kept["secrets"] if row.doc_id == 402]
    assert not re.search("abcdefgh12345678", hidden)
    assert {row.doc_id for row in kept["mix"]} <= {row.doc_id for row in kept["secrets"]}
    # Which sequence a piece goes to hangs on how the tables are split into tasks.
    packed = Counter(tuple(row)[:5] for row in kept["pack"])
    assert Counter(tuple(row)[:5] for row in corpus_pipeline.run(spark, folder).collect()) == packed
