"""Runs, language model scores and repaired conversations against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import documents, empty
from tillroll.llm.conversation_repair import RepairParser, repair_conversations, repair_report
from tillroll.llm.lm_scores import score_texts
from tillroll.llm.periodic_runs import find_runs, run_report, runs_of


# ---------------------------------------------------------------- runs
def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Try every period at every place, shortest first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_are_those_that_trying_every_period_finds():
    rng = random.Random(3)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 6)):
            words: list[int] = []
            for _ in range(rng.randint(0, 5)):
                part = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 12))]
                words += (part * rng.randint(1, 7))[:rng.randint(1, 80)]
            texts.append(words)
        assert runs_of([np.array(text, np.int64) for text in texts]) == list(map(plain_runs, texts))


def test_run_report_of_odd_documents(spark):
    docs = documents(spark)
    texts = {row["doc_id"]: (row["text"] or "").encode().split() for row in docs.collect()}
    rows = run_report(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = texts[row["doc_id"]]
        if len(words) > 1000:
            continue
        runs = plain_runs(words)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped)
        top = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *top)
        assert row["exponent_milli"] == (1000 * top[1] // top[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()
    assert find_runs(empty(spark)).count() == 0


# ---------------------------------------------------------------- language model
@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_are_those_of_a_plain_model(spark, order):
    docs = documents(spark, seed=4)
    learn = F.col("doc_id") % 3 != 0
    grams, states, train = Counter(), Counter(), Counter()

    def tokens(text: str | None) -> list[bytes]:
        return [b"<s>"] * (order - 1) + (text or "").encode().lower().split() + [b"</s>"]

    rows = docs.select("doc_id", "text", learn.alias("learn")).collect()
    for row in rows:
        words = tokens(row["text"])
        for i in range(order - 1, len(words)) if row["learn"] else ():
            train[words[i]] += 1
            for length in range(2, order + 1):
                grams[tuple(words[i - length + 1:i + 1])] += 1
                states[tuple(words[i - length + 1:i])] += 1
    total, expected = sum(train.values()), Counter()
    for row in rows:
        words, base, score = tokens(row["text"]), 0.0, 0.0
        for i in range(order - 1, len(words)):
            chance = (train[words[i]] + 1) / (total + len(train) + 1)
            base += math.log10(chance)
            for length in range(2, order + 1):
                seen = states[tuple(words[i - length + 1:i])]
                chance = (grams[tuple(words[i - length + 1:i + 1])] + 20 * chance) / (seen + 20)
            score += math.log10(chance)
        own = words[order - 1:]
        expected[row["doc_id"], not row["learn"], len(own), sum(word in train for word in own), total,
                 round(base, 6), round(score, 6)] += 1
    found = score_texts(docs, learn, order, shorter=20.0).collect()
    assert Counter((row["doc_id"], not row["learnt"], row["n_tokens"], row["n_known"], row["train_tokens"],
                    round(row["base_score"], 6), round(row["score"], 6)) for row in found) == expected


def test_scores_without_training_texts_or_rows(spark):
    assert score_texts(empty(spark), F.lit(True)).count() == 0
    rows = score_texts(documents(spark).limit(3), F.lit(None).cast("boolean")).collect()
    assert [(row["n_known"], row["train_tokens"], row["score"]) for row in rows] == [(0, 0, 0.0)] * 3


# ---------------------------------------------------------------- conversations
def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least (cost, edits) by trying all edits, one best way for each last role."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(ways: dict) -> dict:
        for _ in range(4):
            for last, (cost, edits) in list(ways.items()):
                for role in follows[last].replace("s", ""):
                    ways[role] = min(ways.get(role, (math.inf, "")), (cost + 2, edits + "I"))
        return ways

    ways = {"": (0, "")}
    for role, fault in turns:
        after: dict[str, tuple[int, str]] = {}
        for last, (cost, edits) in inserted(ways).items():
            options = [(last, cost + 3, "D")]
            if fault != "must go":
                extra = fault == "cut off"
                options += [(new, cost + extra + 2 * (new != role), "K" if new == role else "R")
                            for new in follows[last] if new == role or new != "s"]
            for new, price, edit in options:
                after[new] = min(after.get(new, (math.inf, "")), (price, edits + edit))
        ways = after
    return min(way for last, way in inserted(ways).items() if last in ("", "a"))


def test_repairs_are_the_cheapest_and_first():
    rng, parser = random.Random(7), RepairParser()
    for _ in range(3000):
        turns = [rng.choice(parser.KINDS[:rng.choice([4, 12])]) for _ in range(rng.randint(0, 9))]
        cost, edits, _ = parser.repair("".join(chr(65 + parser.KINDS.index(turn)) for turn in turns))
        assert (cost, "".join(edits)) == plain_repair(turns)


TURNS = "conv_id long, turn long, role string, text string, place string, edit int"


def test_a_conversation_is_repaired(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind.", "x", 1), (1, 1, "user", "How are you?", "x", 1),
        (1, 1, "user", "How are you?", "x", 1), (1, 4, "assistant", "Fine, and", "x", 1), (1, 5, "user", " \t", "x", 1),
        (1, 6, "user", "Good.", "x", 1), (2, None, None, None, None, None), (None, 3, "assistant", "Hi!", "x", 1),
        (None, 2, None, "Hm.", "x", 1)], TURNS)
    report, repaired = repair_conversations(turns)
    assert {row["conv_id"]: tuple(row)[1:] for row in report.collect()} == {
        1: (2, 1, 1, 1, 2, 9, "KKDKDKI"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 1, 2, "RK")}
    lines = [(row["conv_id"], row["role"], row["text"]) for row in repaired.orderBy("place", "step").collect()]
    assert lines == [(None, "user", "Hm."), (None, "assistant", "Hi!"), (1, "system", "Be kind."),
                     (1, "user", "How are you?"), (1, "assistant", "Fine, and"), (1, "user", "Good."), (1, "assistant", "")]
    digests = {row["conv_id"]: row["repaired_sha256"] for row in repair_report(turns).collect()}
    assert digests == {
        conv_id: hashlib.sha256("\n".join(f"{role}:{text}" for own, role, text in lines if own == conv_id).encode())
        .hexdigest() for conv_id in (1, 2, None)}


def test_a_long_conversation_spans_tasks_and_no_turns_give_no_report(spark):
    size = 20_000
    turns = spark.range(size).select(
        F.lit(5).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), F.col("id"), F.lit(".")).alias("text"))
    merge = "spark.sql.adaptive.coalescePartitions.enabled"  # would join these few rows in one task
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        report, repaired = repair_conversations(turns)
        assert report.first()["audit"] == "K" * size
        assert repaired.select(F.shiftright("place", 33)).distinct().count() > 1
    finally:
        spark.conf.set(merge, before)
    assert repair_report(turns.limit(0)).count() == 0
