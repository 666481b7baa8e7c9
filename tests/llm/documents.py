"""Small documents that the tests of corpus operators share. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, row int"
WORDS = [a + b for a in "ba de fi go lu".split() for b in "n r st mme k".split()]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, seed: int = 1):
    """Ordinary texts with near copies, and nulls, blanks, a repeated row, and clashing columns."""
    rng = random.Random(seed)
    base = [sentence(rng, rng.randint(1, 400)) for _ in range(60)]
    texts = base + [f"Oh, {text}!" for text in base[:15]] + base[:5] + [
        None, "", " \t\n", "x", "\u2028", "ÀÉ ß \U0001f600 \x1f\xa0y", "12 34 !?", "go " * 300, "go " * 260,
        sentence(rng, 20_000)]
    rows = [(i, text, "ab"[i % 2] if i % 7 else None, ["s1", "s2", None, "é"][i % 4],
             len(text or ""), "extra", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA).repartition(4)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
