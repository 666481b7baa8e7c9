"""Mixing sources to target weights by repeating or thinning out their documents.

Each source has a target number of words. Its repetition rate is the target
divided by the words it has. Every document is emitted ``floor(rate)`` times.
A hash-seeded draw decides which documents get one more copy, so that these
hold about the fraction of the source's words that is left over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 4096


def word_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    The targets add up to all words and follow the weights, but none exceeds
    ``max_repeats`` times its source's size: what a capped source can't take
    is shared out again by weight. With the sources in the order in which they
    reach their caps, the level they fill to follows from running sums. The
    input has one row per source, so one ordered pass over it is cheap.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn("level", (F.sum("source_size").over(everything) - capped)
                    / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                          F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")))
        .drop("cap", "level"))


def cycling_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle``, repeating, over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def mix_sources(docs: DataFrame, weigh=cycling_weights, max_repeats: int = 3,
                seed: int = 42) -> DataFrame:
    """Say how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weigh`` adds a
    ``weight`` to a table of (source, source_size). The result has a row for each
    input row: ``row`` (the input row as a struct, so its own column names never
    clash), ``size`` (words in the text), ``source_size``, ``target`` and
    ``copies`` (0 to ``max_repeats``).

    The extra copy goes to documents whose draw, a hash of ``doc_id``, is below
    a cut-off. The cut-off is the point in the source's draws where the fraction
    of its words lies below, so that a few long documents don't push a source off
    its target. Only sums for each source and draw are gathered for it.

    A null text has no words. A null source is a source of its own. Repeated rows
    share one draw. A source without words has the target 0 and no copies.
    """
    sized = docs.select(
        F.struct("*").alias("row"), F.col("source").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(DRAWS)).alias("draw"))
    by_draw = stored(sized.groupBy("source", "draw").agg(F.sum("size").alias("size")), "mix-sizes")
    sizes = by_draw.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = (word_targets(weigh(sizes), max_repeats)
             .withColumn("rate", F.when(F.col("source_size") > 0,
                                        F.col("target") / F.col("source_size")).otherwise(0.0))
             .withColumn("whole", F.floor("rate"))
             .withColumn("wanted", (F.col("rate") - F.col("whole")) * F.col("source_size")))
    running = (Window.partitionBy("source").orderBy("draw")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = by_draw.withColumn("reached", F.sum("size").over(running)).alias("d")
    off = F.abs(F.col("reached") - F.col("wanted"))
    cut = (reached.join(rates.alias("r"), F.expr("d.source <=> r.source"))
           .groupBy("r.source").agg(F.min(F.struct(off.alias("off"), F.col("draw"))).alias("best")))
    rates = stored(
        rates.alias("r").join(cut.alias("c"), F.expr("r.source <=> c.source"), "left")
        .select("r.source", "source_size", "target", "whole",
                F.when(F.col("best.off") < F.col("wanted"), F.col("best.draw")).otherwise(-1)
                .alias("cut_off")), "mix-rates")
    extra = (F.col("draw") <= F.col("cut_off")).cast("long")
    return (sized.alias("s").join(rates.alias("r"), F.expr("s.source <=> r.source"))
            .select("row", "size", "source_size", "target", (F.col("whole") + extra).alias("copies")))


def emit_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each input row as often as the mix takes it, columns unchanged."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    return (mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))


def mixed_sources(spark, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")
