"""Cleaning rules, refused batches and approximate reports on made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import strip_text
from tillroll.operators import quality, reports
from tillroll.operators.quality import ContractViolation
from tillroll.schemas import (DIM_STORES, DROP_TEXT_FIELDS, LINE_DROPS,
                              RAW_TRANSACTIONS)

GOOD = ["T1", "2025-12-30 10:00:00", "s1", "p1", "2", "1.50", "3,0", "CARD"]
# What is changed in the good row (field number, value), and the reason to refuse the row.
CHANGES = [
    (0, "  \t", "transaction_id"), (1, "2025-02-30 10:00:00", "sold_at"), (1, None, "sold_at"),
    (1, "2025-12-30T10:00:00", None), (2, None, None), (3, " ", "product_id"), (4, "2.0", "quantity"),
    (4, "2147483648", "quantity"), (4, "-2147483648", None), (5, "1.505", "price_per_item"),
    (5, "", None), (6, "100000000", "total_amount"), (6, "٣", "total_amount"), (7, None, None)]


def test_cleaning_types_good_rows_and_names_the_first_fault(spark):
    at = dt.datetime(2025, 12, 31)
    rows = [("f", at, 0, *GOOD)]
    for number, (field, value, _) in enumerate(CHANGES, 1):
        rows.append(("f", at, number, *GOOD[:field], value, *GOOD[field + 1:]))
    rows.append(("f", at, 99, None, "x", None, None, "x", "x", "x", None))
    clean, rejects = quality.clean_lines(spark.createDataFrame(rows, LINE_DROPS))
    clean = {r.row_no: r for r in clean.collect()}
    assert tuple(clean[0])[3:] == ("T1", dt.datetime(2025, 12, 30, 10), "S1", "P1", 2, Decimal("1.50"),
                                   Decimal("3.00"), "card")
    reasons = {r.row_no: r.reason for r in rejects.collect()}
    assert reasons == {n: reason for n, (_, _, reason) in enumerate(CHANGES, 1) if reason} | {
        99: "transaction_id"}
    assert sorted([*clean, *reasons]) == [r[2] for r in rows]


def test_white_space_around_a_value_never_matters(spark):
    at = dt.datetime(2025, 12, 31)
    spaces = ["", " ", "\t", "\r\n", "\x0b", "\x85", "\u00a0", "\u2003", "\u2028", "\u3000 \n"]
    good = [("f", at, i, *[after + text + before for text in GOOD])
            for i, (before, after) in enumerate(zip(spaces, reversed(spaces)))]
    # A zero-width space and a control character are no white space, and no value holds any.
    bad = [("f", at, 100 + i, *GOOD[:field], odd + GOOD[field], *GOOD[field + 1:])
           for i, (field, odd) in enumerate((field, odd) for field in (1, 4, 5, 6) for odd in "\u200b\x1f")]
    clean, rejects = quality.clean_lines(spark.createDataFrame(good + bad, LINE_DROPS))
    assert {tuple(r)[3:] for r in clean.collect()} == {
        ("T1", dt.datetime(2025, 12, 30, 10), "S1", "P1", 2, Decimal("1.50"), Decimal("3.00"), "card")}
    assert clean.count() == len(good)
    assert sorted(tuple(r)[:-1] for r in rejects.collect()) == bad


def test_rows_are_sorted_out_without_parsing_a_value_again_and_again(spark):
    drops = spark.createDataFrame([("f", None, 0, *GOOD)], LINE_DROPS)
    for part in quality.clean_lines(drops):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        (condition,) = [line for line in plan.splitlines() if "Filter" in line]
        # An amount may be missing, so it is looked at once more.
        assert {field: condition.count(f"{field}#") for field in DROP_TEXT_FIELDS} == {
            "transaction_id": 1, "sold_at": 1, "store_id": 0, "product_id": 1, "quantity": 1,
            "price_per_item": 2, "total_amount": 2, "payment_method": 0}


def test_texts_are_stripped_once(spark):
    texts = [("  a \n b\t", "a \n b"), ("\u00a0x\u2029", "x"), ("\u200b ", "\u200b"), (" \r\n", None), ("", None),
             (None, None), ("\U0001f95b milk ", "\U0001f95b milk")]
    stripped = spark.createDataFrame(texts, "text string, expected string").select(
        "expected", strip_text(F.col("text")).alias("found"))
    assert all(r.found == r.expected for r in stripped.collect())
    assert stripped._jdf.queryExecution().optimizedPlan().toString().count("regexp") == 1


def test_repeated_lines_are_grouped_only_after_they_are_dealt_out(spark):
    day = dt.datetime(2025, 3, 5, 9)

    def lines(*rows):
        return spark.createDataFrame([(name, None, "S1", "P1", 1, Decimal(1), Decimal(1), None, loaded)
                                      for name, loaded in rows], RAW_TRANSACTIONS)

    feed = lines(("a", None), ("a", day), ("a", day + dt.timedelta(1)), ("b", day), (None, None), (None, None))
    once = quality.dedupe_lines(feed)
    found = {r.transaction_id: r.ingested_at for r in once.collect()}
    assert found == {"a": day, "b": day, None: None} and once.count() == 3
    # Grouping them where they are read would hold a whole input split in the memory of one task.
    plan = once._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_approximate_reports_stay_within_their_error(spark):
    stores = spark.createDataFrame([("S1", "n", "c", "big")], DIM_STORES)
    day = dt.datetime(2025, 3, 5, 9)
    # Product k of 100 is on k of 5,500 lines and one more on 450; every receipt has two lines.
    products = [f"P{k}" for k in range(1, 101) for _ in range(k)] + ["hot"] * 450
    lines = spark.createDataFrame(
        [(f"T{i // 2}", day, "S1", p, 1, None, None, None, day) for i, p in enumerate(products)],
        RAW_TRANSACTIONS)
    (counted,) = reports.approx_receipt_counts(lines).collect()
    assert counted.month == dt.date(2025, 3, 1)
    assert counted.receipts_est == pytest.approx(2750, rel=0.02)
    found = {r.product_id: r.line_share_est for r in reports.frequent_products(lines, stores).collect()}
    assert found == {"hot": pytest.approx(450 / 5500, rel=0.1)}
    receipts = spark.createDataFrame([("S1", day.date(), Decimal(i)) for i in range(1, 1001)],
                                     "store_id string, sale_date date, amount decimal(10,2)")
    (row,) = reports.receipt_value_quantiles(receipts, stores).collect()
    assert (row.store_type, row.receipts) == ("big", 1000)
    assert row.p50 == pytest.approx(500, abs=10) and row.p90 == pytest.approx(900, abs=10)
