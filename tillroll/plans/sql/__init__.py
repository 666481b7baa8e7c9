"""Reference SQL for the read-only jobs, one file per result, in plain ANSI SQL.

Each file states what a job returns as a query over the input tables under
their own names (``receipt_lines``, ``product_dim`` ...). The test suite
runs them on DuckDB and compares the rows with the Spark job's.
"""

from __future__ import annotations

import re
from importlib import resources

# The daily mart over some lines: a day's sales of each product first, then what they cost.
# A file asks for it with {{mart of <table or subquery>}}.
MART_OF_LINES = """
SELECT day AS transaction_date, store_id, product_dim.category AS product_category, payment_method,
       CAST(SUM(units) AS BIGINT) AS total_qty_sold, SUM(takings) AS total_revenue,
       SUM(CAST(units AS DECIMAL(18, 0)) * cost_price) AS total_cost,
       SUM(takings) - SUM(CAST(units AS DECIMAL(18, 0)) * cost_price) AS net_profit
FROM (SELECT CAST("timestamp" AS DATE) AS day, store_id, product_id, payment_method,
             SUM(quantity) AS units, SUM(total_amount) AS takings
      FROM {lines} AS lines_sold GROUP BY ALL) AS sold
INNER JOIN product_dim USING (product_id)
GROUP BY ALL"""


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{mart of (.*?)\}\}", lambda asked: MART_OF_LINES.format(lines=asked[1]), text)


def oracle_queries() -> dict[str, str]:
    """Every reference query by the name of the result it computes."""
    folder = resources.files(__package__)
    return {p.name[:-4]: reference_sql(p.name[:-4])
            for p in folder.iterdir() if p.name.endswith(".sql")}
