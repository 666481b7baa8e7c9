"""tillroll: a retail receipt warehouse on Spark.

Receipt lines are loaded in daily batches or as a stream, cleaned and
validated, joined to product and store dimensions, rolled up into a daily
sales mart, and projected into a seven-day revenue forecast per store and
product category. Everything is expressed with the DataFrame, Spark SQL and
Structured Streaming APIs; money stays in exact decimals throughout.
"""

__all__ = ["schemas", "session"]
