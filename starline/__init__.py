"""starline: build and maintain a car-sales star schema on Apache Spark.

Raw sales batches (CSV lines or bronze Parquet) are enriched into a silver
dataset, resolved into four dimensions with dense surrogate keys and a fact
table, and kept current with type-1 upserts.  Every step is a DataFrame plan,
so Catalyst and adaptive execution choose the physical strategy.
"""

__all__ = ["schema", "session"]
