"""Sliding-window analytics over word streams on Spark.

Counts, exact-match counts and per-word rankings over epoch-aligned sliding
windows, computed by the same DataFrame operators on batch tables and on
Structured Streaming sources (Kafka, or Parquet dumps with Kafka's columns).
"""
