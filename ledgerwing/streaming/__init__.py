"""Structured Streaming jobs that incrementally update result tables as files arrive.

These jobs accept arbitrarily late data, so none uses a watermark. Small state is kept in Spark's
state store. State that grows with history is kept in partitioned Parquet tables, and each
micro-batch reads only the affected partitions.
"""
