"""Structured Streaming jobs.

Jobs use Spark's keyed state store, so each micro-batch reads and writes only the keys it contains.
Data can arrive days late and a quality monitor must still count it, so none of these jobs sets a
watermark. State therefore grows with the data, which is why sessions use the RocksDB state store.

Each `start_*` function returns a running query that writes to a store. When restarted on the same
store, the query resumes from its checkpoint.
"""
