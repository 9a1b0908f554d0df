"""Structured Streaming over the ticket event stream.

Broker records (topic, partition, offset, timestamp, key, value) are read
from Kafka or, offline, from files with the same columns; values are
decoded into typed ticket events.  Stateful jobs keep their keyed state in
Spark's RocksDB state store, checkpoint their progress, and write each
micro-batch idempotently, so a restart neither loses nor repeats input.
"""
